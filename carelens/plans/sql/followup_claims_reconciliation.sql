with latest as (
    select distinct on (screening_id) * from raw_screenings order by screening_id, ingested_at desc
),
followups as (select * from latest where follow_up_needed),
claims as (select distinct on (claim_id) * from raw_claims),
matched as (
    select c.claim_id, c.paid_amount, c.service_date,
           (select f.screening_id from followups f
            where f.member_id = c.member_id and f.result_date <= c.service_date
            order by f.result_date desc, f.screening_id limit 1) as screening_id
    from claims c
),
care as (
    select screening_id, count(*) as claims, sum(paid_amount) as paid, min(service_date) as first_date
    from matched where screening_id is not null group by screening_id
)
select f.screening_id, f.member_id, f.result_date, coalesce(f.follow_up_completed, false) as marked_completed,
       coalesce(c.claims, 0) as claims, coalesce(c.paid, 0)::bigint as paid_amount,
       c.first_date as first_service_date,
       case when c.first_date <= f.result_date + 60 then true
            when f.result_date is null or f.result_date + 60 >= date '2025-06-30' then null
            else false end as care_within_60_days
from followups f left join care c using (screening_id)
