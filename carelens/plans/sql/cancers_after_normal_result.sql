with latest as (
    select distinct on (screening_id) * from raw_screenings order by screening_id, ingested_at desc
),
normal as (
    select n.provider_id, n.screening_type, exists (
        select 1 from latest c
        where c.result = 'Cancer Detected' and c.member_id = n.member_id
          and c.screening_type is not distinct from n.screening_type
          and c.screening_date between n.screening_date + 1 and n.screening_date + 365) as followed
    from latest n
    where n.result = 'Normal' and n.screening_date <= date '2025-06-30' - 365
)
select provider_id, screening_type, count(*) as normal_screenings,
       count(*) filter (followed) as followed_by_cancer,
       round((1000 * count(*) filter (followed))::decimal(18, 6) / count(*), 2)::double as per_1000
from normal group by provider_id, screening_type
