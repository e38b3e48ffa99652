with latest as (
    select distinct on (screening_id) * from raw_screenings order by screening_id, ingested_at desc
),
results as (
    select provider_id, result_date - screening_date as days,
           avg(result_date - screening_date) over (partition by screening_type) as type_days
    from latest where result_date is not null and screening_date is not null
)
select p.provider_id, p.provider_name, p.specialty, count(r.days)::bigint as results,
       avg(r.days) as avg_days_to_result, avg(r.type_days) as expected_days_to_result,
       count(*) filter (where r.days > 14)::bigint as late_results
from raw_providers p left join results r using (provider_id)
group by all
