with latest as (
    select distinct on (screening_id) * from raw_screenings order by screening_id, ingested_at desc
),
firsts as (
    select e.enrollment_id, any_value(e.enrollment_channel) as channel, any_value(e.enrollment_date) as enrolled,
           min(s.screening_date) as screened_on
    from raw_enrollments e left join latest s
      on s.member_id = e.member_id and s.screening_date between e.enrollment_date and date '2025-06-30'
    where e.enrollment_date <= date '2025-06-30'
    group by e.enrollment_id
),
days as (
    select channel, coalesce(screened_on, date '2025-06-30') - enrolled as day, screened_on is not null as done
    from firsts
),
counts as (
    select d.channel, d.day, count(*) as screened,
           (select count(*) from days r where r.channel is not distinct from d.channel and r.day >= d.day) as at_risk
    from days d where d.done group by d.channel, d.day
)
select channel as enrollment_channel, day, at_risk, screened,
       1 - product(1 - screened / at_risk) over (partition by channel order by day) as share_screened
from counts
