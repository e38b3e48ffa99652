with fct as (
    select distinct on (screening_id) *, result_date - screening_date as days_to_result,
           date_trunc('quarter', screening_date)::date as quarter_start
    from raw_screenings order by screening_id, ingested_at desc
),
grid as (
    select e.employer_id, e.employer_name, q.quarter_start,
           (q.quarter_start + interval 3 month)::date as until
    from raw_employers e cross join (select distinct quarter_start from fct) q
),
-- the enrollment summary as at each quarter's end
history as (
    select q.until, f.member_id, min(f.screening_date) as first_date,
           count(*) filter (where f.follow_up_needed) as needed,
           count(*) filter (where f.follow_up_needed and f.follow_up_completed) as completed
    from (select distinct until from grid) q join fct f on f.screening_date < q.until
    group by all
),
health as (
    select g.employer_id, g.quarter_start, count(distinct n.member_id) as enrolled,
           count(distinct n.member_id) filter (where n.status = 'Active') as active,
           count(distinct h.member_id) as screened, avg(h.first_date - n.enrollment_date) as wait,
           coalesce(sum(h.needed), 0)::double as needed, coalesce(sum(h.completed), 0)::double as completed
    from grid g
    left join raw_enrollments n on n.employer_id = g.employer_id and n.enrollment_date < g.until
    left join history h on h.member_id = n.member_id and h.until = g.until
    group by all
),
outcomes as (
    select employer_id, quarter_start, count(*) as total, count(distinct member_id) as members,
           count(*) filter (where result = 'Cancer Detected') as cancers,
           count(*) filter (where follow_up_needed) as needed,
           count(*) filter (where follow_up_needed and follow_up_completed) as completed,
           count(*) filter (where follow_up_needed and not follow_up_completed) as missing,
           avg(days_to_result) as days, sum(cost) as cost
    from fct group by all
)
select g.employer_id, g.employer_name, g.quarter_start,
       h.enrolled::bigint as total_enrolled_members, h.screened::bigint as members_completed_screening,
       round(100.0::double * h.screened / nullif(h.enrolled, 0), 2) as participation_rate_pct,
       round(h.wait, 1) as avg_days_to_first_screening,
       round(100.0::double * h.completed / nullif(h.needed, 0), 2) as follow_up_compliance_rate_pct,
       round((coalesce(20.0::double * h.active / nullif(h.enrolled, 0), 0)
              + coalesce(35.0::double * h.screened / nullif(h.enrolled, 0), 0)
              + coalesce(35.0::double * h.completed / nullif(h.needed, 0), 0)
              + case when h.wait <= 10 then 10 when h.wait between 11 and 20 then 5 else 0 end
             )::decimal(38, 12), 0)::double as program_health_score,
       coalesce(o.total, 0)::bigint as total_screenings,
       coalesce(o.members, 0)::bigint as unique_members_screened,
       coalesce(o.cancers, 0)::bigint as cancer_detections,
       round(1000.0::double * o.cancers / o.total, 2) as cancers_detected_per_1000_screenings,
       coalesce(o.needed, 0)::bigint as follow_ups_needed,
       coalesce(o.completed, 0)::bigint as follow_ups_completed,
       coalesce(o.missing, 0)::bigint as follow_ups_missing,
       round(100.0::double * o.completed / nullif(o.needed, 0), 2) as follow_up_completion_rate_pct,
       round(o.days, 1) as avg_days_to_result, coalesce(o.cost, 0)::bigint as total_program_cost,
       round((coalesce(50.0::double * o.completed / nullif(o.needed, 0), 0)
              + case when o.days <= 14 then 25 else 0 end
              + case when 1000.0::double * o.cancers / o.total >= 4 then 25 else 0 end
             )::decimal(38, 12), 0)::double as outcomes_quality_score
from grid g
join health h using (employer_id, quarter_start)
left join outcomes o using (employer_id, quarter_start)
