-- Reference result of the mart_program_health query, in DuckDB SQL over the raw tables.
with stg_screenings as (
    select screening_id, member_id, employer_id, provider_id, screening_type, screening_date,
           result, result_date, follow_up_needed, follow_up_completed, cost,
           (result_date - screening_date)::bigint as days_to_result,
           ingested_at as loaded_at
    from raw_screenings
),
latest as (
    select * from stg_screenings
    qualify row_number() over (partition by screening_id order by loaded_at desc) = 1
),
fct as (
    select md5(coalesce((screening_id)::varchar, '_dbt_utils_surrogate_key_null_')) as screening_key, screening_id,
           md5(coalesce((member_id)::varchar, '_dbt_utils_surrogate_key_null_')) as member_key, md5(coalesce((employer_id)::varchar, '_dbt_utils_surrogate_key_null_')) as employer_key,
           md5(coalesce((provider_id)::varchar, '_dbt_utils_surrogate_key_null_')) as provider_key, member_id, employer_id, provider_id,
           screening_date, result_date, screening_type, result, follow_up_needed,
           follow_up_completed, cost, days_to_result,
           (case when result = 'Cancer Detected' then 1 else 0 end)::bigint as cancer_detected_flag,
           (case when result = 'Abnormal - Benign' then 1 else 0 end)::bigint as abnormal_flag,
           (case when result = 'Normal' then 1 else 0 end)::bigint as normal_flag,
           (case when follow_up_needed and follow_up_completed then 1 else 0 end)::bigint as follow_up_completed_flag,
           (case when follow_up_needed and not follow_up_completed then 1 else 0 end)::bigint as follow_up_missing_flag,
           loaded_at
    from latest
),
history as (
    select member_id, count(*) as total_screenings,
           count(*) filter (where cancer_detected_flag = 1) as cancer_detections,
           count(*) filter (where abnormal_flag = 1) as abnormal_results,
           count(*) filter (where normal_flag = 1) as normal_results,
           count(*) filter (where follow_up_needed) as follow_ups_needed,
           count(*) filter (where follow_up_completed_flag = 1) as follow_ups_completed,
           min(screening_date) as first_screening_date, max(screening_date) as most_recent_screening_date,
           sum(cost) as total_screening_cost, avg(days_to_result) as avg_days_to_result
    from fct group by member_id
),
summary as (
    select md5(coalesce((e.member_id)::varchar, '_dbt_utils_surrogate_key_null_')) as member_key, md5(coalesce((e.employer_id)::varchar, '_dbt_utils_surrogate_key_null_')) as employer_key,
           e.member_id, e.employer_id, e.enrollment_id, e.enrollment_date, e.enrollment_channel,
           e.status as enrollment_status,
           coalesce(h.total_screenings, 0)::bigint as total_screenings,
           coalesce(h.cancer_detections, 0)::bigint as cancer_detections,
           coalesce(h.abnormal_results, 0)::bigint as abnormal_results,
           coalesce(h.normal_results, 0)::bigint as normal_results,
           coalesce(h.follow_ups_needed, 0)::bigint as follow_ups_needed,
           coalesce(h.follow_ups_completed, 0)::bigint as follow_ups_completed,
           h.first_screening_date, h.most_recent_screening_date,
           coalesce(h.total_screening_cost, 0)::bigint as total_screening_cost,
           h.avg_days_to_result,
           (case when coalesce(h.total_screenings, 0) > 0 then 1 else 0 end)::bigint as has_completed_screening,
           (h.first_screening_date - e.enrollment_date)::bigint as days_to_first_screening,
           case when h.follow_ups_needed > 0 then round((((h.follow_ups_completed)::double / nullif((h.follow_ups_needed)::double, 0)))::varchar::decimal(38,20), 2)::double end as follow_up_completion_rate,
           (case when coalesce(h.total_screenings, 0) >= 2 then 1 else 0 end)::bigint as multiple_screenings_flag,
           (case when h.cancer_detections > 0 then 1 else 0 end)::bigint as cancer_detected_flag,
           TIMESTAMPTZ '2025-06-30 00:00:00+00' as loaded_at
    from raw_enrollments e left join history h on e.member_id = h.member_id
),
med as (
    select employer_id, max(case when rn = ceil(0.5 * n) then days_to_first_screening end) as v
    from (select employer_id, days_to_first_screening, row_number() over (partition by employer_id order by days_to_first_screening) as rn,
                 count(*) over (partition by employer_id) as n
          from summary where days_to_first_screening is not null)
    group by employer_id
),
p90 as (
    select employer_id, max(case when rn = ceil(0.9 * n) then days_to_first_screening end) as v
    from (select employer_id, days_to_first_screening, row_number() over (partition by employer_id order by days_to_first_screening) as rn,
                 count(*) over (partition by employer_id) as n
          from summary where days_to_first_screening is not null)
    group by employer_id
),
em as (
    select employer_id,
           count(distinct member_id) as enrolled,
           count(distinct case when enrollment_status = 'Active' then member_id end) as active,
           count(distinct case when enrollment_status = 'Completed' then member_id end) as completed_m,
           count(distinct case when enrollment_status = 'Inactive' then member_id end) as inactive,
           count(distinct case when has_completed_screening = 1 then member_id end) as screened,
           sum(total_screenings) as screenings, avg(days_to_first_screening) as avg_days,
           sum(follow_ups_needed) as needed, sum(follow_ups_completed) as fu_completed,
           sum(total_screening_cost) as cost, avg(total_screening_cost) as avg_cost,
           count(distinct case when multiple_screenings_flag = 1 then member_id end) as multiple,
           sum(cancer_detections) as cancers
    from summary group by employer_id
)
select e.employer_id, e.employer_name, e.industry, e.employee_count, e.state, e.contract_start_date,
       coalesce(em.enrolled, 0)::bigint as total_enrolled_members,
       coalesce(em.active, 0)::bigint as active_members,
       coalesce(em.completed_m, 0)::bigint as completed_members,
       coalesce(em.inactive, 0)::bigint as inactive_members,
       round((((em.enrolled)::double * 100 / nullif((e.employee_count)::double, 0)))::varchar::decimal(38,20), 2)::double as enrollment_rate_pct,
       coalesce(em.screened, 0)::bigint as members_completed_screening,
       coalesce(em.screenings, 0)::bigint as total_screenings,
       round((((em.screened)::double * 100 / nullif((em.enrolled)::double, 0)))::varchar::decimal(38,20), 2)::double as participation_rate_pct,
       round((((em.screenings)::double / nullif((em.screened)::double, 0)))::varchar::decimal(38,20), 2)::double as avg_screenings_per_participating_member,
       round((em.avg_days)::varchar::decimal(38,20), 1)::double as avg_days_to_first_screening,
       round((med.v)::varchar::decimal(38,20), 1)::double as median_days_to_first_screening,
       round((p90.v)::varchar::decimal(38,20), 1)::double as p90_days_to_first_screening,
       coalesce(em.needed, 0)::bigint as total_follow_ups_needed,
       coalesce(em.fu_completed, 0)::bigint as total_follow_ups_completed,
       round((((em.fu_completed)::double * 100 / nullif((em.needed)::double, 0)))::varchar::decimal(38,20), 2)::double as follow_up_compliance_rate_pct,
       coalesce(em.cost, 0)::bigint as total_program_cost,
       round((em.avg_cost)::varchar::decimal(38,20), 2)::double as avg_cost_per_member,
       round((((em.cost)::double / nullif((em.screened)::double, 0)))::varchar::decimal(38,20), 2)::double as cost_per_completed_screening,
       coalesce(em.multiple, 0)::bigint as members_with_multiple_screenings,
       round((((em.multiple)::double * 100 / nullif((em.screened)::double, 0)))::varchar::decimal(38,20), 2)::double as repeat_screening_rate_pct,
       coalesce(em.cancers, 0)::bigint as total_cancer_detections,
       round((((em.cancers)::double * 1000 / nullif((em.screenings)::double, 0)))::varchar::decimal(38,20), 2)::double as cancers_detected_per_1000_screenings,
       round((coalesce((em.active)::double * 20 / nullif((em.enrolled)::double, 0), 0)::decimal(38,12) + coalesce((em.screened)::double * 35 / nullif((em.enrolled)::double, 0), 0)::decimal(38,12) + coalesce((em.fu_completed)::double * 35 / nullif((em.needed)::double, 0), 0)::decimal(38,12) + (case when em.avg_days <= 10 then 10 when em.avg_days between 11 and 20 then 5 else 0 end))::varchar::decimal(38,20), 0)::double as program_health_score,
       TIMESTAMPTZ '2025-06-30 00:00:00+00' as calculated_at
from raw_employers e
left join em on e.employer_id = em.employer_id
left join med on e.employer_id = med.employer_id
left join p90 on e.employer_id = p90.employer_id
