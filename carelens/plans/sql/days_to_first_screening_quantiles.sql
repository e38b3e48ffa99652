-- Reference result of the days_to_first_screening_quantiles query, in DuckDB SQL over the raw tables.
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
v as (select employer_id, days_to_first_screening as x,
             row_number() over (partition by employer_id order by days_to_first_screening) as rn,
             count(*) over (partition by employer_id) as n
      from summary where days_to_first_screening is not null)
select employer_id, max(n)::bigint as rows, max(case when rn = ceil(0.5 * n) then x end)::bigint as median_days,
       max(case when rn = ceil(0.9 * n) then x end)::bigint as p90_days
from v group by employer_id
