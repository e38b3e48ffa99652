-- Reference result of the mart_outcomes_summary query, in DuckDB SQL over the raw tables.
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
g as (
    select employer_id, screening_type, result, count(*) as n, count(distinct member_id) as d,
           count(*) filter (where normal_flag = 1) as normal_results,
           count(*) filter (where abnormal_flag = 1) as abnormal_results,
           count(*) filter (where cancer_detected_flag = 1) as cancer_detections,
           count(*) filter (where follow_up_needed) as needed,
           count(*) filter (where follow_up_completed_flag = 1) as fu_completed,
           count(*) filter (where follow_up_missing_flag = 1) as missing,
           avg(days_to_result) as avg_days, sum(cost) as cost, avg(cost) as avg_cost
    from fct group by employer_id, screening_type, result
),
so as (
    select employer_id, sum(n) as total_screenings, count(distinct d) as unique_members,
           sum(normal_results) as normal_results, sum(abnormal_results) as abnormal_results,
           sum(cancer_detections) as cancer_detections, sum(needed) as needed,
           sum(fu_completed) as fu_completed, sum(missing) as missing,
           avg(avg_days) as avg_days, sum(cost) as cost, avg(avg_cost) as avg_cost
    from g group by employer_id
)
select e.employer_id, e.employer_name, e.industry, e.state,
       coalesce(so.total_screenings, 0)::bigint as total_screenings,
       coalesce(so.unique_members, 0)::bigint as unique_members_screened,
       coalesce(so.normal_results, 0)::bigint as normal_results,
       coalesce(so.abnormal_results, 0)::bigint as abnormal_results,
       coalesce(so.cancer_detections, 0)::bigint as cancer_detections,
       round((((so.normal_results)::double * 100 / nullif((so.total_screenings)::double, 0)))::varchar::decimal(38,20), 2)::double as normal_rate_pct,
       round((((so.abnormal_results)::double * 100 / nullif((so.total_screenings)::double, 0)))::varchar::decimal(38,20), 2)::double as abnormal_rate_pct,
       round((((so.cancer_detections)::double * 100 / nullif((so.total_screenings)::double, 0)))::varchar::decimal(38,20), 2)::double as cancer_detection_rate_pct,
       round((((so.cancer_detections)::double * 1000 / nullif((so.total_screenings)::double, 0)))::varchar::decimal(38,20), 2)::double as cancers_detected_per_1000_screenings,
       coalesce(so.needed, 0)::bigint as follow_ups_needed,
       coalesce(so.fu_completed, 0)::bigint as follow_ups_completed,
       coalesce(so.missing, 0)::bigint as follow_ups_missing,
       round((((so.fu_completed)::double * 100 / nullif((so.needed)::double, 0)))::varchar::decimal(38,20), 2)::double as follow_up_completion_rate_pct,
       (coalesce(so.abnormal_results, 0) + coalesce(so.cancer_detections, 0))::bigint as total_care_gaps_identified,
       coalesce(so.fu_completed, 0)::bigint as care_gaps_addressed,
       coalesce(so.missing, 0)::bigint as care_gaps_remaining,
       round((so.avg_days)::varchar::decimal(38,20), 1)::double as avg_days_to_result,
       coalesce(so.cost, 0)::bigint as total_program_cost,
       round((so.avg_cost)::varchar::decimal(38,20), 2)::double as avg_cost_per_screening,
       round((((so.cost)::double / nullif((so.cancer_detections)::double, 0)))::varchar::decimal(38,20), 0)::double as cost_per_cancer_detected,
       round((coalesce((so.fu_completed)::double * 50 / nullif((so.needed)::double, 0), 0)::decimal(38,12) + (case when so.avg_days <= 14 then 25 else 0 end) + (case when ((so.cancer_detections)::double * 1000 / nullif((so.total_screenings)::double, 0)) >= 4 then 25 else 0 end))::varchar::decimal(38,20), 0)::double as outcomes_quality_score,
       TIMESTAMPTZ '2025-06-30 00:00:00+00' as calculated_at
from raw_employers e left join so on e.employer_id = so.employer_id
