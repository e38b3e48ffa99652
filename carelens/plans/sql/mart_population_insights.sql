-- Reference result of the mart_population_insights query, in DuckDB SQL over the raw tables.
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
dim_member as (
    select md5(coalesce((member_id)::varchar, '_dbt_utils_surrogate_key_null_')) as member_key, member_id, employer_id, first_name, last_name,
           date_of_birth, age, gender, state, zip_code, email, phone, high_risk_flag,
           case when age < 40 then 'Under 40' when age between 40 and 49 then '40-49'
                when age between 50 and 64 then '50-64' when age >= 65 then '65+' end as age_group, created_at, TIMESTAMPTZ '2025-06-30 00:00:00+00' as loaded_at
    from (select distinct * from (select *, (2025 - year(date_of_birth))::bigint as age from raw_members))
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
rows_ as (
    select s.employer_id, m.age_group, m.gender, m.state, m.high_risk_flag, s.*
    exclude (employer_id)
    from summary s join dim_member m on s.member_key = m.member_key
),
cells as (
    select employer_id, age_group, gender, state, high_risk_flag,
           count(distinct member_id) as total_members,
           count(distinct case when has_completed_screening = 1 then member_id end) as screened,
           count(distinct case when has_completed_screening = 0 then member_id end) as not_screened,
           sum(total_screenings) as screenings, avg(total_screenings) as avg_screenings,
           avg(days_to_first_screening) as avg_days,
           count(distinct case when multiple_screenings_flag = 1 then member_id end) as multiple,
           sum(follow_ups_needed) as needed, sum(follow_ups_completed) as fu_completed,
           sum(cancer_detections) as cancers, sum(abnormal_results) as abnormal
    from rows_ group by all
)
select employer_id, age_group, gender, state, high_risk_flag, total_members::bigint as total_members,
       screened::bigint as members_screened, not_screened::bigint as members_not_screened,
       round((((screened)::double * 100 / nullif((total_members)::double, 0)))::varchar::decimal(38,20), 2)::double as screening_rate_pct,
       screenings::bigint as total_screenings, round((avg_screenings)::varchar::decimal(38,20), 2)::double as avg_screenings_per_member,
       round((avg_days)::varchar::decimal(38,20), 1)::double as avg_days_to_first_screening,
       multiple::bigint as members_with_multiple_screenings,
       round((((multiple)::double * 100 / nullif((screened)::double, 0)))::varchar::decimal(38,20), 2)::double as repeat_screening_rate_pct,
       needed::bigint as follow_ups_needed, fu_completed::bigint as follow_ups_completed,
       round((((fu_completed)::double * 100 / nullif((needed)::double, 0)))::varchar::decimal(38,20), 2)::double as follow_up_compliance_rate_pct,
       cancers::bigint as cancer_detections, abnormal::bigint as abnormal_results,
       round((((cancers)::double * 1000 / nullif((screenings)::double, 0)))::varchar::decimal(38,20), 2)::double as cancer_detection_rate_per_1000,
       case when ((screened)::double * 100 / nullif((total_members)::double, 0)) < 50 then 'High Risk - Low Engagement'
            when ((screened)::double * 100 / nullif((total_members)::double, 0)) between 50 and 75 then 'Medium Risk - Moderate Engagement'
            when ((screened)::double * 100 / nullif((total_members)::double, 0)) > 75 then 'Low Risk - High Engagement'
            else 'Unknown' end as engagement_risk_segment,
       (case when not_screened > 0 then 1 else 0 end)::bigint as has_care_gap,
       TIMESTAMPTZ '2025-06-30 00:00:00+00' as calculated_at
from cells
