-- Reference result of the care_gap_outreach_list query, in DuckDB SQL over the raw tables.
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
)
select f.screening_id, f.member_id, f.employer_id, f.screening_type, f.result, f.result_date,
       (DATE '2025-06-30' - f.result_date)::bigint as days_since_result, m.email, m.phone,
       x.predicted_completion_probability,
       case when x.screening_id is null then null
            when x.predicted_completion_probability < 0.40 then 'Tier 1 - Critical Outreach'
            when x.predicted_completion_probability < 0.70 then 'Tier 2 - Standard Outreach'
            else 'Tier 3 - Monitor Only' end as outreach_priority
from fct f left join dim_member m on f.member_id = m.member_id
left join raw_followup_predictions x on f.screening_id = x.screening_id
where f.follow_up_missing_flag = 1
