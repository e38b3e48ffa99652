-- Reference result of the eligible_unscreened_members query, in DuckDB SQL over the raw tables.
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
m as (select * from dim_member),
e as (
select member_id, 'Mammogram' as screening_type, 0.6::double as expected_share, employer_id from m where coalesce(gender = 'F' and age >= 40, false)
union all
select member_id, 'Colonoscopy' as screening_type, 0.3::double as expected_share, employer_id from m where coalesce(gender = 'F' and age >= 40, false)
union all
select member_id, 'Cervical Screening' as screening_type, 0.1::double as expected_share, employer_id from m where coalesce(gender = 'F' and age >= 40, false)
union all
select member_id, 'Colonoscopy' as screening_type, 0.65::double as expected_share, employer_id from m where not coalesce(gender = 'F' and age >= 40, false) and coalesce(gender = 'M' and age >= 50, false)
union all
select member_id, 'Prostate Screening' as screening_type, 0.35::double as expected_share, employer_id from m where not coalesce(gender = 'F' and age >= 40, false) and coalesce(gender = 'M' and age >= 50, false)
union all
select member_id, 'Colonoscopy' as screening_type, 1.0::double as expected_share, employer_id from m where not coalesce(gender = 'F' and age >= 40, false) and not coalesce(gender = 'M' and age >= 50, false) and coalesce(age >= 50, false)
union all
select member_id, 'Cervical Screening' as screening_type, 0.7::double as expected_share, employer_id from m where not coalesce(gender = 'F' and age >= 40, false) and not coalesce(gender = 'M' and age >= 50, false) and not coalesce(age >= 50, false)
union all
select member_id, 'General Health Screening' as screening_type, 0.3::double as expected_share, employer_id from m where not coalesce(gender = 'F' and age >= 40, false) and not coalesce(gender = 'M' and age >= 50, false) and not coalesce(age >= 50, false)
)
select member_id, employer_id, screening_type, expected_share from e
where not exists (select 1 from fct f where f.member_id = e.member_id and f.screening_type = e.screening_type)
