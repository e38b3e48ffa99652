-- Reference result of the screening_eligibility_base query, in DuckDB SQL over the raw tables.
with dim_member as (
    select md5(coalesce((member_id)::varchar, '_dbt_utils_surrogate_key_null_')) as member_key, member_id, employer_id, first_name, last_name,
           date_of_birth, age, gender, state, zip_code, email, phone, high_risk_flag,
           case when age < 40 then 'Under 40' when age between 40 and 49 then '40-49'
                when age between 50 and 64 then '50-64' when age >= 65 then '65+' end as age_group, created_at, TIMESTAMPTZ '2025-06-30 00:00:00+00' as loaded_at
    from (select distinct * from (select *, (2025 - year(date_of_birth))::bigint as age from raw_members))
),
m as (select * from dim_member),
e as (
select member_id, 'Mammogram' as screening_type, 0.7::double as expected_share, employer_id from m where coalesce(gender = 'F' and age >= 40, false)
union all
select member_id, 'Colonoscopy' as screening_type, 0.3::double as expected_share, employer_id from m where coalesce(gender = 'F' and age >= 40, false)
union all
select member_id, 'Colonoscopy' as screening_type, 0.6::double as expected_share, employer_id from m where not coalesce(gender = 'F' and age >= 40, false) and coalesce(gender = 'M' and age >= 50, false)
union all
select member_id, 'Prostate Screening' as screening_type, 0.4::double as expected_share, employer_id from m where not coalesce(gender = 'F' and age >= 40, false) and coalesce(gender = 'M' and age >= 50, false)
union all
select member_id, 'Colonoscopy' as screening_type, 1.0::double as expected_share, employer_id from m where not coalesce(gender = 'F' and age >= 40, false) and not coalesce(gender = 'M' and age >= 50, false) and coalesce(age >= 50, false)
union all
select member_id, 'Cervical Screening' as screening_type, 0.5::double as expected_share, employer_id from m where not coalesce(gender = 'F' and age >= 40, false) and not coalesce(gender = 'M' and age >= 50, false) and not coalesce(age >= 50, false)
union all
select member_id, 'General Health Screening' as screening_type, 0.5::double as expected_share, employer_id from m where not coalesce(gender = 'F' and age >= 40, false) and not coalesce(gender = 'M' and age >= 50, false) and not coalesce(age >= 50, false)
)
select member_id, screening_type, expected_share from e
