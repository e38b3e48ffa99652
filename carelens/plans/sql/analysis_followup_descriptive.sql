-- Reference result of the analysis_followup_descriptive query, in DuckDB SQL over the raw tables.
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
prep as (
    select f.screening_id, f.screening_key, f.member_id, f.member_key,
           (f.follow_up_completed_flag = 1) as outcome, (case when f.follow_up_completed_flag = 1 then 1 else 0 end)::bigint as outcome_binary,
           m.age_group, (case when m.age_group = 'Under 40' then 1 else 0 end)::bigint as age_under_40, (case when m.age_group = '40-49' then 1 else 0 end)::bigint as age_40_49,
           (case when m.age_group = '50-64' then 1 else 0 end)::bigint as age_50_64, (case when m.age_group = '65+' then 1 else 0 end)::bigint as age_65_plus,
           m.gender, (case when m.gender = 'M' then 1 else 0 end)::bigint as gender_male, (case when m.gender = 'F' then 1 else 0 end)::bigint as gender_female,
           (case when m.gender = 'Other' then 1 else 0 end)::bigint as gender_other, f.screening_type,
           (case when f.screening_type = 'Mammogram' then 1 else 0 end)::bigint as screening_mammogram,
           (case when f.screening_type = 'Colonoscopy' then 1 else 0 end)::bigint as screening_colonoscopy,
           (case when f.screening_type = 'Prostate Screening' then 1 else 0 end)::bigint as screening_prostate,
           (case when f.screening_type = 'Cervical Screening' then 1 else 0 end)::bigint as screening_cervical,
           (case when f.screening_type is not null and f.screening_type not in ('Mammogram', 'Colonoscopy', 'Prostate Screening', 'Cervical Screening') then 1 else 0 end)::bigint as screening_other,
           f.days_to_result, dayname(f.result_date) as day_of_week_result_delivered,
           (case when dayname(f.result_date) = 'Monday' then 1 else 0 end)::bigint as day_monday, (case when dayname(f.result_date) = 'Tuesday' then 1 else 0 end)::bigint as day_tuesday,
           (case when dayname(f.result_date) = 'Wednesday' then 1 else 0 end)::bigint as day_wednesday, (case when dayname(f.result_date) = 'Thursday' then 1 else 0 end)::bigint as day_thursday,
           (case when dayname(f.result_date) = 'Friday' then 1 else 0 end)::bigint as day_friday, (case when dayname(f.result_date) = 'Saturday' then 1 else 0 end)::bigint as day_saturday,
           (case when dayname(f.result_date) = 'Sunday' then 1 else 0 end)::bigint as day_sunday,
           f.screening_date, f.result_date, f.result, f.cost, m.high_risk_flag,
           TIMESTAMPTZ '2025-06-30 00:00:00+00' as analysis_timestamp, f.employer_id
    from fct f join dim_member m on f.member_key = m.member_key
    where f.follow_up_needed
),
seg as (
    select 'Overall' as segment_type, 'All Records' as segment_value, count(*) as total_records,
           coalesce(sum(outcome_binary), 0) as completed from prep
    union all select 'Age Group', age_group, count(*), sum(outcome_binary) from prep group by age_group
    union all select 'Gender', gender, count(*), sum(outcome_binary) from prep group by gender
    union all select 'Screening Type', screening_type, count(*), sum(outcome_binary) from prep group by screening_type
    union all select 'Day of Week', day_of_week_result_delivered, count(*), sum(outcome_binary) from prep group by day_of_week_result_delivered
    union all select 'Days to Result', band, count(*), sum(outcome_binary) from (select *, case when days_to_result <= 7 then '≤7 days' when days_to_result between 8 and 14 then '8-14 days'
                when days_to_result between 15 and 21 then '15-21 days' else '>21 days' end as band from prep) group by band
)
select segment_type, segment_value, total_records::bigint as total_records, completed::bigint as completed,
       round((((completed)::double * 100 / nullif((total_records)::double, 0)))::varchar::decimal(38,20), 1)::double as completion_rate_pct, TIMESTAMPTZ '2025-06-30 00:00:00+00' as calculated_at
from seg
order by segment_type, completion_rate_pct desc nulls last, segment_value nulls first
