-- Reference result of the supplied_score_classification_report query, in DuckDB SQL over the raw tables.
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
risk as (
    select p.screening_id, p.member_id, p.outcome as actual_completed,
           p.outcome_binary as actual_completed_binary, x.predicted_completion_probability,
           (case when x.predicted_completion_probability > 0.5 then 1 when x.predicted_completion_probability <= 0.5 then 0 end)::bigint as predicted_completed,
           case when x.predicted_completion_probability > 0 and x.predicted_completion_probability <= 0.4 then 'High Risk (Low Completion Likelihood)'
                when x.predicted_completion_probability > 0.4 and x.predicted_completion_probability <= 0.7 then 'Medium Risk (Moderate Completion Likelihood)'
                when x.predicted_completion_probability > 0.7 and x.predicted_completion_probability <= 1 then 'Low Risk (High Completion Likelihood)' end as risk_category,
           round(((1 - x.predicted_completion_probability) * 100)::varchar::decimal(38,20), 0)::double as non_completion_risk_score,
           case when x.predicted_completion_probability < 0.40 then 'Tier 1 - Critical Outreach'
                when x.predicted_completion_probability < 0.70 then 'Tier 2 - Standard Outreach'
                else 'Tier 3 - Monitor Only' end as outreach_priority,
           p.age_group, p.gender, p.screening_type, p.days_to_result, p.day_of_week_result_delivered,
           p.result_date, TIMESTAMPTZ '2025-06-30 00:00:00+00' as prediction_generated_at, p.employer_id
    from prep p join raw_followup_predictions x on p.screening_id = x.screening_id
),
scored as (select * from risk where predicted_completion_probability is not null),
c as (select count(*) filter (where actual_completed_binary = 1 and predicted_completed = 1) as tp,
             count(*) filter (where actual_completed_binary = 0 and predicted_completed = 1) as fp,
             count(*) filter (where actual_completed_binary = 1 and predicted_completed = 0) as fn,
             count(*) filter (where actual_completed_binary = 0 and predicted_completed = 0) as tn from scored),
k as (select *, coalesce((tp)::double / nullif((tp + fp)::double, 0), 0) as p1, coalesce((tp)::double / nullif((tp + fn)::double, 0), 0) as r1, coalesce((tn)::double / nullif((tn + fn)::double, 0), 0) as p0,
             coalesce((tn)::double / nullif((tn + fp)::double, 0), 0) as r0, tp + fn as s1, tn + fp as s0, tp + fp + fn + tn as n from c),
f as (select *, coalesce((2 * p1 * r1)::double / nullif((p1 + r1)::double, 0), 0) as f1_1, coalesce((2 * p0 * r0)::double / nullif((p0 + r0)::double, 0), 0) as f1_0 from k)
select '0' as label, p0 as precision, r0 as recall, f1_0 as f1, s0::bigint as support from f
union all select '1', p1, r1, f1_1, s1 from f
union all select 'accuracy', null, null, coalesce((tp + tn)::double / nullif((n)::double, 0), 0), n from f
union all select 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n from f
union all select 'weighted avg', (coalesce((p0 * s0 + p1 * s1)::double / nullif((n)::double, 0), 0)), (coalesce((r0 * s0 + r1 * s1)::double / nullif((n)::double, 0), 0)), (coalesce((f1_0 * s0 + f1_1 * s1)::double / nullif((n)::double, 0), 0)), n from f
