-- Reference result of the check_unknown_categories query, in DuckDB SQL over the raw tables.
select 'raw_members' as table_name, 'gender' as column_name, gender as value, count(*) as rows from raw_members where gender is not null and gender not in ('M', 'F', 'Other') group by gender
union all
select 'raw_enrollments' as table_name, 'enrollment_channel' as column_name, enrollment_channel as value, count(*) as rows from raw_enrollments where enrollment_channel is not null and enrollment_channel not in ('Email', 'Portal', 'Phone', 'HR Event') group by enrollment_channel
union all
select 'raw_enrollments' as table_name, 'status' as column_name, status as value, count(*) as rows from raw_enrollments where status is not null and status not in ('Active', 'Completed', 'Inactive') group by status
union all
select 'raw_screenings' as table_name, 'screening_type' as column_name, screening_type as value, count(*) as rows from raw_screenings where screening_type is not null and screening_type not in ('Mammogram', 'Colonoscopy', 'Prostate Screening', 'Cervical Screening', 'General Health Screening') group by screening_type
union all
select 'raw_screenings' as table_name, 'result' as column_name, result as value, count(*) as rows from raw_screenings where result is not null and result not in ('Normal', 'Abnormal - Benign', 'Cancer Detected') group by result
union all
select 'raw_providers' as table_name, 'specialty' as column_name, specialty as value, count(*) as rows from raw_providers where specialty is not null and specialty not in ('Radiology', 'Oncology', 'Primary Care', 'Gastroenterology', 'Pathology') group by specialty
