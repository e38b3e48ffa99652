-- Reference result of the check_orphan_references query, in DuckDB SQL over the raw tables.
select 'raw_enrollments.member_id' as child, member_id as key_value, count(*) as rows from raw_enrollments where member_id is not null and member_id not in (select member_id from raw_members where member_id is not null) group by member_id
union all
select 'raw_screenings.member_id' as child, member_id as key_value, count(*) as rows from raw_screenings where member_id is not null and member_id not in (select member_id from raw_members where member_id is not null) group by member_id
union all
select 'raw_screenings.employer_id' as child, employer_id as key_value, count(*) as rows from raw_screenings where employer_id is not null and employer_id not in (select employer_id from raw_employers where employer_id is not null) group by employer_id
union all
select 'raw_screenings.provider_id' as child, provider_id as key_value, count(*) as rows from raw_screenings where provider_id is not null and provider_id not in (select provider_id from raw_providers where provider_id is not null) group by provider_id
union all
select 'raw_followup_predictions.screening_id' as child, screening_id as key_value, count(*) as rows from raw_followup_predictions where screening_id is not null and screening_id not in (select screening_id from raw_screenings where screening_id is not null) group by screening_id
