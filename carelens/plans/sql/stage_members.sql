-- Reference result of the stage_members query, in DuckDB SQL over the raw tables.
select member_id, employer_id, first_name, last_name, date_of_birth, (2025 - year(date_of_birth))::bigint as age, gender,
       state, zip_code, email, phone, high_risk_flag, created_at, TIMESTAMPTZ '2025-06-30 00:00:00+00' as loaded_at
from raw_members
