-- Reference result of the check_members_missing_required query, in DuckDB SQL over the raw tables.
select member_id, employer_id, date_of_birth,
       case when employer_id is null and date_of_birth is null then 'both'
            when employer_id is null then 'employer_id' else 'date_of_birth' end as missing
from raw_members where employer_id is null or date_of_birth is null
