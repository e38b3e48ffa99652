-- Reference result of the check_duplicate_screening_ids query, in DuckDB SQL over the raw tables.
select screening_id, count(*) as deliveries, count(distinct ingested_at) as versions,
       min(ingested_at) as first_ingested_at, max(ingested_at) as last_ingested_at
from raw_screenings group by screening_id having count(*) >= 2
