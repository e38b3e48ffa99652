-- Reference result of the late_arrival_profile query, in DuckDB SQL over the raw tables.
with d as (
    select s.*, (s.ingested_at at time zone 'UTC')::date as ingest_day,
           ((s.ingested_at at time zone 'UTC')::date - s.screening_date)::bigint as lag,
           s.ingested_at > min(s.ingested_at) over (partition by s.screening_id) as redelivered
    from raw_screenings s
),
v as (select *, date_trunc('month', ingest_day)::date as ingest_month,
             row_number() over (partition by date_trunc('month', ingest_day) order by lag) as rn,
             count(*) over (partition by date_trunc('month', ingest_day)) as n from d)
select ingest_month, count(*) as deliveries, count(*) filter (where redelivered) as redeliveries,
       count(*) filter (where lag > 7) as late_over_7_days, max(lag) as max_lag_days,
       max(case when rn = ceil(0.5 * n) then lag end) as median_lag_days
from v group by ingest_month
