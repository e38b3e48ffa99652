with latest as (
    select distinct on (screening_id) * from raw_screenings order by screening_id, ingested_at desc
),
reported as (
    select screening_id, min(ingested_at) as at from raw_screenings
    where follow_up_needed and follow_up_completed group by screening_id
),
windows as (
    select l.screening_id, l.member_id, l.result_date, (l.result_date + 60)::date as window_end,
           case when l.follow_up_completed then (r.at at time zone 'UTC')::date end as completion_reported
    from latest l left join reported r using (screening_id)
    where l.follow_up_needed
),
judged as (
    select *, case when result_date is null then 'No result date'
                   when completion_reported <= window_end then 'Completed in window'
                   when completion_reported is not null then 'Completed late'
                   when window_end >= date '2025-06-30' then 'Window open'
                   else 'Not completed' end as outcome
    from windows
)
select *, (case when outcome = 'Completed in window' then 1
                when outcome in ('Completed late', 'Not completed') then 0 end)::bigint as outcome_binary
from judged
