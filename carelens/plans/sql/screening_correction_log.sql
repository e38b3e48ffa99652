with deliveries as (
    select distinct on (screening_id, ingested_at) * from raw_screenings
),
told as (
    select screening_id, ingested_at, unnest([
        {'column_name': 'member_id', 'value': member_id},
        {'column_name': 'employer_id', 'value': employer_id},
        {'column_name': 'provider_id', 'value': provider_id},
        {'column_name': 'screening_type', 'value': screening_type},
        {'column_name': 'screening_date', 'value': screening_date::varchar},
        {'column_name': 'result', 'value': result},
        {'column_name': 'result_date', 'value': result_date::varchar},
        {'column_name': 'follow_up_needed', 'value': follow_up_needed::varchar},
        {'column_name': 'follow_up_completed', 'value': follow_up_completed::varchar},
        {'column_name': 'cost', 'value': cost::varchar}]) as t
    from deliveries
),
compared as (
    select screening_id, ingested_at, t.column_name as column_name,
           lag(t.value) over w as old_value, t.value as new_value, row_number() over w as place
    from told
    window w as (partition by screening_id, t.column_name order by ingested_at)
)
select screening_id, ingested_at, column_name, old_value, new_value
from compared
where place > 1 and old_value is distinct from new_value
