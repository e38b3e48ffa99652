with deliveries as (
    select *, date_trunc('month', ingested_at at time zone 'UTC')::date as delivered from raw_screenings
),
months as (
    select unnest(generate_series(min(delivered), max(delivered), interval 1 month))::date as statement_month
    from deliveries
),
states as (
    select m.statement_month, d.screening_id, arg_max(struct_pack(e := d.employer_id, c := d.cost), d.ingested_at) as s,
           min(d.delivered) as first_delivered
    from months m join deliveries d on d.delivered <= m.statement_month
    group by m.statement_month, d.screening_id
),
balances as (
    select s.e as employer_id, statement_month, sum(coalesce(s.c, 0)) as balance,
           count(*) filter (first_delivered = statement_month) as new_screenings,
           coalesce(sum(s.c) filter (first_delivered = statement_month), 0) as new_charges
    from states group by all
),
grid as (
    select b.employer_id, m.statement_month
    from (select employer_id, min(statement_month) as since from balances group by employer_id) b
    join months m on m.statement_month >= b.since
),
filled as (
    select g.employer_id, g.statement_month, coalesce(new_screenings, 0) as new_screenings,
           coalesce(new_charges, 0)::bigint as new_charges, coalesce(balance, 0)::bigint as balance
    from grid g left join balances b
      on b.employer_id is not distinct from g.employer_id and b.statement_month = g.statement_month
)
select employer_id, statement_month, new_screenings, new_charges,
       balance - new_charges - coalesce(lag(balance) over (
           partition by employer_id order by statement_month), 0) as adjustments, balance
from filled
