-- Reference result of the dim_employer query, in DuckDB SQL over the raw tables.
select md5(coalesce((employer_id)::varchar, '_dbt_utils_surrogate_key_null_')) as employer_key, *, TIMESTAMPTZ '2025-06-30 00:00:00+00' as loaded_at from raw_employers
