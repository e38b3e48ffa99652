-- Reference result of the dim_provider query, in DuckDB SQL over the raw tables.
select md5(coalesce((provider_id)::varchar, '_dbt_utils_surrogate_key_null_')) as provider_key, *, TIMESTAMPTZ '2025-06-30 00:00:00+00' as loaded_at from raw_providers
