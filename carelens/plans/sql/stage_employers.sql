-- Reference result of the stage_employers query, in DuckDB SQL over the raw tables.
select *, TIMESTAMPTZ '2025-06-30 00:00:00+00' as loaded_at from raw_employers
