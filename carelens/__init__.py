"""carelens: a Spark-native analytics engine for employer-sponsored preventive screening programs.

The package turns six raw program feeds (employers, members, enrollments, providers, screening
deliveries and supplied follow-up scores) into a star schema, an incrementally maintained
screening fact, client and internal marts, a follow-up completion model and declarative
data-quality reports. Every step is a DataFrame transformation; Spark plans and runs the work.

Layout:

- ``sources``: declared raw schemas, readers, CSV hand-off, table publishing and versioned tables.
- ``functions``: column expressions (surrogate keys, rates, bands, scores, date helpers).
- ``operators``: reusable table operators (latest version per key, keyed upsert, quality checks,
  distributed ranking, quantiles, classification metrics, rule expansion, id allocation).
- ``plans``: the models themselves (staging, dimensions, fact, summary, marts, follow-up
  analysis, model training and scoring, profiling, quality suites, nightly refresh).
- ``streaming``: Structured Streaming jobs that keep the fact and its aggregates current.
- ``queries``: one function per named query, taking ``(spark, data_dir)``.
"""

__all__ = ["params"]
