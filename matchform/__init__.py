"""matchform: football expected-goals analytics as Spark DataFrame jobs.

The package turns stored stat-site pages and warehouse tables into team
form, fixture difficulty and player form tables, and ranks players for
fantasy squad selection.  Every job is a composition of built-in Spark
DataFrame operations, so it scales from one league-season to every
league and season at once: league, season and team are part of every
group, window and join key.

Layout:

* ``sources``   - reading tables and the page archive, writing tables.
* ``functions`` - column expressions (page parsing, strict sums, ...).
* ``operators`` - reusable DataFrame building blocks (latest row per key,
  per-group limits, ranks).
* ``plans``     - the user-facing jobs, one module per subject.
* ``streaming`` - Structured Streaming versions of the upsert jobs.
* ``jobs``      - entry points taking ``(spark, data_dir)``.
"""

DEFAULT_AS_OF = "2025-01-24 12:00:00"
DEFAULT_SEASON = 2024
