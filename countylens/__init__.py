"""County health and infrastructure analytics on Spark.

The package turns raw county data (census blocks, daily case files, hospital
forecasts, hospitals and their drive-time areas, health workers and a road
network) into county tables: block rollups, case histories, forecast peaks,
hospital capacity, drive-time reach and a percentile-based preparedness score
with state and national summaries.

Layout:

* ``sources``   -- readers for the input tables and files, and the writers.
* ``functions`` -- column expressions (rates, rounding, dates, geometry tests).
* ``operators`` -- reusable DataFrame operators (aggregates, ranking, spatial
  joins, shortest drive times, reshaping).
* ``plans``     -- the jobs: each takes ``(spark, root)`` where ``root`` is the
  folder holding the input tables, and returns a DataFrame.
* ``streaming`` -- incremental ingestion of daily case files.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
