"""pitwall: a Spark-native lakehouse for motor-racing results.

Raw feeds (circuits, races, constructors, drivers, results, pit stops, lap
times, qualifying) arrive in dated deliveries.  pitwall loads them into typed,
partitioned Parquet tables, keeps them current with keyed upserts and
partition replacement, keeps queryable history for versioned tables, and
derives race results, season standings and dominance reports.

Everything runs as Spark DataFrame or SQL plans: the package only declares
them, Catalyst and the executors do the work.

Sub-packages:

* ``sources``    feed specifications and readers for every delivery format
* ``functions``  column expressions shared by the jobs
* ``operators``  reusable DataFrame operators: upserts, partition writes,
                 ranking, aggregates, data-quality checks
* ``history``    versioned tables (change rows plus commits)
* ``plans``      the end-to-end jobs and reports
* ``streaming``  Structured Streaming versions of the fact loads
"""

__version__ = "0.1.0"
