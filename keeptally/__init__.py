"""keeptally: stateful user counting and the operational data around it, on Spark.

The library computes per-record running counts of users (overall and per age) for a
fleet of counting applications, keeps the counters' state as ordinary tables
(snapshots, retention, restore points), and turns the fleet's operational data
(status samples, checkpoint and snapshot attempts, metric points, raw log lines)
into audits, dashboards and alarms.

Layout:

* ``sources``   -- declared schemas and readers for the landed tables, synthetic users.
* ``functions`` -- column expressions (canonical names, UTC periods, log-line grammar).
* ``operators`` -- reusable DataFrame operators (first delivery, bucketed running
  counts, as-of lookups, interval splitting, runs of equal values, alarms).
* ``plans``     -- the batch jobs, each a function of ``(spark, base_dir)``.
* ``streaming`` -- Structured Streaming jobs and their exactly-once sinks.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
