"""gamelens: Spark jobs for game telemetry and in-game chat analytics.

The package is organised the way a data team reads it:

* ``sources``   - declared schemas, readers and writers of the raw tables;
* ``functions`` - column expressions (UTC calendar parts, ages, prices,
  continents, hash splits) shared by many jobs;
* ``operators`` - DataFrame-in, DataFrame-out building blocks
  (aggregations, rankings, graph expansion, models);
* ``plans``     - whole queries that read a folder of tables and return one
  result DataFrame, plus the multi-step jobs that write tables;
* ``streaming`` - Structured Streaming versions of the incremental metrics.
"""

__version__ = "0.1.0"
