"""stationframe: weather-station analytics as composable Spark DataFrame jobs.

The package is organised by role:

* ``sources``   – schemas, file readers and writers, raw feed-line parsing.
* ``functions`` – column expressions (date parsing, unit scaling, quality tests).
* ``operators`` – DataFrame-to-DataFrame building blocks (cleaning, reshaping,
  statistics, ranking, sampling, regression, classification).
* ``plans``     – the analysis jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` – Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
