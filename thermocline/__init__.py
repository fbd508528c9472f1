"""Spark-native pipeline for temperature-sensor readings.

Readings arrive as JSON messages on a topic or as uploaded CSV files. The
package decodes and cleans them, fits and applies a ridge-regression
temperature model, stores predictions, keeps a minute-keyed serving index in
sync, and reports on data quality, all as DataFrame transformations that run
the same way on a laptop and on a cluster.

Layout:

* ``functions``  -- Column-level building blocks (payload decoding, time
  parsing, CSV cells, numbers, model arithmetic).
* ``sources``    -- reading tables, topics (Kafka or a folder stand-in),
  JDBC, and the shared work folder.
* ``operators``  -- DataFrame -> DataFrame transformations: cleaning,
  profiling, per-device analytics, the ridge fit, scoring, index sync.
* ``plans``      -- end-to-end batch jobs that read stored tables and write
  their results (training, publishing, batch scoring, sync passes).
* ``streaming``  -- Structured Streaming jobs built on the same operators.
"""

__version__ = "0.1.0"
