"""Harmonise OMOP-style health records and surveys into biobank-style tables with Spark.

Every transformation is a lazy ``DataFrame -> DataFrame`` function built from Spark's own joins,
aggregations, windows and array functions; only sinks, width discovery and global ordinals run jobs.

Sub-packages:

* ``sources``   - reading the record tables, CSV/TSV lookups and shards; writing CSV exports.
* ``functions`` - column expressions (ids, day counts, question cleaning, field names).
* ``operators`` - reusable table operators (cohort restriction, vocabulary mapping, ranking,
  ordered lookups, global ordinals, reshaping).
* ``plans``     - the pipelines: cohort, clinical extracts, CTV3 recoding, survey coding, reports.
* ``streaming`` - the same pipelines fed by Structured Streaming sources.
* ``jobs``      - one ``(spark, root)`` entry point per published query.
"""

__version__ = "0.1.0"
