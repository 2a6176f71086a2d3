"""Timberline: harvester production report analytics on Apache Spark.

The library turns StanForD 2010 harvest production reports (``.hpr`` XML) into
validated, deduplicated stem, log and worksite tables, and clusters or
classifies them with Spark MLlib. Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst plans, prunes and
distributes the work.

Packages:

* ``timberline.sources``   - readers and writers: report XML, report tables,
  the dataset store.
* ``timberline.functions`` - column expressions (species vocabulary, stem
  measures computed inside each stem).
* ``timberline.operators`` - the DataFrame operators.
* ``timberline.plans``     - whole jobs that read a folder of tables and return
  a result, one per published query.
* ``timberline.streaming`` - Structured Streaming versions of the ingest and
  summary jobs.
"""

__version__ = "0.1.0"
