"""Customer-value analytics on retail invoice lines, built on Spark DataFrames.

The package cleans raw invoice lines, derives recency / frequency / monetary
(RFM) tables per customer, fits a least-squares model of customer value,
scores customers into quintiles and rule-based segments, and produces the
reporting tables (KPIs, monthly revenue, chart data) that sit on top.

Layout:

* ``shopvalue.functions``  column expressions (id normalisation, date parsing,
  segment rules, rounding) that stay inside whole-stage codegen;
* ``shopvalue.sources``    readers for delivered files (CSV exports held as
  bytes, .xlsx workbooks) and for the delivered scored-customer export;
* ``shopvalue.operators``  DataFrame -> DataFrame building blocks;
* ``shopvalue.plans``      composite batch jobs that write tables and files;
* ``shopvalue.streaming``  Structured Streaming versions of the ingest,
  cleaning and aggregation jobs;
* ``shopvalue.jobs``       one function per named job, taking
  ``(spark, data_dir)`` and reading the tables stored there.
"""

__version__ = "0.1.0"
