"""inboxlens: B2B email-outreach analytics on Spark.

The package generates a seeded, reproducible campaign dataset as distributed
Spark jobs, publishes it as documented catalog tables, and computes funnel
metrics (sends, deliveries, opens, clicks, first-time clicks, opt-outs and
spam reports) together with data-quality checks over the same tables.

Layout:

* ``functions``  column expressions: keyed random draws, weighted choices,
  date and id helpers, placeholder text.
* ``operators``  DataFrame-to-DataFrame building blocks: metrics, reports,
  checks, list expansion, sampling, the send funnel, text generation.
* ``sources``    table readers and the dataset generators.
* ``plans``      catalog publishing and the runnable jobs that read a data
  folder and return one DataFrame each.
* ``streaming``  incremental ingestion and incremental daily metrics.
"""

__version__ = "0.1.0"
