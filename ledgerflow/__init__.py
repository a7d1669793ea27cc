"""ledgerflow: validated, segmented retail transaction tables on Apache Spark.

The library turns a raw purchase feed into three layers of tables:

* Bronze: the feed loaded unchanged as text (``ledgerflow.sources``).
* Silver: every row normalised, parsed and validated once, then routed to a
  clean table or to a rejected table that lists every reason
  (``ledgerflow.operators.cleanse``).
* Gold: clean rows segmented with a K-means model on amount and item category
  (``ledgerflow.operators.model`` and ``ledgerflow.operators.kmeans``).

Each step is guarded by data-quality reports (``ledgerflow.operators.checks``)
and published atomically (``ledgerflow.operators.publish``).  Batch jobs live
in ``ledgerflow.plans`` and Structured Streaming jobs in ``ledgerflow.streaming``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
