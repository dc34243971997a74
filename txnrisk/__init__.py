"""txnrisk: payment-transaction risk scoring on Spark.

The package prepares labelled transactions, derives balance-consistency
features, trains and applies a logistic-regression fraud model, decodes and
scores transaction messages in batch or as a stream, and computes the
monitoring reports that sit on top of the scored table.

Layout:

* ``sources``   -- reading tables, CSV uploads and topic messages; sinks.
* ``functions`` -- column expressions (features, scoring, money, hashing).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- named jobs that read a data folder and compose operators.
* ``streaming`` -- Structured Streaming jobs and their sinks.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
