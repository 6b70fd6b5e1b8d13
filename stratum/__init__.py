"""stratum: layered (raw → typed → report) batch pipelines on Apache Spark.

The package turns landed CSV deliveries into an append-only raw history
(bronze), refines the newest batch into typed, keyed tables (silver) through
a keyed upsert, and publishes report tables (gold), with a run log and
data-quality checks. Every operator is a function over DataFrames; the HR
hiring feeds in :mod:`stratum.feeds` are one configuration of them.
"""

__version__ = "0.1.0"
