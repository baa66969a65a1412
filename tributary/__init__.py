"""tributary: enrich commerce event streams with changing reference data on
Apache Spark.

Prices are joined to the product version current for them, on live streams
(Structured Streaming with keyed state and event-time timers) or over stored
history (as-of joins).  On top of the join sit purchase orders, a sales ledger,
topic records, metric points and a set of reports over the same feeds.
"""

__version__ = "0.1.0"
