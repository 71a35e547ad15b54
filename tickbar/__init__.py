"""tickbar: market-trade analytics on Spark.

Raw exchange frames and Avro topic messages become validated trades; trades become
per-symbol event-time bars (average, high, low, volume, swing and an anomaly flag)
enriched with asset metadata and kept in a keyed bars table; dashboards and reports
read that table through ordinary DataFrame operators. Batch and streaming share the
same column functions.

Layout:
    functions/  column-level building blocks (JSON contract, amounts, wire header, Avro)
    operators/  DataFrame -> DataFrame transformations
    sources/    readers and writers (frames, topic, metadata, bars table)
    streaming/  Structured Streaming jobs
    plans/      whole jobs over a folder of tables, one function per job
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
