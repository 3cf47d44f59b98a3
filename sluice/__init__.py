"""sluice: a Spark-native ingestion engine for REST API snapshots.

The package turns game-account API data into analytics tables: it lands raw
snapshot responses as JSON files, keeps a load ledger, flattens landed
documents into staging tables, merges them into current-state tables, plans
and runs per-character backfills through a request topic, and derives
history and quality reports from all of it.

Layout:
  functions/  column expressions (JSON bodies, dates, names, messages)
  operators/  DataFrame -> DataFrame building blocks
  sources/    readers and writers (tables, landing files, staging, topic, ledger, HTTP)
  plans/      the jobs, each callable as ``job(spark, tables_dir)``
  streaming/  Structured Streaming jobs over the request topic
"""

__all__ = ["session"]
