"""Daily snapshot collection: raw fetches -> landed JSON files -> ledger outcome rows.

Each row of ``snapshot_responses`` is one fetch attempt of a snapshot
dataset for one tenant and day. A usable attempt (status 200, JSON body) is
READY and its records are landed; any other attempt is FAIL with a message.
All attempts of a run are handled by one Spark job rather than one process
per file, and failures are counted and returned, never swallowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json_body import envelope_records, json_value, response_error, truncate_message
from sluice.functions.naming import landing_bucket, landing_key, landing_path as landing_path_of
from sluice.operators.common import evaluated_once
from sluice.session import run_folder
from sluice.sources import landing
from sluice.sources.ledger_store import LedgerStore
from sluice.sources.tables import read_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_responses")


def attempts(responses: DataFrame) -> DataFrame:
    """Each attempt with its landing path, parsed body (``_value``), status and message."""
    parsed = evaluated_once(responses.withColumn(
        "_value", F.when(F.col("http_status") == 200, json_value(F.col("body")))))
    error = response_error(F.col("http_status"), F.col("body"), F.col("_value"))
    return parsed.select(
        "*", landing_path_of(F.col("tenant"), F.col("dataset"), F.col("logical_date")).alias("source_path"),
        F.when(error.isNull(), F.lit("READY")).otherwise(F.lit("FAIL")).alias("status"),
        truncate_message(F.coalesce(error, F.lit(""))).alias("message"))


def unwrapped_records(attempted: DataFrame) -> DataFrame:
    """(fetch_id, record_no, record) for every READY attempt; record is JSON text."""
    return (attempted.where(F.col("status") == "READY")
            .select("fetch_id", "source_path", F.posexplode(envelope_records(F.col("_value"))).alias("record_no", "_r"))
            .select("fetch_id", "source_path", F.col("record_no").cast("int").alias("record_no"),
                    F.to_json("_r").alias("record")))


def load_ids(fetch_id: Column, stamp: Column) -> Column:
    """A UUID-shaped id derived from the attempt and the run time, so a retried task yields the same id."""
    h = F.sha2(F.concat_ws("|", F.lit("load"), fetch_id.cast("string"), stamp.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def ledger_rows(attempted: DataFrame, now: Column) -> DataFrame:
    """One ledger row per attempt (plus ``fetch_id``)."""
    return attempted.select(
        "fetch_id", load_ids(F.col("fetch_id"), now).alias("load_id"), F.col("dataset").alias("data_name"),
        F.date_format("logical_date", "yyyyMMdd").alias("date_info"), "source_path", "status",
        F.col("message").alias("msg"), now.alias("update_date"))


def winning_files(responses: DataFrame, classified: DataFrame) -> DataFrame:
    """(source_path, content): the records of each path's winning attempt as one JSON array.

    Only the winners' bodies are parsed again, and each stays in its row.
    """
    winners = responses.join(winning_attempts(classified).select("fetch_id"), "fetch_id", "left_semi")
    return attempts(winners).select("source_path", F.to_json(envelope_records(F.col("_value"))).alias("content"))


def landing_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket, object key and path where each snapshot fetch lands."""
    responses = _responses(spark, tables_dir)
    bucket = landing_bucket(F.col("tenant"))
    key = landing_key(F.col("dataset"), F.col("logical_date"))
    return responses.select("fetch_id", bucket.alias("bucket"), key.alias("object_key"),
                            F.concat(bucket, F.lit("/"), key).alias("source_path"))


def envelope_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records each successful snapshot response stands for, numbered within the response."""
    return unwrapped_records(attempts(_responses(spark, tables_dir))).select("fetch_id", "record_no", "record")


def ledger_append(spark: SparkSession, tables_dir: str, now: str | None = None,
                  folder: str | None = None) -> DataFrame:
    """Append one ledger row per attempt to a ledger store seeded with the given ledger."""
    stamp = F.lit(now).cast("timestamp") if now else F.current_timestamp()
    folder = folder or run_folder(spark, "ledger_append")
    store = LedgerStore(spark, folder, base=read_table(spark, tables_dir, "load_ledger"))
    stamp = _fixed_now(spark, stamp)
    rows = ledger_rows(attempts(_responses(spark, tables_dir)), stamp)
    store.append(rows.withColumnRenamed("load_id", "uuid"))
    written = store.versions().where(F.col("version") > 0).withColumnRenamed("uuid", "load_id")
    ids = _responses(spark, tables_dir).select("fetch_id", load_ids(F.col("fetch_id"), stamp).alias("load_id"))
    return ids.join(written, "load_id").select(
        "fetch_id", "load_id", "data_name", "date_info", "source_path", "status", "msg", "update_date")


def _fixed_now(spark: SparkSession, stamp: Column) -> Column:
    """Evaluate 'now' once on the driver so every row and every retry carries the same time."""
    value = spark.range(1).select(stamp.alias("t")).first()["t"]
    return F.lit(value).cast("timestamp")


def classify_attempts(responses: DataFrame) -> DataFrame:
    """One row per attempt: path, READY or FAIL, message and record count (bodies parsed once)."""
    attempted = attempts(responses)
    count = F.when(F.col("status") == "READY", F.size(envelope_records(F.col("_value")))).otherwise(F.lit(0))
    return attempted.select("fetch_id", "tenant", "dataset", "logical_date", "fetched_at", "source_path", "status",
                            "message", count.cast("bigint").alias("record_count"))


def winning_attempts(classified: DataFrame) -> DataFrame:
    """The fetch id of each path's READY attempt with the latest fetch time (ties: greatest id)."""
    return (classified.where(F.col("status") == "READY").groupBy("source_path")
            .agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")))


def ingest_snapshots(spark: SparkSession, tables_dir: str, now: str | None = None,
                     folder: str | None = None) -> DataFrame:
    """Land every READY attempt's records and append one ledger row per attempt.

    Returns one row per attempt: path, READY or FAIL, record count, message
    and load id. A later READY attempt for a path replaces its file. Bodies
    are parsed once to classify every attempt (the small result is written to
    the run folder) and once more only for the attempts that are landed.
    """
    stamp = _fixed_now(spark, F.lit(now).cast("timestamp") if now else F.current_timestamp())
    folder = folder or run_folder(spark, "ingest_snapshots")
    store = LedgerStore(spark, folder, base=read_table(spark, tables_dir, "load_ledger"))
    return collect_snapshots(_responses(spark, tables_dir), store, folder, stamp)


def collect_snapshots(responses: DataFrame, store: LedgerStore, folder: str, stamp: Column) -> DataFrame:
    """Land the winning attempts below ``folder``/landing, then record every attempt; one row per attempt."""
    spark = responses.sparkSession
    classify_attempts(responses).write.mode("overwrite").parquet(f"{folder}/attempts")
    classified = spark.read.parquet(f"{folder}/attempts")
    landing.write_files(winning_files(responses, classified), f"{folder}/landing").write.mode("overwrite").parquet(f"{folder}/landed_files")
    store.append(ledger_rows(classified, stamp).drop("fetch_id").withColumnRenamed("load_id", "uuid"))
    return classified.select("fetch_id", "source_path", "status", "record_count", "message",
                             load_ids(F.col("fetch_id"), stamp).alias("load_id"))


def failure_counts(ingested: DataFrame) -> DataFrame:
    """Attempts per status from an ``ingest_snapshots`` result."""
    return ingested.groupBy("status").agg(F.count(F.lit(1)).alias("attempts"))


def landing_write(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Land every path's winning records, twice, and read the files back.

    Writing a second time must leave the same files, since each write replaces a path's file rather than appending to it.
    The files' contents are computed once and kept in the run folder for both writes.
    """
    folder = folder or run_folder(spark, "landing_write")
    root = f"{folder}/landing"
    responses = _responses(spark, tables_dir)
    winning_files(responses, classify_attempts(responses)).write.mode("overwrite").parquet(f"{folder}/contents")
    contents = spark.read.parquet(f"{folder}/contents")
    for _ in range(2):
        landing.write_files(contents, root).write.mode("overwrite").parquet(f"{folder}/landed_files")
    return landing.array_sizes(spark.read.parquet(f"{folder}/landed_files"), root)


def collection_coverage_gaps(spark: SparkSession, tables_dir: str, last_day: str = "2024-04-30") -> DataFrame:
    """Tenant, dataset and day combinations with no successful fetch since the pair's first fetch."""
    responses = _responses(spark, tables_dir)
    attempted = attempts(responses)
    per_day = attempted.groupBy("tenant", "dataset", "logical_date").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.col("status") == "READY").alias("succeeded"))
    spans = (responses.groupBy("tenant", "dataset").agg(F.min("logical_date").alias("first_day"))
             .where(F.col("first_day") <= F.lit(last_day).cast("date")))
    days = spans.select("tenant", "dataset", F.explode(F.sequence(
        "first_day", F.lit(last_day).cast("date"), F.expr("INTERVAL 1 DAY"))).alias("logical_date"))
    joined = days.join(per_day, ["tenant", "dataset", "logical_date"], "left")
    return (joined.where(~F.coalesce("succeeded", F.lit(False)))
            .select("tenant", "dataset", F.col("logical_date").alias("missing_date"),
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")))


def snapshot_freshness(spark: SparkSession, tables_dir: str, last_day: str = "2024-04-30") -> DataFrame:
    """Per tenant and snapshot dataset: last day with a successful fetch and its lag behind ``last_day``."""
    attempted = attempts(_responses(spark, tables_dir))
    ready = F.col("status") == "READY"
    return (attempted.groupBy("tenant", "dataset")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count(F.when(ready, 1)).alias("successes"),
                 F.max(F.when(ready, F.col("logical_date"))).alias("last_success"))
            .withColumn("lag_days", F.datediff(F.lit(last_day).cast("date"), F.col("last_success"))))


LANDING_PATH_SQL = """
SELECT fetch_id, 'landing-' || tenant AS bucket, dataset || '/' || strftime(logical_date, '%Y%m%d') || '_data.json' AS object_key,
       'landing-' || tenant || '/' || dataset || '/' || strftime(logical_date, '%Y%m%d') || '_data.json' AS source_path
FROM snapshot_responses
"""

_ATTEMPTS_SQL = """
  SELECT *, 'landing-' || tenant || '/' || dataset || '/' || strftime(logical_date, '%Y%m%d') || '_data.json' AS source_path,
         coalesce(http_status = 200 AND json_valid(body), false) AS ready
  FROM snapshot_responses
"""

COLLECTION_COVERAGE_GAPS_SQL = f"""
WITH a AS ({_ATTEMPTS_SQL}),
per_day AS (SELECT tenant, dataset, logical_date, count(*) AS attempts, bool_or(ready) AS ok FROM a GROUP BY 1, 2, 3),
days AS (SELECT tenant, dataset, CAST(unnest(generate_series(min(logical_date), DATE '2024-04-30', INTERVAL 1 DAY)) AS DATE) AS d
         FROM a GROUP BY 1, 2)
SELECT days.tenant, days.dataset, days.d AS missing_date, coalesce(p.attempts, 0) AS attempts
FROM days LEFT JOIN per_day p ON p.tenant = days.tenant AND p.dataset = days.dataset AND p.logical_date = days.d
WHERE NOT coalesce(p.ok, false)
"""

LANDING_WRITE_SQL = f"""
WITH a AS ({_ATTEMPTS_SQL}),
w AS (SELECT source_path, arg_max(body, (fetched_at, fetch_id)) AS body FROM a WHERE ready GROUP BY 1)
SELECT source_path,
       CASE WHEN json_type(body) = 'OBJECT' AND json_array_length(json_keys(body)) = 1
                 AND json_type(body, '$.' || to_json(json_keys(body)[1])) = 'ARRAY'
              THEN json_array_length(body, '$.' || to_json(json_keys(body)[1]))
            WHEN json_type(body) = 'ARRAY' THEN json_array_length(body)
            ELSE 1 END AS records
FROM w
"""

SNAPSHOT_FRESHNESS_SQL = f"""
SELECT tenant, dataset, count(*) AS attempts, count(*) FILTER (WHERE ready) AS successes,
       max(logical_date) FILTER (WHERE ready) AS last_success,
       CAST(DATE '2024-04-30' - max(logical_date) FILTER (WHERE ready) AS INTEGER) AS lag_days
FROM ({_ATTEMPTS_SQL}) GROUP BY 1, 2
"""
