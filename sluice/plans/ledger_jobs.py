"""Ledger jobs: what is waiting, what failed, which loads are suspect.

The read-only reports run over the given ledger table. ``ledger_mark`` and
``ledger_claim`` compute the ledger after a status change; the staging and
promotion jobs apply such changes as new row versions in the ledger store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.naming import needs_quoting, staging_table, table_name as table_name_of
from sluice.operators import ledger as ops
from sluice.sources.catalogue import load_catalogue
from sluice.sources.tables import read_table

SNAPSHOT_DOCS = {"character/list": "roster_docs", "user/achievement": "achievement_docs"}


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_ledger")


def caller_ids(ledger: DataFrame) -> DataFrame:
    """Ids a caller names in the sample runs: every ledger id plus its upper-case spelling.

    Ledger ids are lower-case, so the upper-case spellings exercise the
    exact, case-sensitive match and the unknown-id path over the whole table.
    """
    ids = ledger.select("uuid")
    return ids.unionByName(ids.select(F.upper("uuid").alias("uuid")))


def ledger_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads waiting to be staged (status READY)."""
    return ops.ledger_pending(_ledger(spark, tables_dir))


def ledger_backlog(spark: SparkSession, tables_dir: str, statuses=("READY", "STAGING")) -> DataFrame:
    """Loads per waiting status, 0 for a status with none, for a sensor deciding whether to run."""
    return ops.ledger_backlog(_ledger(spark, tables_dir), list(statuses))


def ledger_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table name, day and path of every named load, or an error for ids the ledger lacks."""
    ledger = _ledger(spark, tables_dir)
    return ops.ledger_lookup(ledger, caller_ids(ledger))


def ledger_mark(spark: SparkSession, tables_dir: str, status: str = "STAGING", now: str | None = None) -> DataFrame:
    """The ledger after marking every named id; ids matching zero or several rows change nothing."""
    ledger = _ledger(spark, tables_dir)
    stamp = F.lit(now).cast("timestamp") if now else F.current_timestamp()
    after, _errors = ops.ledger_mark(ledger, caller_ids(ledger), status, stamp)
    return after


def ledger_mark_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of a mark request that matched zero or several ledger rows."""
    ledger = _ledger(spark, tables_dir)
    return ops.ledger_mark(ledger, caller_ids(ledger), "STAGING", F.current_timestamp())[1]


def ledger_claim(spark: SparkSession, tables_dir: str, now: str | None = None) -> DataFrame:
    """The ledger after claiming every STAGING load for promotion."""
    stamp = F.lit(now).cast("timestamp") if now else F.current_timestamp()
    return ops.ledger_claim(_ledger(spark, tables_dir), stamp).select("uuid", "status", "update_date", "claimed")


def ledger_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts per dataset, day and error class."""
    return ops.ledger_failure_summary(_ledger(spark, tables_dir))


def duplicate_landed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths recorded by several ledger rows, which would be staged twice."""
    return ops.duplicate_landed_loads(_ledger(spark, tables_dir))


def document_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed documents per (dataset, path), counted once per path, repeats included."""
    parts = [read_table(spark, tables_dir, table).groupBy("source_path").agg(F.count(F.lit(1)).alias("documents"))
             .withColumn("data_name", F.lit(dataset)) for dataset, table in SNAPSHOT_DOCS.items()]
    return parts[0].unionByName(parts[1])


def ledger_file_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-failed snapshot load: does its file hold documents, and how many."""
    loads = _ledger(spark, tables_dir).where(
        (F.col("status") != "FAIL") & F.col("data_name").isin(list(SNAPSHOT_DOCS)))
    joined = loads.join(document_counts(spark, tables_dir), ["data_name", "source_path"], "left")
    documents = F.coalesce("documents", F.lit(0)).cast("bigint")
    return joined.select("uuid", "status", (documents > 0).alias("has_file"), documents.alias("documents"))


def dataset_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each load with the document array its dataset is flattened by, or an error."""
    catalogue = load_catalogue(read_table(spark, tables_dir, "dataset_catalogue"))
    array_column = catalogue.array_column_of(F.col("data_name"))
    return _ledger(spark, tables_dir).select(
        "uuid", "data_name", table_name_of(F.col("data_name")).alias("table_name"), array_column.alias("array_column"),
        F.when(array_column.isNull(), F.concat(F.lit("unknown dataset: "), F.col("data_name"))).alias("error"))


def table_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging and target table names of every dataset in the catalogue or the ledger."""
    names = (read_table(spark, tables_dir, "dataset_catalogue").select("dataset")
             .unionByName(_ledger(spark, tables_dir).select(F.col("data_name").alias("dataset"))).distinct())
    name = table_name_of(F.col("dataset"))
    return names.select("dataset", name.alias("table_name"), staging_table(F.col("dataset")).alias("staging_table"),
                        needs_quoting(name).alias("needs_quoting"))


LEDGER_PENDING_SQL = "SELECT uuid, data_name, date_info, source_path FROM load_ledger WHERE status = 'READY'"

LEDGER_BACKLOG_SQL = """
SELECT s.status, count(l.uuid) AS n FROM (VALUES ('READY'), ('STAGING')) s(status)
LEFT JOIN load_ledger l ON l.status = s.status GROUP BY s.status
"""

LEDGER_LOOKUP_SQL = """
WITH ids AS (SELECT DISTINCT uuid FROM (SELECT uuid FROM load_ledger UNION ALL SELECT upper(uuid) FROM load_ledger))
SELECT i.uuid, l.uuid IS NOT NULL AS found, replace(l.data_name, '/', '_') AS table_name, l.date_info, l.source_path,
       CASE WHEN l.uuid IS NULL THEN 'unknown load id' END AS error
FROM ids i LEFT JOIN load_ledger l ON l.uuid = i.uuid
"""

LEDGER_FAILURE_SUMMARY_SQL = """
SELECT data_name, date_info,
       CASE WHEN regexp_matches(msg, '^API request failed: [0-9]{3}')
            THEN 'http_' || substr(msg, 21, 3) ELSE 'other' END AS error_class,
       count(*) AS fails, count(DISTINCT source_path) AS paths
FROM load_ledger WHERE status = 'FAIL' GROUP BY 1, 2, 3
"""

DUPLICATE_LANDED_LOADS_SQL = """
SELECT source_path, count(*) AS n_rows, list_sort(list(DISTINCT status)) AS statuses,
       arg_max(status, (update_date, uuid)) AS latest_status
FROM load_ledger GROUP BY source_path HAVING count(*) >= 2
"""

LEDGER_FILE_RECONCILE_SQL = """
WITH docs AS (
  SELECT 'character/list' AS data_name, source_path, count(*) AS n FROM roster_docs GROUP BY 2
  UNION ALL SELECT 'user/achievement', source_path, count(*) FROM achievement_docs GROUP BY 2)
SELECT l.uuid, l.status, coalesce(d.n, 0) > 0 AS has_file, coalesce(d.n, 0) AS documents
FROM load_ledger l LEFT JOIN docs d ON d.data_name = l.data_name AND d.source_path = l.source_path
WHERE l.status <> 'FAIL' AND l.data_name IN ('character/list', 'user/achievement')
"""

DATASET_DISPATCH_SQL = """
SELECT l.uuid, l.data_name, replace(l.data_name, '/', '_') AS table_name, c.array_column,
       CASE WHEN c.array_column IS NULL THEN 'unknown dataset: ' || l.data_name END AS error
FROM load_ledger l LEFT JOIN dataset_catalogue c ON c.dataset = l.data_name
"""

TABLE_NAME_SQL = """
SELECT dataset, replace(dataset, '/', '_') AS table_name, 'stg.stg_' || replace(dataset, '/', '_') AS staging_table,
       regexp_matches(replace(dataset, '/', '_'), '[^a-z0-9_]') AS needs_quoting
FROM (SELECT dataset FROM dataset_catalogue UNION SELECT data_name FROM load_ledger)
"""

LEDGER_CLAIM_SQL = """
SELECT uuid, CASE WHEN status = 'STAGING' THEN 'PROCESSING' ELSE status END AS status,
       status = 'STAGING' AS claimed
FROM load_ledger
"""
