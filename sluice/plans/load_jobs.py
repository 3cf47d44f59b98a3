"""Loading landed files: manifest scans, staging, and promotion into current-state tables.

The ledger says which files are ready. One job stages all of them: it reads
every named path in a single scan, flattens each dataset with its document
array, writes the staging tables (replacing a file's earlier rows) and then
records STAGING or FAIL for every load as new ledger versions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.dates import local_date, path_date
from sluice.operators import flatten
from sluice.operators.ledger import LEDGER_COLUMNS, newest_load_per_path
from sluice.operators.merge import latest_per_key
from sluice.plans.ledger_jobs import caller_ids
from sluice.session import run_folder
from sluice.sources import landing, staging
from sluice.sources.documents import ROSTER_DOC_SCHEMA, LandedFiles, TableDocuments
from sluice.sources.landing import CORRUPT
from sluice.sources.ledger_store import LedgerStore
from sluice.sources.tables import read_table

# Snapshot datasets that have a flattening: dataset -> (staging table, document array, document table).
FLATTENINGS = {
    "character/list": ("character_list", flatten.ROSTER_ARRAY, "roster_docs"),
    "user/achievement": ("user_achievement", flatten.ACHIEVEMENT_ARRAY, "achievement_docs"),
}


def run_time(spark: SparkSession, now: str | None) -> Column:
    stamp = F.lit(now).cast("timestamp") if now else F.current_timestamp()
    return F.lit(spark.range(1).select(stamp.alias("t")).first()["t"]).cast("timestamp")


def _sources(spark: SparkSession, tables_dir: str) -> dict:
    return {ds: TableDocuments(read_table(spark, tables_dir, table)) for ds, (_, _, table) in FLATTENINGS.items()}


def manifest(loads: DataFrame, dataset: str) -> DataFrame:
    """Distinct paths of a dataset's loads with the newest load per path and its day."""
    rows = loads.where(F.col("data_name") == dataset)
    newest = newest_load_per_path(rows)
    days = rows.groupBy("source_path").agg(F.max("date_info").alias("date_info"))
    return newest.join(days, "source_path").withColumn("snapshot_date", F.to_date("date_info", "yyyyMMdd"))


def split_unreadable(docs: DataFrame, aside: str) -> tuple[DataFrame, DataFrame | None]:
    """Documents of readable files, and the paths of files that did not parse (``_bad``).

    Documents read from raw JSON carry ``_corrupt_record``; they are parsed
    once into ``aside`` so that staging and counting read that copy (Spark
    also refuses queries on raw JSON that use only the corrupt-record
    column). Documents from a table have no such column and pass through.
    """
    if CORRUPT not in docs.columns:
        return docs, None
    folder = f"{aside}_{uuid.uuid4().hex[:12]}"
    docs.write.mode("overwrite").parquet(folder)
    parsed = docs.sparkSession.read.parquet(folder)
    bad = (parsed.groupBy("source_path").agg(F.max(F.col(CORRUPT).isNotNull()).alias("_bad"))
           .where(F.col("_bad")))
    return parsed.join(bad.select("source_path"), "source_path", "left_anti").drop(CORRUPT), bad


def stage_loads(loads: DataFrame, sources: dict, staging_root: str) -> DataFrame:
    """Stage the files ``loads`` name; one outcome row per load (uuid, source_path, new_status, staged_rows, message).

    Each path is read and staged once, tagged with its newest load, however
    many loads name it; every load of the path reports the same count. A
    missing file, or one that does not parse, fails its loads and leaves the
    others to proceed.
    """
    outcomes = []
    for dataset, (table, array_col, _) in FLATTENINGS.items():
        paths = manifest(loads, dataset)
        docs, bad = split_unreadable(sources[dataset].read(paths), f"{staging_root.rstrip('/')}/_parsed_{table}")
        rows = (flatten.flatten_listed(docs, ["source_path", "account_id"], array_col)
                .join(paths.select("source_path", "load_id", "snapshot_date"), "source_path"))
        counts = staging.write_staging(rows, staging_root, table)
        if bad is not None:
            counts = counts.join(bad, "source_path", "full")
        else:
            counts = counts.withColumn("_bad", F.lit(None).cast("boolean"))
        outcomes.append(counts.withColumn("data_name", F.lit(dataset)))
    counts = outcomes[0].unionByName(outcomes[1])
    joined = loads.join(counts, ["data_name", "source_path"], "left")
    known = F.col("data_name").isin(list(FLATTENINGS))
    message = (F.when(~known, F.lit("unknown dataset"))
               .when(F.coalesce("_bad", F.lit(False)), F.lit("unreadable file"))
               .when(F.col("staged_rows").isNull(), F.lit("missing file")))
    return joined.select("uuid", "source_path",
                         F.when(message.isNull(), F.lit("STAGING")).otherwise(F.lit("FAIL")).alias("new_status"),
                         F.when(message.isNull(), F.col("staged_rows")).otherwise(F.lit(0)).cast("bigint")
                         .alias("staged_rows"),
                         message.alias("message"))


def record_outcomes(store: LedgerStore, loads: DataFrame, outcomes: DataFrame, now: Column) -> None:
    """Append the new status of every staged or failed load as a ledger version."""
    updated = loads.join(outcomes.select("uuid", "new_status", "message"), "uuid").select(
        "uuid", "data_name", "date_info", "source_path", F.col("new_status").alias("status"),
        F.coalesce("message", F.lit("")).alias("msg"), now.alias("update_date"))
    store.append(updated)


def kept(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Materialise rows once, to the run folder, and read them back.

    Used for what must not change while the job runs: the loads it works on
    (the ledger store it reads is appended to later in the same job) and
    its outcome rows.
    """
    rows.write.mode("overwrite").parquet(f"{folder}/{name}")
    return rows.sparkSession.read.parquet(f"{folder}/{name}")


def load_pending(spark: SparkSession, tables_dir: str, now: str | None = None,
                 folder: str | None = None) -> DataFrame:
    """Stage every READY load and advance it to STAGING or FAIL."""
    stamp = run_time(spark, now)
    folder = folder or run_folder(spark, "load_pending")
    store = LedgerStore(spark, folder, base=read_table(spark, tables_dir, "load_ledger"))
    loads = kept(store.current().where(F.col("status") == "READY"), folder, "loads")
    outcomes = kept(stage_loads(loads, _sources(spark, tables_dir), folder), folder, "outcomes")
    record_outcomes(store, loads, outcomes, stamp)
    return outcomes


def load_named(spark: SparkSession, tables_dir: str, ids: DataFrame | None = None, now: str | None = None,
               folder: str | None = None) -> DataFrame:
    """Stage the loads named by id, whatever their status; unknown ids are reported and write nothing."""
    stamp = run_time(spark, now)
    folder = folder or run_folder(spark, "load_named")
    base = read_table(spark, tables_dir, "load_ledger")
    store = LedgerStore(spark, folder, base=base)
    current = kept(store.current(), folder, "ledger_before")
    wanted = (ids if ids is not None else caller_ids(base)).select("uuid").distinct()
    loads = current.join(wanted, "uuid", "left_semi")
    staged = kept(stage_loads(loads, _sources(spark, tables_dir), folder), folder, "outcomes")
    record_outcomes(store, loads, staged, stamp)
    unknown = wanted.join(current.select("uuid"), "uuid", "left_anti").select(
        "uuid", F.lit(None).cast("string").alias("source_path"), F.lit("ERROR").alias("new_status"),
        F.lit(0).cast("bigint").alias("staged_rows"), F.lit("unknown load id").alias("message"))
    return staged.unionByName(unknown)


def manifest_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the roster files READY loads point to, each file once, tagged with its newest load."""
    loads = read_table(spark, tables_dir, "load_ledger").where(F.col("status") == "READY")
    paths = manifest(loads, "character/list")
    docs = TableDocuments(read_table(spark, tables_dir, "roster_docs")).read(paths)
    return docs.join(paths.select("source_path", "load_id"), "source_path").select(
        "source_path", "load_id", "account_id",
        flatten.array_size(flatten.ROSTER_ARRAY).cast("int").alias("n_characters"))


def manifest_missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest paths (READY roster loads) with no landed document."""
    loads = read_table(spark, tables_dir, "load_ledger").where(F.col("status") == "READY")
    paths = manifest(loads, "character/list").select("source_path")
    return paths.join(read_table(spark, tables_dir, "roster_docs").select("source_path"), "source_path", "left_anti")


def staging_append(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stage the READY roster files twice and read the staging table back: the second run replaces."""
    folder = folder or run_folder(spark, "staging_append")
    loads = read_table(spark, tables_dir, "load_ledger").where(F.col("status") == "READY")
    paths = manifest(loads, "character/list")
    docs = TableDocuments(read_table(spark, tables_dir, "roster_docs")).read(paths)
    rows = (flatten.flatten_listed(docs, ["source_path", "account_id"], flatten.ROSTER_ARRAY)
            .join(paths.select("source_path", "load_id", "snapshot_date"), "source_path"))
    for _ in range(2):
        staging.write_staging(rows, folder, "character_list")
    return staging.read_staging(spark, folder, "character_list").select(
        "load_id", "snapshot_date", "account_id", "ocid", "character_name", "world_name", "character_class",
        "character_level")


def staging_rerun_shrink(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stage every roster file, then those landed anew, and read the staging table back.

    A file landed anew has the rows of its new documents only, none if it has no documents left; all others stay.
    """
    folder = folder or run_folder(spark, "staging_rerun_shrink")
    stage_rosters_twice(spark, tables_dir, folder)
    return staging.read_staging(spark, folder, "character_list").select(
        "source_path", "snapshot_date", "account_id", "ocid", "character_name", "world_name", "character_class",
        "character_level")


def stage_rosters_twice(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Stage every roster file, then those landed anew with their new documents."""
    relanded = (read_table(spark, tables_dir, "relanded_rosters")
                .select("source_path", F.explode_outer("documents").alias("_document"))
                .select("source_path", "_document.*"))
    for docs in (read_table(spark, tables_dir, "roster_docs"), relanded):
        rows = flatten.flatten_listed(docs, ["source_path", "account_id"], flatten.ROSTER_ARRAY)
        staging.write_staging(rows.withColumn("snapshot_date", path_date(F.col("source_path"))), folder,
                              "character_list")


def json_scan_documents(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Land each roster path as a JSON array file, then read all files with the document schema."""
    folder = folder or run_folder(spark, "json_scan_documents")
    root = f"{folder}/landing"
    docs = read_table(spark, tables_dir, "roster_docs")
    records = docs.select("source_path", F.lit(0).alias("record_no"),
                          F.to_json(F.struct("account_id", "character_list")).alias("record"))
    landing.write_json_arrays(records, root).write.mode("overwrite").parquet(f"{folder}/landed_files")
    read = LandedFiles(spark, root, ROSTER_DOC_SCHEMA).read(spark.read.parquet(f"{folder}/landed_files"))
    return read.select("source_path", "account_id",
                       flatten.array_size(flatten.ROSTER_ARRAY).cast("int").alias("n_characters"))


ROSTER_COLUMNS = ["character_name", "world_name", "character_class", "character_level", "account_id"]


def merge_roster(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Latest snapshot per character wins; on a tie staged rows beat target rows, then the newest update."""
    target_rows = target.select("ocid", *ROSTER_COLUMNS, local_date(F.col("updated_at")).alias("snapshot_date"),
                                F.lit(0).alias("_staged"), "updated_at")
    staged_rows = staged.select("ocid", *ROSTER_COLUMNS, "snapshot_date", F.lit(1).alias("_staged"),
                                F.lit(None).cast("timestamp").alias("updated_at"))
    order = ["snapshot_date", "_staged", "updated_at", "account_id", "character_level", "character_name",
             "world_name", "character_class"]
    merged = latest_per_key(target_rows.unionByName(staged_rows), ["ocid"], order)
    return merged.select("ocid", "character_name", "world_name", "character_class", "character_level",
                         "account_id", "snapshot_date")


def claimed_loads(store: LedgerStore, claimant: str, stamp: Column, datasets: list[str]) -> DataFrame:
    """Claim all staged loads, and those in work for nobody by name; the loads of ``datasets`` that ``claimant`` then has.

    These include what an earlier run under the same name claimed but didn't finish. Promotions that run at the same time
    need different names.
    """
    unnamed = (F.col("status") == "PROCESSING") & F.col("claimed_by").isNull()
    store.claim(claimant, stamp, (F.col("status") == "STAGING") | unnamed)
    own = (F.col("status") == "PROCESSING") & (F.col("claimed_by") == claimant)
    return store.state().where(own & F.col("data_name").isin(datasets)).select(*LEDGER_COLUMNS)


def promote_roster(spark: SparkSession, tables_dir: str, now: str | None = None,
                   folder: str | None = None, claimant: str = "promotion") -> DataFrame:
    """Claim staged loads, merge their characters into the roster, write it anew, mark the loads DONE."""
    stamp = run_time(spark, now)
    folder = folder or run_folder(spark, "promote_roster")
    store = LedgerStore(spark, folder, base=read_table(spark, tables_dir, "load_ledger"))
    promoted = kept(claimed_loads(store, claimant, stamp, ["character/list"]), folder, "promoted_loads")
    paths = manifest(promoted, "character/list")
    docs = TableDocuments(read_table(spark, tables_dir, "roster_docs")).read(paths)
    staged = (flatten.flatten_character_list(docs).where(F.col("ocid").isNotNull())
              .join(paths.select("source_path", "snapshot_date"), "source_path"))
    merged = merge_roster(read_table(spark, tables_dir, "character_roster"), staged)
    target = f"{folder}/character_roster"
    merged.write.mode("overwrite").parquet(target)
    store.append(promoted.select("uuid", "data_name", "date_info", "source_path", F.lit("DONE").alias("status"),
                                 "msg", stamp.alias("update_date")))
    return spark.read.parquet(target)


def merge_achievements(staged: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Latest snapshot per (account, achievement) wins, then achieved_at, points and grade."""
    rows = staged if target is None else target.unionByName(staged)
    return latest_per_key(rows, ["account_id", "achievement_name"],
                          ["snapshot_date", "achieved_at", "achievement_points", "achievement_grade"])


def promote_staging(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Merge staged achievement rows into a current-state table written to a new location."""
    folder = folder or run_folder(spark, "promote_staging")
    loads = read_table(spark, tables_dir, "load_ledger").where(F.col("status").isin("STAGING", "PROCESSING"))
    paths = manifest(loads, "user/achievement")
    docs = TableDocuments(read_table(spark, tables_dir, "achievement_docs")).read(paths)
    staged = (docs.select("source_path", "account_id", F.explode(flatten.ACHIEVEMENT_ARRAY).alias("e"))
              .where(F.col("e").isNotNull() & F.col("e.achievement_name").isNotNull())
              .join(paths.select("source_path", "snapshot_date"), "source_path")
              .select("account_id", "e.achievement_name", "e.achievement_grade", "e.achievement_points",
                      "e.achieved_at", "snapshot_date"))
    target = f"{folder}/user_achievement"
    merge_achievements(staged).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("account_id", "achievement_name", "achievement_grade",
                                             "achievement_points", "achieved_at", "snapshot_date")


STAGING_RERUN_SHRINK_SQL = """
WITH docs AS (
  SELECT source_path, account_id, character_list FROM roster_docs
  WHERE source_path NOT IN (SELECT source_path FROM relanded_rosters)
  UNION ALL
  SELECT source_path, d.account_id, d.character_list
  FROM (SELECT source_path, unnest(documents) AS d FROM relanded_rosters))
SELECT source_path,
       CAST(try_strptime(nullif(regexp_extract(source_path, '([0-9]{8})_data\\.json$', 1), ''), '%Y%m%d') AS DATE) AS snapshot_date,
       account_id, e.ocid, e.character_name, e.world_name, e.character_class, e.character_level
FROM (SELECT source_path, account_id, unnest(character_list) AS e FROM docs)
"""

MANIFEST_SCAN_SQL = """
WITH m AS (SELECT source_path, arg_max(uuid, (update_date, uuid)) AS load_id FROM load_ledger
           WHERE status = 'READY' AND data_name = 'character/list' GROUP BY 1)
SELECT d.source_path, m.load_id, d.account_id, CAST(len(d.character_list) AS INTEGER) AS n_characters
FROM roster_docs d JOIN m USING (source_path)
"""

LOAD_PENDING_SQL = """
WITH r AS (SELECT * FROM load_ledger WHERE status = 'READY'),
c AS (SELECT 'character/list' AS data_name, source_path, sum(coalesce(len(character_list), 0)) AS n FROM roster_docs GROUP BY 2
      UNION ALL
      SELECT 'user/achievement', source_path, sum(coalesce(len(achievement_achieve), 0)) FROM achievement_docs GROUP BY 2)
SELECT r.uuid, r.source_path,
       CASE WHEN r.data_name NOT IN ('character/list', 'user/achievement') OR c.n IS NULL THEN 'FAIL' ELSE 'STAGING' END AS new_status,
       CAST(coalesce(c.n, 0) AS BIGINT) AS staged_rows,
       CASE WHEN r.data_name NOT IN ('character/list', 'user/achievement') THEN 'unknown dataset'
            WHEN c.n IS NULL THEN 'missing file' END AS message
FROM r LEFT JOIN c ON c.data_name = r.data_name AND c.source_path = r.source_path
"""

STAGING_APPEND_SQL = """
WITH m AS (SELECT source_path, arg_max(uuid, (update_date, uuid)) AS load_id, max(date_info) AS date_info FROM load_ledger
           WHERE status = 'READY' AND data_name = 'character/list' GROUP BY 1)
SELECT m.load_id, CAST(strptime(m.date_info, '%Y%m%d') AS DATE) AS snapshot_date, d.account_id,
       e.ocid, e.character_name, e.world_name, e.character_class, e.character_level
FROM roster_docs d JOIN m USING (source_path), (SELECT UNNEST(d.character_list) AS e)
"""

PROMOTE_STAGING_SQL = """
WITH p AS (SELECT source_path, max(date_info) AS date_info FROM load_ledger
           WHERE data_name = 'user/achievement' AND status IN ('STAGING', 'PROCESSING') GROUP BY 1),
s AS (SELECT d.account_id, e.achievement_name, e.achievement_grade, e.achievement_points, e.achieved_at,
             CAST(strptime(p.date_info, '%Y%m%d') AS DATE) AS snapshot_date
      FROM achievement_docs d JOIN p USING (source_path), (SELECT UNNEST(d.achievement_achieve) AS e)
      WHERE e IS NOT NULL AND e.achievement_name IS NOT NULL)
SELECT account_id, achievement_name, achievement_grade, achievement_points, achieved_at, snapshot_date FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, achievement_name ORDER BY snapshot_date DESC,
    achieved_at DESC NULLS LAST, achievement_points DESC NULLS LAST, achievement_grade DESC NULLS LAST) AS rn FROM s)
WHERE rn = 1
"""

PROMOTE_ROSTER_SQL = """
WITH p AS (SELECT source_path, max(date_info) AS date_info FROM load_ledger
           WHERE data_name = 'character/list' AND status IN ('STAGING', 'PROCESSING') GROUP BY 1),
s AS (SELECT e.ocid, e.character_name, e.world_name, e.character_class, e.character_level, d.account_id,
             CAST(strptime(p.date_info, '%Y%m%d') AS DATE) AS snapshot_date, 1 AS staged, NULL::TIMESTAMPTZ AS updated_at
      FROM roster_docs d JOIN p USING (source_path), (SELECT UNNEST(d.character_list) AS e) WHERE e.ocid IS NOT NULL),
t AS (SELECT ocid, character_name, world_name, character_class, character_level, account_id,
             CAST(timezone('Asia/Seoul', updated_at) AS DATE) AS snapshot_date, 0 AS staged, updated_at
      FROM character_roster),
u AS (SELECT * FROM s UNION ALL SELECT * FROM t)
SELECT ocid, character_name, world_name, character_class, character_level, account_id, snapshot_date FROM (
  SELECT *, row_number() OVER (PARTITION BY ocid ORDER BY snapshot_date DESC, staged DESC, updated_at DESC NULLS LAST,
    account_id DESC NULLS LAST, character_level DESC NULLS LAST, character_name DESC NULLS LAST,
    world_name DESC NULLS LAST, character_class DESC NULLS LAST) AS rn FROM u)
WHERE rn = 1
"""
