"""The daily snapshot flow from API responses to current-state tables, each step reading what the last one wrote.

1. ``collect_snapshots`` lands one JSON file per tenant, dataset and day, and records every attempt in the ledger.
2. ``stage_landed`` reads the files that READY loads name and stages their documents. A missing or corrupt file fails only
   its own loads.
3. ``promote_staged`` claims the staged loads, merges their rows into the current-state tables and marks the loads DONE.

A rerun, or a later day's run, of any step goes on from the ledger. Running the same responses again leaves every table as
it is and adds ledger rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.dates import local_date
from sluice.operators.merge import latest_per_key
from sluice.plans import load_jobs
from sluice.plans.snapshot_jobs import collect_snapshots
from sluice.session import run_folder
from sluice.sources import staging
from sluice.sources.documents import ACHIEVEMENT_DOC_SCHEMA, ROSTER_DOC_SCHEMA, LandedFiles
from sluice.sources.ledger_store import LedgerStore
from sluice.sources.state_table import StateTable
from sluice.sources.tables import read_table

DOCUMENTS = {"character/list": ROSTER_DOC_SCHEMA, "user/achievement": ACHIEVEMENT_DOC_SCHEMA}
#: What decides between rows of a character with the same snapshot date, after the target's update time.
ROSTER_ORDER = ["account_id", "character_name", "world_name", "character_class", "character_level"]


def stage_landed(store: LedgerStore, folder: str, stamp: Column) -> DataFrame:
    """Stage the files of all READY loads; one outcome row per load. Datasets without a staging table stay READY."""
    spark = store.spark
    ready = (F.col("status") == "READY") & F.col("data_name").isin(list(DOCUMENTS))
    loads = load_jobs.kept(store.current().where(ready), folder, "ready_loads")
    sources = {dataset: LandedFiles(spark, f"{folder}/landing", schema) for dataset, schema in DOCUMENTS.items()}
    outcomes = load_jobs.kept(load_jobs.stage_loads(loads, sources, folder), folder, "staging_outcomes")
    load_jobs.record_outcomes(store, loads, outcomes, stamp)
    return outcomes


def roster_state(roster: DataFrame) -> DataFrame:
    """A character table with update times in the form of the promoted one: snapshot dates are days in Seoul."""
    return roster.select("ocid", *ROSTER_ORDER, local_date(F.col("updated_at")).alias("snapshot_date"), "updated_at")


def merge_roster(target: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per character: the latest snapshot wins, then staged rows, then the latest update; nothing is deleted."""
    rows = target.withColumn("staged", F.lit(0)).unionByName(
        staged.withColumns({"staged": F.lit(1), "updated_at": F.lit(None).cast("timestamp")}))
    return latest_per_key(rows, ["ocid"], ["snapshot_date", "staged", "updated_at", *ROSTER_ORDER]).drop("staged")


def promote_staged(store: LedgerStore, folder: str, roster: DataFrame, stamp: Column,
                   claimant: str = "promotion") -> DataFrame:
    """Merge the files of all staged loads into the character and achievement tables; returns the character table.

    ``roster`` seeds the character table on the first run. Loads that an earlier run of the same
    ``claimant`` claimed but didn't finish are taken up again.
    """
    spark = store.spark
    claimed = load_jobs.kept(load_jobs.claimed_loads(store, claimant, stamp, list(DOCUMENTS)), folder, "claimed_loads")

    def staged(dataset: str) -> DataFrame:
        paths = claimed.where(F.col("data_name") == dataset).select("source_path").distinct()
        rows = staging.read_staging(spark, folder, load_jobs.FLATTENINGS[dataset][0])
        return rows.join(paths, "source_path", "left_semi")

    characters = StateTable(spark, f"{folder}/character_roster")
    new = staged("character/list").where("ocid is not null").select("ocid", *ROSTER_ORDER, "snapshot_date")
    held = characters.read()
    promoted = characters.write(merge_roster(roster_state(roster) if held is None else held, new))

    achievements = StateTable(spark, f"{folder}/user_achievement")
    new = staged("user/achievement").where("achievement_name is not null").select(
        "account_id", "achievement_name", "achievement_grade", "achievement_points", "achieved_at", "snapshot_date")
    achievements.write(load_jobs.merge_achievements(new, achievements.read()))

    store.append(claimed.select("uuid", "data_name", "date_info", "source_path", F.lit("DONE").alias("status"), "msg",
                                stamp.alias("update_date")))
    return promoted


def snapshot_to_roster(spark: SparkSession, tables_dir: str, now: str | None = None, folder: str | None = None) -> DataFrame:
    """Land, stage and promote all snapshot responses; the character table with the day of each row's snapshot."""
    stamp = load_jobs.run_time(spark, now)
    folder = folder or run_folder(spark, "snapshot_to_roster")
    store = LedgerStore(spark, folder)
    collect_snapshots(read_table(spark, tables_dir, "snapshot_responses"), store, folder, stamp)
    stage_landed(store, folder, stamp)
    promoted = promote_staged(store, folder, read_table(spark, tables_dir, "character_roster"), stamp)
    return promoted.select("ocid", "character_name", "world_name", "character_class", "character_level", "account_id",
                           "snapshot_date")


SNAPSHOT_TO_ROSTER_SQL = """
WITH won AS (
  SELECT arg_max(body, (fetched_at, fetch_id)) AS body, logical_date
  FROM snapshot_responses WHERE dataset = 'character/list' AND http_status = 200 AND json_valid(body) GROUP BY tenant, logical_date),
records AS (
  SELECT logical_date, unnest(CASE
    WHEN json_type(body) = 'ARRAY' THEN from_json(body, '["JSON"]')
    WHEN json_type(body) = 'OBJECT' AND len(json_keys(body)) = 1
         AND json_type(json_extract(body, '$."' || json_keys(body)[1] || '"')) = 'ARRAY'
    THEN from_json(json_extract(body, '$."' || json_keys(body)[1] || '"'), '["JSON"]')
    ELSE [body::JSON] END) AS r FROM won),
elements AS (
  SELECT logical_date, CASE WHEN json_type(r, '$.account_id') = 'VARCHAR' THEN r->>'$.account_id' END AS account_id,
         unnest(from_json(json_extract(r, '$.character_list'), '["JSON"]')) AS e
  FROM records WHERE json_type(r, '$.character_list') = 'ARRAY'),
rows AS (
  SELECT CASE WHEN json_type(e, '$.ocid') = 'VARCHAR' THEN e->>'$.ocid' END AS ocid,
         CASE WHEN json_type(e, '$.character_name') = 'VARCHAR' THEN e->>'$.character_name' END AS character_name,
         CASE WHEN json_type(e, '$.world_name') = 'VARCHAR' THEN e->>'$.world_name' END AS world_name,
         CASE WHEN json_type(e, '$.character_class') = 'VARCHAR' THEN e->>'$.character_class' END AS character_class,
         CASE WHEN json_type(e, '$.character_level') IN ('UBIGINT', 'BIGINT') THEN (e->>'$.character_level')::BIGINT END AS character_level,
         account_id, logical_date AS snapshot_date, 1 AS staged, NULL::TIMESTAMPTZ AS updated_at
  FROM elements
  UNION ALL
  SELECT ocid, character_name, world_name, character_class, character_level, account_id,
         CAST(timezone('Asia/Seoul', updated_at) AS DATE), 0, updated_at FROM character_roster)
SELECT ocid, character_name, world_name, character_class, character_level, account_id, snapshot_date FROM (
  SELECT *, row_number() OVER (PARTITION BY ocid ORDER BY snapshot_date DESC NULLS LAST, staged DESC, updated_at DESC NULLS LAST,
    account_id DESC NULLS LAST, character_name DESC NULLS LAST, world_name DESC NULLS LAST, character_class DESC NULLS LAST,
    character_level DESC NULLS LAST) AS place
  FROM rows WHERE ocid IS NOT NULL) WHERE place = 1
"""
