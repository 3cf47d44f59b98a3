"""Tables that several runs share: freeing the staging table of replaced rows, and promotions that run at the same time."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.load_jobs import kept, run_time, stage_rosters_twice
from sluice.session import run_folder
from sluice.sources import staging
from sluice.sources.ledger_store import LedgerStore
from sluice.sources.tables import read_table


def compact_staging(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stage every roster file and then those landed anew, and compact the table; rows left and removed for each file."""
    folder = folder or run_folder(spark, "compact_staging")
    stage_rosters_twice(spark, tables_dir, folder)
    before = kept(staging.stored_rows(spark, folder, "character_list"), folder, "rows_before")
    staging.compact_staging(spark, folder, "character_list")
    staging.remove_replaced(spark, folder, "character_list")
    after = staging.stored_rows(spark, folder, "character_list").withColumnRenamed("stored", "live_rows")
    return before.join(after, "source_path").select("source_path", "live_rows",
                                                    (F.col("stored") - F.col("live_rows")).alias("removed_rows"))


def concurrent_claims(spark: SparkSession, tables_dir: str, promotions: int = 3, folder: str | None = None) -> DataFrame:
    """Let ``promotions`` claim the staged loads of one ledger at the same time, while it is compacted.

    Each first claims a share of its own, so that the work is spread, and then all that is left, so that no load waits for
    a promotion that has died. Returns every load's status, how many promotions got it, and the name of the one that did.
    """
    folder = folder or run_folder(spark, "concurrent_claims")
    store = LedgerStore(spark, folder, base=read_table(spark, tables_dir, "load_ledger"))
    stamp = run_time(spark, None)
    staged = F.col("status") == "STAGING"

    def promote(place: int) -> DataFrame:
        share = F.pmod(F.xxhash64("uuid"), F.lit(promotions)) == place
        return reduce(DataFrame.unionByName, [store.claim(f"promotion-{place}", stamp, which) for which in (staged & share, staged)])

    with ThreadPoolExecutor(promotions + 1) as pool:
        running = [pool.submit(promote, place) for place in range(promotions)]
        pool.submit(store.compact).result()
        taken = reduce(DataFrame.unionByName, [run.result() for run in running])
    claims = taken.groupBy("uuid").agg(F.count(F.lit(1)).alias("claims"), F.min("claimed_by").alias("claimed_by"))
    return store.current().join(claims, "uuid", "left").select(
        "uuid", "status", F.coalesce("claims", F.lit(0)).alias("claims"), "claimed_by")


COMPACT_STAGING_SQL = """
WITH old AS (SELECT source_path, sum(coalesce(len(character_list), 0)) AS n FROM roster_docs GROUP BY 1),
new AS (SELECT source_path, coalesce(list_sum([coalesce(len(d.character_list), 0) FOR d IN documents]), 0) AS n
        FROM relanded_rosters)
SELECT source_path, CAST(coalesce(new.n, old.n) AS BIGINT) AS live_rows,
       CAST(CASE WHEN new.source_path IS NULL OR old.source_path IS NULL THEN 0 ELSE old.n END AS BIGINT) AS removed_rows
FROM old FULL JOIN new USING (source_path)
"""
