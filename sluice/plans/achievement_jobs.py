"""Achievement jobs over landed achievement documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import achievements, flatten
from sluice.sources.tables import read_table


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "achievement_docs")


def flatten_user_achievement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per account and achievement element."""
    return flatten.flatten_user_achievement(_docs(spark, tables_dir))


def achievement_unlocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Achievements new in an account's set compared with its previous snapshot day."""
    return achievements.achievement_unlocks(achievements.achievements_per_day(_docs(spark, tables_dir)))


def achievement_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten accounts by total achievement points on each snapshot day."""
    return achievements.achievement_leaderboard(achievements.achievements_per_day(_docs(spark, tables_dir)))


FLATTEN_USER_ACHIEVEMENT_SQL = """
SELECT d.source_path, d.account_id, e.achievement_name, e.achievement_grade, e.achievement_points, e.achieved_at
FROM achievement_docs d, (SELECT UNNEST(d.achievement_achieve) AS e)
"""

_PER_DAY_SQL = """
  SELECT d.account_id,
         CAST(strptime(regexp_extract(d.source_path, '([0-9]{8})_data\\.json$', 1), '%Y%m%d') AS DATE) AS snapshot_date,
         e.achievement_name, max(e.achievement_points) AS points
  FROM achievement_docs d, (SELECT UNNEST(d.achievement_achieve) AS e)
  WHERE e.achievement_name IS NOT NULL GROUP BY 1, 2, 3
"""

ACHIEVEMENT_UNLOCKS_SQL = f"""
WITH n AS ({_PER_DAY_SQL}),
days AS (SELECT account_id, snapshot_date, lag(snapshot_date) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS prev
         FROM (SELECT DISTINCT account_id, snapshot_date FROM n))
SELECT n.account_id, n.snapshot_date, n.achievement_name, n.points
FROM n JOIN days USING (account_id, snapshot_date)
WHERE days.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM n p WHERE p.account_id = n.account_id AND p.snapshot_date = days.prev
                      AND p.achievement_name = n.achievement_name)
"""

ACHIEVEMENT_LEADERBOARD_SQL = f"""
WITH t AS (SELECT account_id, snapshot_date, sum(coalesce(points, 0)) AS total_points FROM ({_PER_DAY_SQL}) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY total_points DESC, account_id) AS rank FROM t)
SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, account_id, CAST(total_points AS BIGINT) AS total_points
FROM r WHERE rank <= 10
"""
