"""Backfill planning and batch backfill: triggers -> requests -> outcomes.

Planning validates each trigger's dates before expanding anything, resolves
every distinct name once with a join, and only then generates the request
grid. Publishing writes one keyed message per request. The batch backfill
skips the topic and takes each request's outcome straight from the recorded
responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.messages import message_key, message_value
from sluice.functions.naming import table_name
from sluice.operators import planning
from sluice.operators.coverage import missing_responses
from sluice.operators.record_changes import record_changes
from sluice.operators.responses import enriched_record, latest_attempts, with_parsed, without_bodies
from sluice.session import run_folder
from sluice.sources import topic
from sluice.sources.catalogue import Catalogue, load_catalogue
from sluice.sources.record_history import RecordHistory, newest_objects
from sluice.sources.record_tables import write_record_tables
from sluice.sources.tables import read_table

OUTCOME_COLUMNS = ["table_name", "run_id", "entity_id", "request_date", "skill_grade", "ok", "http_status", "record"]


def _params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "backfill_params")


def _catalogue(spark: SparkSession, tables_dir: str) -> Catalogue:
    return load_catalogue(read_table(spark, tables_dir, "dataset_catalogue"))


def _plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.plan_backfill(_params(spark, tables_dir), read_table(spark, tables_dir, "character_roster"),
                                  _catalogue(spark, tables_dir))


def param_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and dataset lists of every trigger, split without trimming."""
    return planning.param_split(_params(spark, tables_dir))


def date_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date bounds of every trigger with empty ones defaulted to its day."""
    return planning.date_defaults(_params(spark, tables_dir))


def date_range_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each trigger's bounds parse, are ordered and do not pass its day."""
    return planning.date_range_validate(_params(spark, tables_dir))


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of every valid trigger's range."""
    return planning.date_spine(_params(spark, tables_dir))


def dataset_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trigger's datasets: as typed, or all backfill datasets when none are given."""
    return planning.dataset_select(_params(spark, tables_dir), _catalogue(spark, tables_dir))


def resolve_entity_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested name with the smallest character id holding it, or an error."""
    return planning.resolve_entity_id(_params(spark, tables_dir), read_table(spark, tables_dir, "character_roster"))


def request_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved names x days x datasets of every valid trigger."""
    return planning.request_grid(_params(spark, tables_dir), read_table(spark, tables_dir, "character_roster"),
                                 _catalogue(spark, tables_dir))


def encode_requests(plan: DataFrame) -> DataFrame:
    """One keyed message per request row of a plan (error rows are not published)."""
    requests = plan.where(F.col("error").isNull())
    return requests.select(message_key(F.col("entity_id")).alias("msg_key"),
                           message_value(F.col("run_id"), F.col("entity_id"), F.col("request_date"),
                                         F.col("dataset")).alias("msg_value"))


def plan_backfill(spark: SparkSession, tables_dir: str, kafka: dict | None = None) -> DataFrame:
    """Plan every trigger, publish its requests, and return requests and error rows."""
    folder = run_folder(spark, "plan_backfill")
    plan_path = f"{folder}/plan"
    _plan(spark, tables_dir).write.mode("overwrite").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    topic.publish(encode_requests(plan), f"{folder}/topic", kafka)
    return plan


def message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every planned request as a keyed topic message."""
    return encode_requests(_plan(spark, tables_dir))


def request_publish(spark: SparkSession, tables_dir: str, kafka: dict | None = None) -> DataFrame:
    """Publish the planned requests to a Parquet topic folder and read them back."""
    folder = run_folder(spark, "request_publish")
    target = f"{folder}/topic"
    topic.publish(encode_requests(_plan(spark, tables_dir)), target, kafka)
    return topic.read_published(spark, target)


def planned_requests(plan: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Distinct requests of a plan, with one request per grade for datasets that take grades.

    A few triggers stand for any number of requests. Spark judges them by the size of the triggers and would broadcast them,
    so joins are told to sort and merge.
    """
    requests = (plan.where(F.col("error").isNull())
                .select("run_id", "entity_id", "request_date", "dataset").distinct())
    return planning.skill_grade_fanout(requests, catalogue).hint("merge")


def latest_outcomes(responses: DataFrame) -> DataFrame:
    """The latest recorded response per request key (body still text)."""
    return latest_attempts(responses)


def match_outcomes(requests: DataFrame, outcomes: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Join requests (entity_id, ...) to ``columns`` of outcomes (ocid, ...); grades match null to null."""
    r, o = requests.alias("r"), outcomes.alias("o")
    cond = ((F.col("r.run_id") == F.col("o.run_id")) & (F.col("r.entity_id") == F.col("o.ocid"))
            & (F.col("r.request_date") == F.col("o.request_date")) & (F.col("r.dataset") == F.col("o.dataset"))
            & F.col("r.skill_grade").eqNullSafe(F.col("o.skill_grade")))
    return r.join(o, cond, how).select("r.*", *[F.col(f"o.{c}") for c in columns])


def attach_outcomes(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Requests with their outcomes; only the responses of these requests are parsed."""
    joined = match_outcomes(requests, outcomes, ["http_status", "body", "fetched_at", "response_id"])
    return with_parsed(joined).drop("_value", "body")


def outcome_rows(attached: DataFrame) -> DataFrame:
    """The landed form of each fetched request: ok, status and the enriched record."""
    ok = F.coalesce((F.col("http_status") == 200) & F.col("_object").isNotNull(), F.lit(False))
    return attached.select(table_name(F.col("dataset")).alias("table_name"), "run_id", "entity_id", "request_date",
                           "skill_grade", ok.alias("ok"), "http_status",
                           F.when(ok, enriched_record(F.col("_object"), F.col("entity_id"), F.col("fetched_at")))
                           .alias("record"))


def backfill_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan requests and take their recorded outcomes; land records partitioned by table name."""
    folder = run_folder(spark, "backfill_batch")
    catalogue = _catalogue(spark, tables_dir)
    requests = planned_requests(_plan(spark, tables_dir), catalogue)
    outcomes = latest_outcomes(read_table(spark, tables_dir, "character_responses"))
    rows = outcome_rows(attach_outcomes(requests, outcomes))
    target = f"{folder}/records"
    # rebalance, not repartition: one table (skill data, one call per grade) can hold a large share of rows
    rows.hint("rebalance", "table_name").write.mode("overwrite").partitionBy("table_name").parquet(target)
    return spark.read.parquet(target).select(*OUTCOME_COLUMNS)


def backfill_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trigger: planned requests, and how many are done, failed or not fetched yet."""
    catalogue = _catalogue(spark, tables_dir)
    plan = _plan(spark, tables_dir)
    requests = planned_requests(plan, catalogue)
    outcomes = latest_attempts(without_bodies(read_table(spark, tables_dir, "character_responses")))
    attached = match_outcomes(requests, outcomes, ["response_id", "ok"], "left")
    fetched = F.col("response_id").isNotNull()
    ok = fetched & F.col("ok")
    per_run = attached.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("planned"), F.count(F.when(ok, 1)).alias("done"),
        F.count(F.when(fetched & ~ok, 1)).alias("failed"), F.count(F.when(~fetched, 1)).alias("missing"))
    invalid = (planning.with_date_bounds(_params(spark, tables_dir))
               .select("run_id", F.col("error").isNotNull().alias("invalid")))
    return invalid.join(per_run, "run_id", "left").select(
        "run_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["planned", "done", "failed", "missing"]],
        "invalid")


def plan_missing_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per character and dataset, the ranges of days that still lack a successful response."""
    return missing_responses(read_table(spark, tables_dir, "roster_docs"), read_table(spark, tables_dir, "character_responses"),
                             _catalogue(spark, tables_dir))


def merge_backfill_history(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the responses into one history per table, a month of fetches after the other as they would arrive."""
    history = RecordHistory(spark, f"{folder or run_folder(spark, 'merge_backfill_history')}/history")
    responses = read_table(spark, tables_dir, "character_responses")
    month = F.date_format("fetched_at", "yyyy-MM")
    for row in responses.select(month.alias("month")).distinct().orderBy("month").collect():  # one row a month
        history.merge(responses.where(month == row.month))
    return history.read().select("table_name", "ocid", "request_date", "skill_grade", "response_id", "run_id", "fetched_at",
                                 "record_date", "record")


def response_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of a character's data that differs from its previous recorded day."""
    return record_changes(newest_objects(read_table(spark, tables_dir, "character_responses")))


def backfill_tables(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the newest records of all datasets as relational tables, one per dataset and one per list inside it."""
    return write_record_tables(newest_objects(read_table(spark, tables_dir, "character_responses")),
                               f"{folder or run_folder(spark, 'backfill_tables')}/backfill")


PLAN_MISSING_BACKFILL_SQL = """
WITH listed AS (
  SELECT e.ocid, CAST(try_strptime(nullif(regexp_extract(source_path, '([0-9]{8})_data\\.json$', 1), ''), '%Y%m%d') AS DATE) AS day
  FROM (SELECT source_path, unnest(character_list) AS e FROM roster_docs)),
wanted AS (
  SELECT ocid, dataset, len(list_distinct(skill_grades)) AS grades, skill_grades,
         CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT ocid, min(day) AS first_day, max(day) AS last_day FROM listed WHERE ocid IS NOT NULL AND day IS NOT NULL GROUP BY 1),
       (SELECT * FROM dataset_catalogue WHERE family = 'backfill')),
covered AS (
  SELECT r.ocid, r.dataset, r.request_date AS day
  FROM character_responses r JOIN dataset_catalogue c USING (dataset)
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
  GROUP BY 1, 2, 3
  HAVING any_value(len(c.skill_grades)) = 0
      OR count(DISTINCT skill_grade) FILTER (WHERE list_contains(c.skill_grades, skill_grade)) = any_value(len(list_distinct(c.skill_grades)))),
missing AS (
  SELECT ocid, dataset, day, day - CAST(row_number() OVER (PARTITION BY ocid, dataset ORDER BY day) AS INTEGER) AS island
  FROM wanted w WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.ocid = w.ocid AND c.dataset = w.dataset AND c.day = w.day))
SELECT ocid, dataset, min(day) AS from_date, max(day) AS to_date, count(*) AS days FROM missing GROUP BY ocid, dataset, island
"""

PARAM_SPLIT_SQL = """
SELECT run_id, string_split(character_name, ',') AS names,
       CASE WHEN data_nm IS NULL OR data_nm = '' THEN NULL ELSE string_split(data_nm, ',') END AS datasets,
       CAST(len(string_split(character_name, ',')) AS INTEGER) AS n_names
FROM backfill_params
"""

DATE_DEFAULTS_SQL = """
SELECT run_id, CASE WHEN from_date IS NULL OR from_date = '' THEN strftime(logical_date, '%Y-%m-%d') ELSE from_date END AS from_text,
       CASE WHEN to_date IS NULL OR to_date = '' THEN strftime(logical_date, '%Y-%m-%d') ELSE to_date END AS to_text
FROM backfill_params
"""

_BOUNDS_SQL = """
  SELECT *, CASE WHEN regexp_full_match(f, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(f, '%Y-%m-%d')::DATE END AS from_day,
            CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(t, '%Y-%m-%d')::DATE END AS to_day
  FROM (SELECT *, CASE WHEN from_date IS NULL OR from_date = '' THEN strftime(logical_date, '%Y-%m-%d') ELSE from_date END AS f,
               CASE WHEN to_date IS NULL OR to_date = '' THEN strftime(logical_date, '%Y-%m-%d') ELSE to_date END AS t
        FROM backfill_params)
"""

_CHECKED_SQL = f"""
  SELECT *, CASE WHEN from_day IS NULL OR to_day IS NULL THEN 'invalid date' WHEN from_day > to_day THEN 'start after end'
                 WHEN to_day > logical_date THEN 'end after today' END AS error
  FROM ({_BOUNDS_SQL})
"""

DATE_RANGE_VALIDATE_SQL = f"SELECT run_id, from_day, to_day, error FROM ({_CHECKED_SQL})"

DATE_SPINE_SQL = f"""
SELECT run_id, CAST(d AS DATE) AS request_date, strftime(d, '%Y-%m-%d') AS date_text
FROM (SELECT run_id, unnest(generate_series(from_day, to_day, INTERVAL 1 DAY)) AS d FROM ({_CHECKED_SQL}) WHERE error IS NULL)
"""

RESOLVE_ENTITY_ID_SQL = """
WITH pieces AS (SELECT DISTINCT unnest(string_split(character_name, ',')) AS character_name FROM backfill_params),
idx AS (SELECT character_name, min(ocid) AS entity_id, count(DISTINCT ocid) AS candidates FROM character_roster
        WHERE ocid IS NOT NULL GROUP BY 1)
SELECT p.character_name, i.entity_id, coalesce(i.candidates, 0) AS candidates,
       CASE WHEN i.entity_id IS NULL THEN 'unknown name' END AS error
FROM pieces p LEFT JOIN idx i USING (character_name)
"""

REQUEST_GRID_SQL = f"""
WITH v AS (SELECT * FROM ({_CHECKED_SQL}) WHERE error IS NULL),
idx AS (SELECT character_name, min(ocid) AS entity_id FROM character_roster WHERE ocid IS NOT NULL GROUP BY 1),
names AS (SELECT run_id, from_day, to_day, data_nm, unnest(string_split(character_name, ',')) AS character_name FROM v),
days AS (SELECT n.*, i.entity_id, unnest(generate_series(from_day, to_day, INTERVAL 1 DAY)) AS d
         FROM names n JOIN idx i USING (character_name)),
dsets AS (SELECT days.*, unnest(CASE WHEN data_nm IS NULL OR data_nm = ''
            THEN (SELECT list(dataset) FROM dataset_catalogue WHERE family = 'backfill')
            ELSE string_split(data_nm, ',') END) AS dataset FROM days)
SELECT run_id, entity_id, CAST(d AS DATE) AS request_date, dataset FROM dsets
"""
