"""Backfill planning: from typed triggers to one request per name, day and dataset.

A trigger (backfill_params row) names characters, optional date bounds and
optional endpoints. Names are resolved against the character table once per
distinct name (a join, not a lookup per request), dates are validated before
anything is expanded, and only then is the grid generated row by row with
``explode``: its size is names x days x datasets, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.dates import default_bound, parse_day
from sluice.sources.catalogue import Catalogue


def split_list(text):
    """Comma-separated text as an array: no trimming, empty pieces and repeats kept."""
    return F.split(text, ",", -1)


def optional_list(text):
    """Like ``split_list`` but null for null or empty text."""
    return F.when(text.isNotNull() & (text != ""), split_list(text))


def param_split(params: DataFrame) -> DataFrame:
    """Names and dataset lists of each trigger as arrays, split on every comma."""
    names = split_list(F.col("character_name"))
    return params.select("run_id", names.alias("names"), optional_list(F.col("data_nm")).alias("datasets"),
                         F.size(names).cast("int").alias("n_names"))


def date_defaults(params: DataFrame) -> DataFrame:
    """Each trigger's date bounds as text, an empty bound taking the trigger's day."""
    return params.select("run_id", default_bound(F.col("from_date"), F.col("logical_date")).alias("from_text"),
                         default_bound(F.col("to_date"), F.col("logical_date")).alias("to_text"))


def with_date_bounds(params: DataFrame) -> DataFrame:
    """Adds from_day, to_day and error ('invalid date', 'start after end', 'end after today')."""
    from_day = parse_day(default_bound(F.col("from_date"), F.col("logical_date")))
    to_day = parse_day(default_bound(F.col("to_date"), F.col("logical_date")))
    bounded = params.withColumn("from_day", from_day).withColumn("to_day", to_day)
    error = (F.when(F.col("from_day").isNull() | F.col("to_day").isNull(), F.lit("invalid date"))
             .when(F.col("from_day") > F.col("to_day"), F.lit("start after end"))
             .when(F.col("to_day") > F.col("logical_date"), F.lit("end after today")))
    return bounded.withColumn("error", error)


def date_range_validate(params: DataFrame) -> DataFrame:
    """Parsed bounds of each trigger and the first rule they break, if any."""
    return with_date_bounds(params).select("run_id", "from_day", "to_day", "error")


def date_spine(params: DataFrame) -> DataFrame:
    """Every day from start to end, inclusive, of each valid trigger."""
    valid = with_date_bounds(params).where(F.col("error").isNull())
    days = valid.select("run_id", F.explode(F.sequence("from_day", "to_day", F.expr("INTERVAL 1 DAY")))
                        .alias("request_date"))
    return days.select("run_id", "request_date", F.date_format("request_date", "yyyy-MM-dd").alias("date_text"))


def dataset_list(catalogue: Catalogue):
    """A trigger's dataset list: given values as typed, or every backfill dataset when none is given."""
    default = F.array(*[F.lit(d) for d in catalogue.backfill_datasets])
    return F.coalesce(optional_list(F.col("data_nm")), default)


def dataset_select(params: DataFrame, catalogue: Catalogue) -> DataFrame:
    """One row per trigger and dataset position of its resolved dataset list."""
    return params.select("run_id", F.posexplode(dataset_list(catalogue)).alias("position", "dataset")).select(
        "run_id", F.col("position").cast("int").alias("position"), "dataset")


def name_index(roster: DataFrame) -> DataFrame:
    """Per exact character name: the smallest id and the number of distinct ids."""
    return (roster.where(F.col("ocid").isNotNull())
            .groupBy("character_name")
            .agg(F.min("ocid").alias("entity_id"), F.count_distinct("ocid").alias("candidates")))


def resolve_entity_id(params: DataFrame, roster: DataFrame) -> DataFrame:
    """Each distinct requested name piece with its id, or error 'unknown name'."""
    pieces = params.select(F.explode(split_list(F.col("character_name"))).alias("character_name")).distinct()
    resolved = pieces.join(name_index(roster), "character_name", "left")
    return resolved.select("character_name", "entity_id", F.coalesce("candidates", F.lit(0)).alias("candidates"),
                           F.when(F.col("entity_id").isNull(), F.lit("unknown name")).alias("error"))


def _name_rows(params: DataFrame, roster: DataFrame, catalogue: Catalogue) -> DataFrame:
    """One row per valid trigger and name piece (repeats kept), resolved against the roster."""
    valid = with_date_bounds(params).where(F.col("error").isNull())
    pieces = valid.select("run_id", "from_day", "to_day", dataset_list(catalogue).alias("datasets"),
                          F.explode(split_list(F.col("character_name"))).alias("character_name"))
    return pieces.join(name_index(roster).select("character_name", "entity_id"), "character_name", "left")


def _expand(named: DataFrame) -> DataFrame:
    days = F.explode(F.sequence("from_day", "to_day", F.expr("INTERVAL 1 DAY"))).alias("request_date")
    return (named.select("run_id", "character_name", "entity_id", "datasets", days)
            .select("run_id", "character_name", "entity_id", "request_date", F.explode("datasets").alias("dataset")))


def request_grid(params: DataFrame, roster: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Resolved name pieces x days x datasets of every valid trigger, as a bag."""
    named = _name_rows(params, roster, catalogue).where(F.col("entity_id").isNotNull())
    return _expand(named).select("run_id", "entity_id", "request_date", "dataset")


def plan_backfill(params: DataFrame, roster: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Requests plus error rows: one per invalid trigger, one per unknown name of a valid trigger."""
    checked = with_date_bounds(params)
    invalid = checked.where(F.col("error").isNotNull()).select(
        "run_id", F.lit(None).cast("string").alias("character_name"), F.lit(None).cast("string").alias("entity_id"),
        F.lit(None).cast("date").alias("request_date"), F.lit(None).cast("string").alias("dataset"), "error")
    named = _name_rows(params, roster, catalogue)
    unknown = named.where(F.col("entity_id").isNull()).select("run_id", "character_name").distinct().select(
        "run_id", "character_name", F.lit(None).cast("string").alias("entity_id"),
        F.lit(None).cast("date").alias("request_date"), F.lit(None).cast("string").alias("dataset"),
        F.lit("unknown name").alias("error"))
    requests = _expand(named.where(F.col("entity_id").isNotNull())).withColumn(
        "error", F.lit(None).cast("string"))
    return requests.unionByName(unknown).unionByName(invalid)


def skill_grade_fanout(requests: DataFrame, catalogue: Catalogue, dataset_col: str = "dataset") -> DataFrame:
    """One row per grade for datasets that take grades; others keep one row with a null grade."""
    grades = F.coalesce(catalogue.grades_of(F.col(dataset_col)), F.array(F.lit(None).cast("string")))
    return requests.withColumn("skill_grade", F.explode(grades))
