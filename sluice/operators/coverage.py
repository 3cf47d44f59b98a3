"""Which days of each character's span still lack a successful response, as ranges.

Days that are wanted form one span per character and dataset; covered days cut it into pieces. Only covered days and the
ends of spans are rows here, never every wanted day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.dates import path_date
from sluice.operators.flatten import flatten_character_list
from sluice.operators.responses import successful_objects
from sluice.sources.catalogue import Catalogue


def listed_spans(docs: DataFrame) -> DataFrame:
    """First and last day on which roster files list each character (``ocid``, ``first_day``, ``last_day``)."""
    days = flatten_character_list(docs).select("ocid", path_date(F.col("source_path")).alias("day"))
    return (days.where(F.col("ocid").isNotNull() & F.col("day").isNotNull())
            .groupBy("ocid").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")))


def covered_days(responses: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Distinct ``ocid``, ``dataset`` and ``day`` with a success; datasets with grades need one for each grade."""
    known = responses.where(F.col("dataset").isin(catalogue.backfill_datasets))
    grades = catalogue.grades_of(F.col("dataset"))
    met = F.collect_set(F.when(F.array_contains(grades, F.col("skill_grade")), F.col("skill_grade")))  # at most the grades
    return (successful_objects(known.select("ocid", "dataset", F.col("request_date").alias("day"), "skill_grade", "http_status", "body"))
            .groupBy("ocid", "dataset", "day").agg(F.size(met).alias("met"))
            .where(grades.isNull() | (F.col("met") == F.size(F.array_distinct(grades))))
            .select("ocid", "dataset", "day"))


def missing_ranges(spans: DataFrame, covered: DataFrame, keys: list[str]) -> DataFrame:
    """``from_date``, ``to_date`` and ``days`` of every longest run of days in a span that aren't covered.

    ``spans`` has one row per key with ``first_day`` and ``last_day``; ``covered`` has distinct days, which may lie
    outside the span or belong to keys without one.
    """
    none = F.lit(None).cast("date")
    ends = spans.select(*keys, F.date_add("last_day", 1).alias("day"), "first_day", "last_day")
    rows = ends.unionByName(covered.select(*keys, "day", none.alias("first_day"), none.alias("last_day")))
    own = Window.partitionBy(*keys)
    start = F.greatest(F.date_add(F.lag("day").over(own.orderBy("day")), 1), F.max("first_day").over(own))
    stop = F.least(F.date_sub("day", 1), F.max("last_day").over(own))
    return (rows.select(*keys, start.alias("from_date"), stop.alias("to_date"), F.max("first_day").over(own).alias("span"))
            .where("span is not null and from_date <= to_date")
            .select(*keys, "from_date", "to_date", (F.datediff("to_date", "from_date") + 1).cast("bigint").alias("days")))


def missing_responses(docs: DataFrame, responses: DataFrame, catalogue: Catalogue) -> DataFrame:
    """The ranges of days to fetch for every listed character and backfill dataset."""
    datasets = F.explode(F.array(*map(F.lit, catalogue.backfill_datasets)).cast("array<string>")).alias("dataset")
    spans = listed_spans(docs).select("ocid", datasets, "first_day", "last_day")
    return missing_ranges(spans, covered_days(responses, catalogue), ["ocid", "dataset"])
