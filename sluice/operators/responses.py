"""Operators over per-character API responses.

A response row carries the request (run_id, ocid, dataset, request_date,
skill_grade) and what came back (http_status, body, fetched_at). Bodies are
parsed once per row into a VARIANT; nothing here runs Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.dates import local_midnight_text
from sluice.functions.json_body import (as_array, as_object, body_record_count, failure_message,
                                        fill_null_member, has_null_member, holds_object, integer_member, json_value, member,
                                        response_error, scalar_text_member, set_member, string_member,
                                        to_variant, truncate_message)
from sluice.functions.naming import table_name
from sluice.operators.common import evaluated_once

REQUEST_KEY = ["run_id", "ocid", "dataset", "request_date", "skill_grade"]


def with_parsed(responses: DataFrame) -> DataFrame:
    """Adds ``_value`` and ``_object``: the body as VARIANT and as object members, for status-200 rows.

    Other rows are never usable whatever their body says, so they are not
    parsed and both columns are null; so are bodies that are not one JSON
    value (``_object`` also for values other than objects).
    """
    value = F.when(F.col("http_status") == 200, json_value(F.col("body")))
    return evaluated_once(responses.withColumn("_value", value).withColumn("_object", as_object(F.col("_value"))))


def response_classify(responses: DataFrame) -> DataFrame:
    """ok for status 200 with a JSON body; otherwise the reason, with the full text.

    Only status-200 bodies are parsed; the others fail on their status alone.
    """
    parsed = evaluated_once(responses.select("response_id", "http_status", "body").withColumn(
        "_value", F.when(F.col("http_status") == 200, json_value(F.col("body")))))
    error = response_error(F.col("http_status"), F.col("body"), F.col("_value"))
    return parsed.select("response_id", error.isNull().alias("ok"), "http_status", error.alias("error"))


def error_truncate(responses: DataFrame, limit: int = 2000) -> DataFrame:
    """Failure messages of non-200 answers, cut to ``limit`` characters."""
    full = failure_message(F.col("http_status"), F.col("body"))
    return (responses.where(F.col("http_status").isNotNull() & (F.col("http_status") != 200))
            .select("response_id", (F.length(full) > limit).alias("truncated"),
                    truncate_message(full, limit).alias("message")))


def successful_objects(responses: DataFrame) -> DataFrame:
    """Rows with status 200 whose body is a JSON object (``_object`` holds its members).

    The status filter comes first and reaches the scan, so error pages are never parsed.
    """
    return with_parsed(responses.where(F.col("http_status") == 200)).where(F.col("_object").isNotNull())


def inject_entity_id(responses: DataFrame) -> DataFrame:
    """Bodies with member ``ocid`` set to the requested id, replacing any earlier value."""
    objects = successful_objects(responses.select("response_id", "ocid", "http_status", "body"))
    record = set_member(F.col("_object"), "ocid", to_variant(F.col("ocid")))
    return objects.select("response_id", F.to_json(record).alias("record"))


def backfill_date(responses: DataFrame) -> DataFrame:
    """Bodies with a present-but-null ``date`` set to the Seoul day of the fetch at midnight."""
    objects = successful_objects(responses.select("response_id", "http_status", "body", "fetched_at"))
    day = to_variant(local_midnight_text(F.col("fetched_at")))
    return objects.select("response_id", has_null_member(F.col("_object"), "date").alias("filled"),
                          F.to_json(fill_null_member(F.col("_object"), "date", day)).alias("record"))


def enriched_record(obj, entity_id, fetched_at):
    """The landed form of a backfill body: id injected, a null date filled with the fetch day."""
    with_id = set_member(obj, "ocid", to_variant(entity_id))
    return F.to_json(fill_null_member(with_id, "date", to_variant(local_midnight_text(fetched_at))))


def group_responses(responses: DataFrame) -> DataFrame:
    """Records per target table: an array body adds its elements, any other JSON value one."""
    parsed = evaluated_once(responses.select("dataset", "http_status", "body").where(F.col("http_status") == 200)
                            .withColumn("_value", json_value(F.col("body"))))
    return (parsed.where(F.col("_value").isNotNull())
            .groupBy(table_name(F.col("dataset")).alias("table_name"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.sum(body_record_count(F.col("_value"))).cast("bigint").alias("records")))


def response_error_rates(responses: DataFrame) -> DataFrame:
    """Per dataset: calls, successes, throttles, server errors and missing answers."""
    status = F.col("http_status")
    ok = F.coalesce(F.when(status == 200, json_value(F.col("body")).isNotNull()), F.lit(False))

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return (responses.groupBy("dataset")
            .agg(F.count(F.lit(1)).alias("calls"), n(ok).alias("ok"), n(status == 429).alias("throttled"),
                 n(status.between(500, 599)).alias("server_errors"), n(status.isNull()).alias("no_response"))
            .withColumn("error_rate", 1 - F.col("ok") / F.col("calls")))


def without_bodies(responses: DataFrame) -> DataFrame:
    """Each attempt with ``ok`` (status 200 and a JSON object body) in place of its body, so that shuffles stay narrow."""
    ok = F.coalesce((F.col("http_status") == 200) & holds_object(F.col("body")), F.lit(False))
    return evaluated_once(responses.select(*REQUEST_KEY, "http_status", "fetched_at", "response_id", ok.alias("ok")))


def latest_attempts(responses: DataFrame, keys: list[str] = REQUEST_KEY) -> DataFrame:
    """One row per request key: the latest attempt (latest fetched_at, then largest response_id).

    ``max_by`` is a partial aggregate, so a request fetched many times keeps
    one candidate per partition before the shuffle. ``attempts`` counts rows.
    """
    rest = [c for c in responses.columns if c not in keys]
    latest = F.max_by(F.struct(*rest), F.struct("fetched_at", "response_id")).alias("_latest")
    return (responses.groupBy(*keys).agg(latest, F.count(F.lit(1)).alias("attempts"))
            .select(*keys, "_latest.*", "attempts"))


def refetch_failed_requests(responses: DataFrame) -> DataFrame:
    """Requests whose latest attempt is not a success (status 200 with a JSON object body)."""
    return (latest_attempts(without_bodies(responses)).where(~F.col("ok"))
            .select(*REQUEST_KEY, "attempts", F.col("http_status").alias("last_status")))


def newest_members(responses: DataFrame, keys: list[str], **members: Column) -> DataFrame:
    """The given members of the latest successful response per key; bodies are reduced to them before the shuffle."""
    narrow = successful_objects(responses).select(*keys, "fetched_at", "response_id", *[c.alias(name) for name, c in members.items()])
    return latest_attempts(narrow, keys)


def flatten_item_equipment(responses: DataFrame) -> DataFrame:
    """One row per listed item of the latest successful equipment response per character and day."""
    latest = newest_members(responses.where(F.col("dataset") == "character/item-equipment"), ["run_id", "ocid", "request_date"],
                            _items=member(F.col("_object"), "items"))
    items = latest.select("run_id", "ocid", "request_date", F.posexplode(as_array(F.col("_items"))).alias("position", "_item"))
    item = as_object(F.col("_item"))
    return items.select("run_id", "ocid", "request_date", F.col("position").cast("int").alias("position"),
                        string_member(item, "item_slot").alias("item_slot"),
                        string_member(item, "item_name").alias("item_name"),
                        integer_member(item, "item_level").alias("item_level"),
                        scalar_text_member(item, "starforce").alias("starforce"))


def flatten_skill_records(responses: DataFrame) -> DataFrame:
    """One row per skill of the latest successful skill response per character, day and grade."""
    keys = ["run_id", "ocid", "request_date", "skill_grade"]
    latest = newest_members(responses.where(F.col("dataset") == "character/skill"), keys, _skills=member(F.col("_object"), "skills"))
    skills = latest.select(*keys, F.posexplode(as_array(F.col("_skills"))).alias("position", "_skill"))
    skill = as_object(F.col("_skill"))
    return skills.select(*keys, F.col("position").cast("int").alias("position"),
                         string_member(skill, "skill_name").alias("skill_name"),
                         integer_member(skill, "skill_level").alias("skill_level"),
                         scalar_text_member(skill, "skill_effect").alias("skill_effect"))


def flatten_character_basic(responses: DataFrame) -> DataFrame:
    """Typed rows of the latest successful ``character/basic`` response per character and request day."""
    texts = {name: string_member(F.col("_object"), name) for name in ("character_name", "world_name", "character_class", "guild_name")}
    numbers = {name: integer_member(F.col("_object"), name) for name in ("character_level", "character_exp")}
    latest = newest_members(responses.where(F.col("dataset") == "character/basic"), ["run_id", "ocid", "request_date"], **texts, **numbers)
    return latest.select("run_id", "ocid", "request_date", "character_name", "world_name", "character_class", "character_level",
                         "character_exp", "guild_name")


def character_profile(responses: DataFrame) -> DataFrame:
    """One row per character from its newest successful basic, popularity and dojang responses.

    A member that the newest response lacks, or holds in another JSON kind, is null; older responses never fill it.
    Bodies are reduced to those members before the shuffle.
    """
    basic, popularity, dojang = "character/basic", "character/popularity", "character/dojang"
    members = [(basic, "character_name", string_member), (basic, "world_name", string_member),
               (basic, "character_class", string_member), (basic, "character_level", integer_member),
               (basic, "guild_name", string_member), (popularity, "popularity", integer_member),
               (dojang, "best_floor", integer_member)]
    objects = successful_objects(responses.where(F.col("dataset").isin(basic, popularity, dojang)))
    typed = objects.select("ocid", "dataset", "request_date", "fetched_at", "response_id",
                           *[read(F.col("_object"), name).alias(name) for _, name, read in members])
    order = F.struct("request_date", "fetched_at", "response_id")
    newest = [F.max_by(name, F.when(F.col("dataset") == dataset, order)).alias(name) for dataset, name, _ in members]
    return typed.groupBy("ocid").agg(*newest, F.max("request_date").alias("as_of"))


def class_equipment_usage(responses: DataFrame) -> DataFrame:
    """How many characters of each class wear an item, by slot, and their share of the class's characters.

    Each character counts with its newest successful equipment response, and with the class in its newest basic one (null
    if there is none, or none as text). An item listed twice counts once; one without a textual name doesn't count.
    """
    basic, equipment = "character/basic", "character/item-equipment"

    def item(value: Column) -> Column:
        return F.struct(*[string_member(as_object(value), name).alias(name) for name in ("item_slot", "item_name")])

    anyone = F.struct(*[F.lit(None).cast("string").alias(name) for name in ("item_slot", "item_name")])  # stands for the character
    items = F.filter(F.transform(as_array(member(F.col("_object"), "items")), item), lambda i: i["item_name"].isNotNull())
    worn = F.when(items.isNull(), F.array(anyone)).otherwise(F.array_append(F.array_distinct(items), anyone))
    narrow = successful_objects(responses.where(F.col("dataset").isin(basic, equipment))).select(
        "ocid", "dataset", F.struct("request_date", "fetched_at", "response_id").alias("at"),
        string_member(F.col("_object"), "character_class").alias("character_class"),
        F.when(F.col("dataset") == equipment, worn).alias("worn"))
    newest = narrow.groupBy("ocid").agg(*[F.max_by(name, F.when(F.col("dataset") == dataset, F.col("at"))).alias(name)
                                          for name, dataset in (("character_class", basic), ("worn", equipment))])
    counts = (newest.select("character_class", F.explode("worn").alias("item")).groupBy("character_class", "item.item_slot", "item.item_name")
              .agg(F.count(F.lit(1)).alias("wearers")))
    of_class = F.max(F.when(F.col("item_name").isNull(), F.col("wearers"))).over(Window.partitionBy("character_class"))
    return (counts.withColumn("characters", of_class).where(F.col("item_name").isNotNull())
            .withColumn("share", F.col("wearers") / F.col("characters")))


def response_ocid_mismatches(responses: DataFrame) -> DataFrame:
    """Successful object bodies whose own ``ocid`` member differs from the requested id.

    Landing overwrites that member with the requested id; this report keeps
    the disagreement visible. A non-string ``ocid`` counts as a mismatch and
    is shown as its JSON text.
    """
    objects = successful_objects(responses.select("response_id", "run_id", "ocid", "dataset", "request_date",
                                                  "http_status", "body"))
    value = F.element_at(F.col("_object"), F.lit("ocid"))
    as_text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")) \
        .otherwise(F.to_json(value))
    return (objects.where(value.isNotNull())
            .withColumn("body_ocid", as_text)
            .where(~F.col("body_ocid").eqNullSafe(F.col("ocid")))
            .select("response_id", "run_id", "dataset", "request_date", "ocid", "body_ocid"))
