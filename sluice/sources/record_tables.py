"""Backfilled records as relational tables: one per dataset, and one per list inside its records.

Below the location, ``rows`` holds every record and list element as JSON text, and ``tables/<name>`` the same rows with a typed
column per member. A record's table is named after its dataset, that of a list ``<dataset>~<member>``; other characters than
letters, digits, '.', '-' and '_' are percent-encoded there. Nothing needs to be known of the members beforehand.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.json_body import as_array, as_object, kind

KEY_COLUMNS = ["ocid", "request_date", "skill_grade", "position"]
ROW_SCHEMA = ("table_name string, ocid string, request_date date, skill_grade string, list_name string, position int, "
              "content string, name string")
#: A table's rarer members beyond so many stay together in its column ``rest``.
MOST_COLUMNS = 1000
TABLES_AT_ONCE = 8
PLAIN_NAME = re.compile("[A-Za-z0-9_]+")


def records_and_elements(records: DataFrame) -> DataFrame:
    """Each record without its lists (``list_name`` and ``position`` are null), and each element of those lists."""
    def row(list_name: Column, position: Column, content: Column) -> Column:
        return F.struct(list_name.cast("string").alias("list_name"), position.cast("int").alias("position"), content.alias("content"))

    def elements(member: Column) -> Column:
        return F.transform(member["items"], lambda value, i: row(member["key"], i, F.coalesce(F.to_json(value), F.lit("null"))))

    def rows(members: Column) -> Column:
        single = F.transform(F.filter(members, lambda m: m["items"].isNull()), lambda m: F.struct(m["key"], m["value"]))
        lists = F.filter(members, lambda m: m["items"].isNotNull())
        return F.concat(F.array(row(F.lit(None), F.lit(None), F.to_json(F.map_from_entries(single)))), F.flatten(F.transform(lists, elements)))

    members = F.transform(F.map_entries("_object"), lambda m: F.struct(
        m["key"].alias("key"), m["value"].alias("value"), as_array(m["value"]).alias("items")))
    # as the only element of an array the members are computed once, though ``rows`` uses them twice
    return records.select("table_name", "ocid", "request_date", "skill_grade", F.inline(F.flatten(F.transform(F.array(members), rows))))


def stored_name() -> Column:
    """The name of the table that a row belongs to; very long ones are cut and end in a digest."""
    def encoded(text: Column) -> Column:
        return F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))

    name = F.concat(encoded(F.col("table_name")), F.coalesce(F.concat(F.lit("~"), encoded(F.col("list_name"))), F.lit("")))
    return F.when(F.length(name) <= 100, name).otherwise(F.concat(F.substring(name, 1, 60), F.lit("~~"), F.substring(F.sha2(name, 256), 1, 32)))


def member_types(rows: DataFrame) -> DataFrame:
    """Per table and member, the column type that holds all of its values exactly: ``json`` (as text) where no other does."""
    value, of_kind = F.col("value"), F.col("of_kind")
    whole = F.try_variant_get(value, "$", "bigint")
    digits = F.regexp_extract(of_kind, r"^DECIMAL\((\d+)", 1)
    bit = {name: 1 << i for i, name in enumerate(["string", "boolean", "small", "bigint", "double", "json"])}
    found = (F.when(of_kind == "VOID", 0).when(of_kind == "STRING", bit["string"]).when(of_kind == "BOOLEAN", bit["boolean"])
             .when(of_kind == "BIGINT", F.when(whole.between(-2 ** 53, 2 ** 53), bit["small"]).otherwise(bit["bigint"]))
             .when((of_kind == "DOUBLE") | (F.length(digits) == 1) | digits.between("10", "15"), bit["double"]).otherwise(bit["json"]))
    values = rows.select("name", F.explode(as_object(F.try_parse_json("content"))).alias("member", "value")).withColumn("of_kind", kind(value))
    # the kinds are added up as bits: sets of them would be sorted by member, value for value
    kinds = values.groupBy("name", "member").agg(F.bit_or(found).alias("kinds"), F.count(F.lit(1)).alias("values"))

    def only(*allowed: str) -> Column:
        return F.col("kinds").bitwiseAND(~sum(bit[a] for a in allowed)) == 0

    column_type = (F.when(only("string"), "string").when(only("boolean"), "boolean").when(only("small", "bigint"), "bigint")
                   .when(only("small", "double"), "double").otherwise("json"))
    return kinds.select("name", "member", "values", column_type.alias("type"))


def column_names(members: list[str]) -> dict[str, str]:
    """A column for each member, named like it; a number is added where names are equal but for their case."""
    taken, names = {*KEY_COLUMNS, "rest"}, {}
    for member in members:
        name, n = member or "_", 1
        while name.lower() in taken:
            n += 1
            name = f"{member or '_'}_{n}"
        taken.add(name.lower())
        names[member] = name
    return names


def typed_columns(rows: DataFrame, types: dict[str, str]) -> DataFrame:
    """Rows of one table with a column per member; ``rest`` keeps what has none, such as elements that aren't objects."""
    def column(member: str, name: str) -> Column:
        # a path spares taking all members apart, but can't name every one
        value, path = (F.col("_value"), f"$.{member}") if PLAIN_NAME.fullmatch(member) else (F.element_at("_members", F.lit(member)), "$")
        typed = F.to_json(F.try_variant_get(value, path, "variant")) if types[member] == "json" else F.try_variant_get(value, path, types[member])
        return typed.alias(name, metadata={"member": member})

    rest = F.when(F.col("_value").isNull() | ~F.col("content").startswith("{"), F.col("content"))
    if len(types) >= MOST_COLUMNS:  # else every member has a column
        others = F.map_filter("_members", lambda name, _: ~name.isin(*types))
        rest = rest.when(F.size(others) > 0, F.to_json(others))
    return rows.withColumn("_value", F.try_parse_json("content")).withColumn("_members", as_object(F.col("_value"))).select(
        *KEY_COLUMNS, *[column(member, name) for member, name in column_names(sorted(types)).items()], rest.alias("rest"))


def write_record_tables(records: DataFrame, location: str) -> DataFrame:
    """Write all tables below a new ``location``; returns the rows of all of them with their content as JSON text.

    The session's driver holds the names and types of the columns, no data.
    """
    spark: SparkSession = records.sparkSession
    (records_and_elements(records).withColumn("name", stored_name()).hint("rebalance", "name")
     .write.partitionBy("name").parquet(f"{location}/rows"))
    rows = spark.read.schema(ROW_SCHEMA).parquet(f"{location}/rows")
    frequent = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("values"), "member")) <= MOST_COLUMNS
    types: dict[str, dict[str, str]] = {r.name: {} for r in rows.select("name").distinct().collect()}
    for r in member_types(rows).withColumn("frequent", frequent).where("frequent").collect():
        types[r.name][r.member] = r.type

    def write(name: str) -> None:
        typed_columns(rows.where(F.col("name") == name), types[name]).write.parquet(f"{location}/tables/{name}")

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        list(pool.map(write, sorted(types)))
    return rows.drop("name")
