"""Expressions over JSON response bodies held as text.

Bodies are parsed into a VARIANT. A text counts as JSON only when it holds
exactly one JSON value with nothing after it. The parser stops at the end
of the first complete value and ignores what follows, so the body X is
checked inside two wrappers: ``[X,0]`` and ``[0,X]`` must both hold exactly
two elements (counted by a streaming parser, no VARIANT built). Text after a
complete value either closes the first wrapper early (fewer elements) or adds
elements to the second (more), so it fails one of the two; truncated text
fails both. Only then the body itself is parsed, once.
(A JSON null element is a VARIANT null, not a SQL null, so ``null`` bodies
count as JSON.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

FAILURE_PREFIX = "API request failed: "

#: Deeper values would overflow the stack of a task, so they don't count as JSON.
WIDE_LIMITS = {"maxNestingDepth": "1202", "maxNumLen": "1000000000", "maxStringLen": "2000000000"}


def json_value(body: Column) -> Column:
    """VARIANT of ``body`` when it is exactly one JSON value, else null.

    The usual parser refuses very long numbers and strings, and nesting beyond 1,000 levels. The few bodies that it can't
    read get a second try under ``WIDE_LIMITS``. A number beyond the range of doubles is held as infinity.
    """
    before, after = F.concat(F.lit("[0,"), body, F.lit("]")), F.concat(F.lit("["), body, F.lit(",0]"))

    def widely(text: Column) -> Column:
        return F.from_json(text, "variant", WIDE_LIMITS)

    wide = widely(before)
    value = F.try_variant_get(wide, "$[1]", "variant")
    return F.coalesce(
        F.when((F.json_array_length(after) == 2) & (F.json_array_length(before) == 2), F.try_parse_json(body)),
        F.when((F.size(as_array(widely(after))) == 2) & value.isNotNull() & F.try_variant_get(wide, "$[2]", "variant").isNull(), value))


def checked_value(body: Column) -> Column:
    """VARIANT of a text that has been checked to be one JSON value, as by ``holds_object``."""
    return F.coalesce(F.try_parse_json(body), F.from_json(body, "variant", WIDE_LIMITS))


def holds_object(body: Column) -> Column:
    """Whether ``body`` is exactly one JSON object. Its members aren't taken apart, which costs more than parsing."""
    return F.coalesce(F.ltrim(body, F.lit(" \t\r\n")).startswith("{") & json_value(body).isNotNull(), F.lit(False))


def as_object(value: Column) -> Column:
    """The members of a JSON object as ``map<string, variant>``; null for other kinds."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def as_array(value: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; null for other kinds."""
    return F.try_variant_get(value, "$", "array<variant>")


def kind(value: Column) -> Column:
    """Type name of a VARIANT value (``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``BIGINT``, ``VOID``...)."""
    return F.schema_of_variant(value)


def member(obj: Column, name: str) -> Column:
    """One member of an object map, as VARIANT (null when absent)."""
    return F.element_at(obj, F.lit(name))


def typed(value: Column, kind_of_column: DataType) -> Column:
    """``value`` (VARIANT) as a column type made of strings, whole numbers, arrays and structs.

    Whatever is absent or of another JSON kind than its place in that type is null.
    """
    if isinstance(kind_of_column, StructType):
        members = [typed(F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in kind_of_column]
        return F.when(as_object(value).isNotNull(), F.struct(*members))
    if isinstance(kind_of_column, ArrayType):
        return F.transform(as_array(value), lambda element: typed(element, kind_of_column.elementType))
    name = {"string": "STRING", "bigint": "BIGINT"}[kind_of_column.simpleString()]
    return F.when(kind(value) == name, F.try_variant_get(value, "$", kind_of_column.simpleString()))


def string_member(obj: Column, name: str) -> Column:
    """A member's value when it is a JSON string, else null."""
    value = member(obj, name)
    return F.when(kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def integer_member(obj: Column, name: str) -> Column:
    """A member's value when it is a JSON integer, else null."""
    value = member(obj, name)
    return F.when(kind(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def scalar_text_member(obj: Column, name: str) -> Column:
    """A string member as is, or a number or boolean member as its JSON text; else null."""
    value = member(obj, name)
    k = kind(value)
    return (F.when(k == "STRING", F.try_variant_get(value, "$", "string"))
            .when(k.rlike("^(BIGINT|DOUBLE|DECIMAL|BOOLEAN|FLOAT)"), F.to_json(value)))


def envelope_records(value: Column) -> Column:
    """The records a snapshot body stands for, as ``array<variant>``.

    An object whose only member is an array gives that array's elements; a
    top-level array gives its elements; any other value gives itself.
    """
    members = as_object(value)
    lone_array = F.when(F.size(members) == 1, as_array(F.map_values(members)[0]))
    return F.when(value.isNotNull(), F.coalesce(lone_array, as_array(value), F.array(value)))


def body_record_count(value: Column) -> Column:
    """Records a response body adds to its table: an array its elements, any other value one."""
    return F.coalesce(F.size(as_array(value)), F.lit(1))


def set_member(obj: Column, name: str, new_value: Column) -> Column:
    """Object map with member ``name`` set to ``new_value`` (a VARIANT), replacing any earlier one."""
    kept = F.map_filter(obj, lambda k, v: k != F.lit(name))
    return F.map_concat(kept, F.create_map(F.lit(name), new_value))


def fill_null_member(obj: Column, name: str, new_value: Column) -> Column:
    """Object map with a present-but-null member ``name`` replaced; absent members stay absent."""
    return F.transform_values(
        obj, lambda k, v: F.when((k == F.lit(name)) & F.is_variant_null(v), new_value).otherwise(v))


def has_null_member(obj: Column, name: str) -> Column:
    """True when ``name`` is present in the object and holds JSON null."""
    value = member(obj, name)
    return F.coalesce(value.isNotNull() & F.is_variant_null(value), F.lit(False))


def to_variant(text: Column) -> Column:
    """A string column as a JSON string VARIANT."""
    return text.cast("variant")


def failure_message(status: Column, body: Column) -> Column:
    """``API request failed: <status>, <body>`` with a null body as ''."""
    return F.concat(F.lit(FAILURE_PREFIX), status.cast("string"), F.lit(", "), F.coalesce(body, F.lit("")))


def response_error(status: Column, body: Column, value: Column) -> Column:
    """Null for a usable response (status 200, JSON body), else why it is not usable."""
    return (F.when(status.isNull(), F.lit("no response"))
            .when(status != 200, failure_message(status, body))
            .when(value.isNull(), F.lit("invalid JSON body")))


def truncate_message(message: Column, limit: int = 2000) -> Column:
    """The first ``limit`` characters (Unicode code points) of a message."""
    return F.substring(message, 1, limit)
