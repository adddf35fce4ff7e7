"""Schema drift detection on the raw feed. The fixed schema ignores new fields and hides type changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiredesk.functions.clock import utc_date
from wiredesk.functions.plumbing import with_pushdown_barrier
from wiredesk.operators.groups import global_aggregate
from wiredesk.schemas import RECORD_FIELDS
from wiredesk.sources.feed import parse_object
from wiredesk.storage.scratch import materialize

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'

# JSON type by a value's first character, after strings have been prefixed with "s". Anything else is a number.
_TYPE_BY_INITIAL = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def _json_type(value: Column) -> Column:
    json_type = F.when(value.isNull(), "null")
    for prefix, type_name in _TYPE_BY_INITIAL.items():
        json_type = json_type.when(value.startswith(prefix), type_name)
    return json_type.otherwise("number")


def field_types(lines: DataFrame) -> DataFrame:
    """Explode each ``line`` that is a JSON object into one row per top-level ``field``, with its ``json_type``.

    Duplicate keys use the last value. Declared fields absent from the object get the type "missing".
    """
    # "4" and 4 are indistinguishable when parsed as strings, so prefix every JSON string first. This includes keys.
    parsed = parse_object(
        F.regexp_replace("line", _JSON_STRING, '"s$1"'), "map<string, string>"
    )
    declared_keys = F.lit([f"s{name}" for name in RECORD_FIELDS])
    position = F.array_position("names", F.col("name")).cast("int")
    json_type = F.when(position == 0, "missing").otherwise(
        _json_type(F.get("values", position - 1))
    )
    return (
        lines.withColumn("members", with_pushdown_barrier(parsed))
        .filter(F.isnotnull("members"))
        .withColumns(
            {
                "names": F.reverse(F.map_keys("members")),
                "values": F.reverse(F.map_values("members")),
            }
        )
        .withColumn("name", F.explode(F.array_union("names", declared_keys)))
        .select(
            *lines.columns,
            F.substr("name", F.lit(2)).alias("field"),
            json_type.alias("json_type"),
        )
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Return the line count, daily share of objects and first-seen flag per ingest date, field and JSON type."""
    counts = materialize(
        field_types(lines)
        .groupBy(utc_date("ingest_time").alias("ingest_date"), "field", "json_type")
        .agg(F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )
    # A declared field is counted once per object, so "id" gives the totals. The map has only one entry per date.
    totals = (
        counts.filter(F.col("field") == "id")
        .groupBy("ingest_date")
        .agg(F.sum("line_count").alias("n"))
    )
    totals_by_date = global_aggregate(
        totals, F.map_from_entries(F.collect_list(F.struct("ingest_date", "n")))
    )
    date = F.col("ingest_date")
    return counts.select(
        date,
        "field",
        "json_type",
        F.col("field").isin(*RECORD_FIELDS).alias("declared"),
        "line_count",
        "first_line_id",
        (F.col("line_count") / totals_by_date[date]).alias("share"),
        (date == F.min(date).over(Window.partitionBy("field", "json_type"))).alias(
            "is_new"
        ),
    )
