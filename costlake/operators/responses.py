"""Parse cost API responses: JSON documents containing column names and rows of cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    create_map,
    exists,
    from_json,
    get,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    posexplode,
    regexp_replace,
    reverse,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from costlake.functions.binding import let
from costlake.functions.records import WIRE_NAMES, parse_json_object
from costlake.functions.times import format_minute
from costlake.operators.relational import with_column_evaluated_once

OK = "ok"

_BODY_FIELDS = "properties: struct<columns: array<{0}>, rows: array<{0}>>"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+'
_USAGE_DATE = WIRE_NAMES["usage_date"]


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's column ``names``, ``rows`` and ``outcome`` ('ok' or the failure reason).

    Each row is an array of variants, which preserves JSON types in the output message. Non-array rows become null.
    """
    parsed = with_column_evaluated_once(
        responses, "_body", _parse_body(col("response_body"))
    )
    outcome = (
        when(col("http_status").isNull(), "no_reply")
        .when(col("http_status") >= 400, "http_error")
        .when(col("_body").isNull(), "not_json")
        .when(col("names").isNull() | col("rows").isNull(), "bad_shape")
        .when(array_position("names", _USAGE_DATE) == 0, "no_usage_date")
        .when(size("rows") == 0, "empty")
        .otherwise(OK)
    )
    unpacked = parsed.withColumns(
        {"names": col("_body.names"), "rows": col("_body.rows")}
    )
    return unpacked.withColumn("outcome", outcome).drop("_body", "response_body")


def audit_responses(responses: DataFrame) -> DataFrame:
    """Summarize poll outcomes per subscription so that failures are not mistaken for zero cost."""
    return (
        classify_responses(responses)
        .groupBy("subscription_id", "outcome")
        .agg(
            count("*").alias("responses"),
            F.sum(when(col("outcome") == OK, size("rows")).otherwise(0)).alias(
                "cost_rows"
            ),
            F.max("polled_at").alias("last_polled_at"),
        )
    )


def yields_no_messages() -> Column:
    """Return a predicate that is true when a classified response produces no messages."""
    return (col("outcome") != OK) | ~exists("rows", lambda cells: cells.isNotNull())


def flatten(classified: DataFrame) -> DataFrame:
    """Explode successful responses into one row per cell array, with ``fields`` mapping column names to cells.

    Extra cells are dropped. For duplicate column names, the last occurrence is used.
    """
    names = col("names")

    def last_index_of(name: Column) -> Column:
        return (size(names) - array_position(reverse(names), name)).cast("int")

    distinct_names = array_distinct(array_compact(names))
    positions = map_from_arrays(
        distinct_names, transform(distinct_names, last_index_of)
    )
    exploded = (
        classified.filter(col("outcome") == OK)
        .withColumn("positions", positions)
        .select(
            "poll_id",
            "polled_at",
            "positions",
            posexplode("rows").alias("row_index", "cells"),
        )
    )
    valid_positions = map_filter(
        "positions", lambda _, position: position < size("cells")
    )
    fields = transform_values(
        valid_positions, lambda _, position: get("cells", position)
    )
    return exploded.filter(col("cells").isNotNull()).select(
        "poll_id", "row_index", "polled_at", fields.alias("fields")
    )


def stamp_poll_minute(flattened: DataFrame) -> DataFrame:
    """Replace the usage date reported by the API with the poll minute, turning each row into a snapshot."""
    other_fields = map_filter("fields", lambda name, _: name != _USAGE_DATE)
    usage_date_field = create_map(
        lit(_USAGE_DATE), format_minute("polled_at").cast("variant")
    )
    return flattened.withColumn("fields", map_concat(other_fields, usage_date_field))


def encode(flattened: DataFrame) -> DataFrame:
    """Serialize each row's ``fields`` into a JSON message ``payload``."""
    return flattened.withColumn("payload", to_json("fields")).drop("fields")


def to_messages(classified: DataFrame) -> DataFrame:
    """Build one JSON message per row of each successful response, timestamped with the poll minute."""
    return encode(stamp_poll_minute(flatten(classified)))


def _parse_body(body: Column) -> Column:
    """Parse the body, returning null unless it is a single JSON object. Variant parsing rejects some valid JSON, such as
    duplicate keys, and one such cell nulls its entire array. The slower per-cell parser is used only as a fallback.
    """

    def unpack(parsed: Column) -> Column:
        columns = parsed["properties"]["columns"]
        rows = parsed["properties"]["rows"]
        fast_path_result = struct(
            transform(
                columns, lambda column: try_variant_get(column, "$.name", "string")
            ).alias("names"),
            transform(
                rows, lambda row: try_variant_get(row, "$", "array<variant>")
            ).alias("rows"),
        )
        return when(columns.isNotNull() & rows.isNotNull(), fast_path_result).otherwise(
            _parse_body_per_cell(body)
        )

    return let(parse_json_object(body, _BODY_FIELDS.format("variant")), unpack)


def _parse_body_per_cell(body: Column) -> Column:
    """Parse values as text. This strips quotes, so strings are identified using a masked copy with empty string values."""

    def parse_column_name(text: Column, masked: Column) -> Column:
        return when(masked.startswith("{"), from_json(text, "name string")["name"])

    def parse_cell(text: Column, masked: Column) -> Column:
        return coalesce(when(masked != "", try_parse_json(text)), text.cast("variant"))

    def parse_row(text: Column, masked: Column) -> Column:
        cells = from_json(text, "array<string>")
        masked_cells = from_json(masked, "array<string>")
        return when(masked.startswith("["), zip_with(cells, masked_cells, parse_cell))

    def unpack(parsed_bodies: Column) -> Column:
        properties = parsed_bodies[0]["properties"]
        masked_properties = parsed_bodies[1]["properties"]
        names = zip_with(
            properties["columns"], masked_properties["columns"], parse_column_name
        )
        rows = zip_with(properties["rows"], masked_properties["rows"], parse_row)
        return when(
            parsed_bodies[0].isNotNull(),
            struct(names.alias("names"), rows.alias("rows")),
        )

    masked_body = regexp_replace(
        body, rf'({_JSON_STRING_PATTERN}"\s*+:)|{_JSON_STRING_PATTERN}(")', "$1$2$2"
    )
    return let(
        array(
            *(
                parse_json_object(text, _BODY_FIELDS.format("string"))
                for text in (body, masked_body)
            )
        ),
        unpack,
    )
