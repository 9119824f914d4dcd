"""Strict JSON decoding of cost records."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, md5, size, split, when

from costlake.functions.amounts import parse_amount
from costlake.functions.binding import let

# Maps each record column to its field name in the cost service's JSON payload.
WIRE_NAMES = {
    "pre_tax_cost": "PreTaxCost",
    "usage_date": "UsageDate",
    "resource_group": "ResourceGroup",
    "resource_id": "ResourceId",
    "currency": "Currency",
}
# Read fields as strings and cast later, so one malformed value does not invalidate the whole record.
WIRE_FIELDS = ", ".join(f"{name}: string" for name in WIRE_NAMES.values())

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse ``text`` into a struct of ``fields``, returning null unless it is exactly one complete JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect such content, the text is parsed
    as the first element of an array that ends with a sentinel. The sentinel is a hash of the text, so the input
    cannot spoof it.
    """

    def parse_with_sentinel(sentinel: Column) -> Column:
        json_array = concat(lit("["), text, lit(',{"_end":"'), sentinel, lit('"}]'))
        elements = from_json(
            json_array, f"array<struct<{fields}, _end: string>>", _STRICT_JSON
        )
        return let(elements, lambda arr: extract_single_object(arr, sentinel))

    def extract_single_object(elements: Column, sentinel: Column) -> Column:
        is_single_object = (size(elements) == 2) & (
            get(elements, 1)["_end"] == sentinel
        )
        return when(is_single_object, get(elements, 0).dropFields("_end"))

    return let(md5(text), parse_with_sentinel)


def record_columns(record: Column) -> dict[str, Column]:
    """Extract the five record columns from a struct parsed with ``WIRE_FIELDS``."""
    columns = {name: record[wire_name] for name, wire_name in WIRE_NAMES.items()}
    return {**columns, "pre_tax_cost": parse_amount(columns["pre_tax_cost"])}


def split_lines(text: Column) -> Column:
    """Split text into lines on CR or LF. A CRLF ending produces an extra empty line."""
    return split(text, r"[\r\n]")


def is_non_blank(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(r"(?U)\S")
