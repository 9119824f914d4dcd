"""Column expressions shared by the corpus operators."""

import json
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    regexp_extract,
    struct,
    translate,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(column), lit(""))


def document_key() -> Column:
    """Build a composite key of id and text hash that identifies a document even when ids are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(null_to_empty("text")).alias("text_hash"),
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal in the query plan."""
    return from_json(lit(json.dumps(value)), data_type)


def url_host(url: Column) -> Column:
    """Extract the host (between the first ``://`` and the path) with ASCII letters lowercased, or '' if absent."""
    host = regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the URL path without the query string or fragment, or '' if absent."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 2)
