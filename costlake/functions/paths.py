"""Resource paths, ``/subscriptions/S/resourcegroups/G/providers/P/TYPE/NAME``, and names made of them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract,
    substring_index,
    translate,
    when,
)

# Capture the subscription and provider segments of a path. Matching is case-sensitive.
SUBSCRIPTION_PATTERN = r"/subscriptions/([^/]+)/resourcegroups"
PROVIDER_PATTERN = r"/providers/([^/]+)/"

# Prefix and suffix of object names in the landing bucket.
LANDING_PREFIX = "inbound/"
LANDING_SUFFIX = ".json"


def extract_subscription(path: Column) -> Column:
    """Return the subscription in a path, or '' if there is none."""
    return regexp_extract(path, SUBSCRIPTION_PATTERN, 1)


def extract_provider(path: Column) -> Column:
    """Return the first provider in a path, or '' if there is none."""
    return regexp_extract(path, PROVIDER_PATTERN, 1)


def extract_resource_name(path: Column) -> Column:
    """Return the last path segment, or '' if the path contains no '/'."""
    return when(~path.contains("/"), "").otherwise(substring_index(path, "/", -1))


def extract_path_parts(path: Column) -> dict[str, Column]:
    """Return the subscription, provider and resource name of a path as a mapping for ``withColumns``."""
    return {
        "subscription_id": extract_subscription(path),
        "provider": extract_provider(path),
        "resource_name": extract_resource_name(path),
    }


def landing_object_name(path: Column, usage_date: Column) -> Column:
    """Build the landing object name for a record: ``inbound/NAME_yyyy_MM_dd_HH_mm.json``."""
    resource_name = substring_index(path, "/", -1)
    timestamp = translate(usage_date, "-T:", "___")
    return concat(
        lit(LANDING_PREFIX), resource_name, lit("_"), timestamp, lit(LANDING_SUFFIX)
    )


def natural_key() -> Column:
    """Concatenate resource name, subscription and resource group with '_', skipping nulls.

    Values can collide across resources, so use this only as a sort key and never as a join key.
    """
    return concat_ws("_", "resource_name", "subscription_id", "resource_group")
