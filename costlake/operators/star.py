"""Star schema: the resource dimension and the cost fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull

from costlake.functions.paths import natural_key
from costlake.model import DIMENSION_SCHEMA, FACT_SCHEMA, INACTIVE, RESOURCE_KEY_COLUMNS
from costlake.operators.ordering import with_row_number
from costlake.operators.relational import (
    conform,
    get_max_row_per_key,
    high_water_mark,
    null_safe_join,
)
from costlake.operators.skew import lookup_join
from costlake.session import small_scans

ATTRIBUTES = ("provider", "status", "currency", "trend")
MEASURES = ("cost", "pct_change", "forecast_cost", "usage_ts")


def current_state(gold: DataFrame) -> DataFrame:
    """Return each resource with the attributes of its latest row, which is a tombstone for inactive resources."""
    df = gold.select(*RESOURCE_KEY_COLUMNS, *ATTRIBUTES, "usage_ts", "cost")
    return get_max_row_per_key(
        df, RESOURCE_KEY_COLUMNS, ["usage_ts", "cost", "provider", "currency", "trend"]
    )


def assign_surrogate_keys(resources: DataFrame) -> DataFrame:
    """Assign distinct resources a sequential ``resource_key``, starting at 1, in natural key order."""
    order_cols = ["_natural_key", "resource_name", "subscription_id", "resource_group"]
    keyed = resources.withColumn("_natural_key", natural_key())
    return with_row_number(keyed, "resource_key", order_cols).drop("_natural_key")


def build_dimension(gold: DataFrame) -> DataFrame:
    """Build the dimension with new surrogate keys. Use ``merge_dimension`` to keep existing keys stable."""
    with small_scans(gold.sparkSession):
        return conform(
            assign_surrogate_keys(
                current_state(gold).select(*RESOURCE_KEY_COLUMNS, *ATTRIBUTES)
            ),
            DIMENSION_SCHEMA,
        )


def with_resource_key(df: DataFrame, resources: DataFrame) -> DataFrame:
    """Add ``resource_key`` from ``resources``, which must have one row per resource. Unmatched rows get null."""
    return lookup_join(
        df,
        resources.select("resource_key", *RESOURCE_KEY_COLUMNS),
        RESOURCE_KEY_COLUMNS,
    )


def facts(gold: DataFrame, resources: DataFrame) -> DataFrame:
    """Build one fact per gold row, with its resource's surrogate key from the dimension."""
    return conform(
        with_resource_key(gold.select(*RESOURCE_KEY_COLUMNS, *MEASURES), resources),
        FACT_SCHEMA,
    )


def get_min_key_per_resource(resources: DataFrame) -> DataFrame:
    """Return the lowest surrogate key per resource, since a stored dimension may contain duplicate resources."""
    return resources.groupBy(*RESOURCE_KEY_COLUMNS).agg(
        F.min("resource_key").alias("resource_key")
    )


def merge_dimension(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert a ``current_state`` result into the ``target`` dimension, adding a ``merge_action`` per row.

    Existing rows keep their surrogate keys and become inactive if their resource is missing from ``source``. Keys for
    new resources continue from the highest existing key, so no key is ever reused.
    """
    source = source.select(*RESOURCE_KEY_COLUMNS, *ATTRIBUTES)
    attributes = struct(*ATTRIBUTES)
    new_attributes = coalesce("_current", attributes.withField("status", lit(INACTIVE)))
    existing = (
        null_safe_join(
            target,
            source.select(*RESOURCE_KEY_COLUMNS, attributes.alias("_current")),
            RESOURCE_KEY_COLUMNS,
            "left",
        )
        .withColumn(
            "merge_action",
            when(new_attributes.eqNullSafe(attributes), "unchanged").otherwise(
                "updated"
            ),
        )
        .withColumns({name: new_attributes[name] for name in ATTRIBUTES})
        .drop("_current")
    )
    max_key = zeroifnull(high_water_mark(target, "resource_key"))
    inserted = assign_surrogate_keys(
        null_safe_join(
            source, get_min_key_per_resource(target), RESOURCE_KEY_COLUMNS, "left_anti"
        )
    ).withColumns(
        {"resource_key": col("resource_key") + max_key, "merge_action": lit("inserted")}
    )
    return existing.unionByName(inserted)


def with_attributes(cost_facts: DataFrame, resources: DataFrame) -> DataFrame:
    """Left join facts to the resource dimension. Unmatched facts get null attributes."""
    return lookup_join(cost_facts, resources, ["resource_key"])


def build_cost_detail(resources: DataFrame, cost_facts: DataFrame) -> DataFrame:
    """Left join resources to their facts. A resource without facts appears once."""
    without_facts = resources.join(
        cost_facts.select("resource_key").distinct(), "resource_key", "left_anti"
    )
    return without_facts.unionByName(
        lookup_join(cost_facts, resources, ["resource_key"], "inner"),
        allowMissingColumns=True,
    )
