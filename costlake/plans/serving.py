"""Jobs that load the star schema and publish it to the serving layer."""

from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from costlake.functions.amounts import total
from costlake.model import DIMENSION_SCHEMA, FACT_SCHEMA, RESOURCE_KEY_COLUMNS
from costlake.operators import star
from costlake.operators.gold import compute_partition_forecasts, with_trend
from costlake.operators.relational import null_safe_join
from costlake.operators.reports import (
    RESOURCE_SUMMARY_SQL,
    STANDARD_REPORTS,
    run_report,
)
from costlake.operators.silver import silver
from costlake.operators.skew import lookup_join
from costlake.plans.lake import Lake
from costlake.session import small_scans
from costlake.sources.database import Database
from costlake.sources.folders import HIGH_COMPRESSION_CODEC, materialize, scratch_scope
from costlake.sources.star_store import DIMENSION, FACTS, SCHEMAS

SERVING_RELATIONS = (DIMENSION, FACTS, *STANDARD_REPORTS)


def merge_dimension(lake: Lake, gold_rows: DataFrame) -> DataFrame:
    """Upsert into the stored dimension, preserving surrogate keys, and return each row with its merge action."""
    merged = _build_merged_dimension(lake, gold_rows)
    lake.star.update_dimension(merged)
    return merged


@scratch_scope()
def load_star(
    lake: Lake,
    gold_rows: DataFrame,
    stable_keys: bool = False,
    note: dict | None = None,
) -> None:
    """Reload the dimension and fact tables with consistent keys, commit them atomically, and publish them."""
    if stable_keys:
        resources = _build_merged_dimension(lake, gold_rows)
        lake.star.replace(
            resources,
            lambda dimension: star.facts(
                gold_rows, star.get_min_key_per_resource(dimension)
            ),
            note,
        )
    else:
        lake.star.replace(
            star.build_dimension(gold_rows), partial(star.facts, gold_rows), note
        )
    publish(lake)


@scratch_scope()
def load_star_from_bronze(lake: Lake, bronze: DataFrame) -> None:
    """Reload both serving tables without persisting silver and gold, for a reporting-only lake.

    Surrogate keys are joined to the forecasts first, so the snapshots go through one join instead of two.
    """
    snapshots = materialize(silver(bronze), HIGH_COMPRESSION_CODEC)

    def build_facts(resources: DataFrame) -> DataFrame:
        # Force a sort-merge join: the dimension compresses so well that Spark would broadcast millions of rows.
        resource_keys = resources.drop(*star.ATTRIBUTES).hint("merge")
        forecasts = materialize(
            null_safe_join(
                compute_partition_forecasts(snapshots),
                resource_keys,
                RESOURCE_KEY_COLUMNS,
            )
        )
        return lookup_join(
            snapshots.drop(*star.ATTRIBUTES),
            forecasts,
            [*RESOURCE_KEY_COLUMNS, "partition_date"],
        )

    lake.star.replace(star.build_dimension(with_trend(snapshots)), build_facts)
    publish(lake)


def publish(lake: Lake) -> None:
    """Register the latest serving tables in the catalog, with the standard reports as views.

    The catalog updates one object at a time, so the views reference version-specific table names. Each report then
    reads a dimension and facts from the same version, even if the job is interrupted.
    """
    version = lake.star.version()
    catalog = lake.catalog
    folders = lake.star.folders(version)
    for name, folder in folders.items():
        catalog.publish(_versioned_name(name, version), SCHEMAS[name], folder)
    resources, facts = (
        catalog.full_name(_versioned_name(name, version)) for name in SCHEMAS
    )
    for name, sql in STANDARD_REPORTS.items():
        catalog.define_view(name, sql.format(resources=resources, facts=facts))
    for name, folder in folders.items():
        catalog.publish(name, SCHEMAS[name], folder)
    for name, old_version in product(
        SCHEMAS, range(lake.star.published_version() or 1, version)
    ):
        catalog.withdraw(_versioned_name(name, old_version))
    lake.star.mark_published(version)


def ensure_published(lake: Lake) -> None:
    """Publish the latest version if needed, for example after an interrupted job or when the catalog is new."""
    version = lake.star.version()
    is_registered = lake.catalog.has(FACTS) and lake.catalog.has(
        _versioned_name(FACTS, version)
    )
    if version and not (is_registered and lake.star.published_version() == version):
        publish(lake)


def run_serving_query(
    lake: Lake, sql: str, parameters: dict | None = None
) -> DataFrame:
    """Run read-only SQL that references the serving tables and reports by unqualified name."""
    ensure_published(lake)
    return lake.catalog.query(sql, SERVING_RELATIONS, parameters)


def inventory(lake: Lake) -> DataFrame:
    """Query every published table and view by name for its row count and total cost, as a post-publish check."""

    def summarize_relation(name: str) -> DataFrame:
        df = lake.catalog.read(name).withColumnRenamed("total_cost", "cost")
        return df.select(
            lit(name).alias("object_name"),
            lit("view" if name in STANDARD_REPORTS else "table").alias("object_kind"),
            count("*").alias("row_count"),
            (total("cost") if "cost" in df.columns else lit(None).cast("double")).alias(
                "cost_sum"
            ),
        )

    return reduce(
        lambda left, right: left.unionByName(right),
        map(summarize_relation, SERVING_RELATIONS),
    )


def get_resource_summary(lake: Lake) -> DataFrame:
    """Return each serving dimension row with the count, latest timestamp and total cost of its facts."""
    return run_report(RESOURCE_SUMMARY_SQL, **lake.star.read()._asdict())


def export_detail(lake: Lake) -> None:
    """Overwrite the CSV export of all resources joined to their facts."""
    lake.detail_export.replace(star.build_cost_detail(*lake.star.read()))


def copy_dimension_to(
    database: Database, resources: DataFrame, table: str = DIMENSION
) -> None:
    """Reload the dimension table of a relational database, creating it if it is missing."""
    database.create_if_missing(table, DIMENSION_SCHEMA, primary_key="resource_key")
    database.reload(table, resources)


def copy_facts_to(database: Database, facts: DataFrame, table: str = FACTS) -> None:
    """Reload the fact table of a relational database, creating it if it is missing."""
    database.create_if_missing(table, FACT_SCHEMA)
    database.reload(table, facts)


@scratch_scope()
def copy_all_to(database: Database, lake: Lake) -> None:
    """Reload both serving tables of a relational database, and materialize the standard reports there as tables."""
    resources, facts = lake.star.read()
    # Clear the old facts first, so an interrupted job cannot leave them referencing reassigned surrogate keys.
    copy_facts_to(database, facts.limit(0))
    copy_dimension_to(database, resources)
    copy_facts_to(database, facts)
    for name in STANDARD_REPORTS:
        report = materialize(lake.catalog.read(name))
        database.create_if_missing(name, report.schema.toDDL())
        database.reload(name, report)


def register_jdbc_view(database: Database, table: str, split_by: str) -> DataFrame:
    """Expose a serving table of a relational database to Spark SQL, as a temporary view of the same name."""
    database.read(table, split_by).createOrReplaceTempView(table)
    return database.spark.table(table)


def _build_merged_dimension(lake: Lake, gold_rows: DataFrame) -> DataFrame:
    with small_scans(gold_rows.sparkSession):
        current_state = materialize(star.current_state(gold_rows))
    return materialize(star.merge_dimension(lake.star.read().resources, current_state))


def _versioned_name(name: str, version: int) -> str:
    return f"{name}_v{version}"
