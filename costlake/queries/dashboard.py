"""Dashboard reports and ad hoc analyst queries."""

from pyspark.sql import DataFrame, SparkSession

from costlake.operators import closes, reports
from costlake.plans import serving
from costlake.queries.workspace import build_star_lake, read_closes
from costlake.sources.folders import materialize

GROUPS_WITH_INACTIVE_RESOURCES_SQL = """
    SELECT totals.resource_group, resources, vanished_resources, total_cost
    FROM resource_group_totals AS totals
    JOIN (
        SELECT resource_group, count(*) AS resources, count(*) FILTER (WHERE status = 'Inativo') AS vanished_resources
        FROM resource_dimension
        GROUP BY resource_group
    ) AS counts ON totals.resource_group IS NOT DISTINCT FROM counts.resource_group
    WHERE vanished_resources > 0
    ORDER BY total_cost DESC
"""


def resource_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total cost per resource group, summed from its resources' daily closes."""
    return build_star_lake(spark, data_dir).catalog.read("resource_group_totals")


def resource_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total cost per resource name. Daily closes are computed per resource, then summed by name."""
    return build_star_lake(spark, data_dir).catalog.read("resource_totals")


def cost_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's cost as of its last poll, which excludes resources that became inactive earlier that day."""
    return build_star_lake(spark, data_dir).catalog.read("cost_by_date")


def resource_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, latest percent change, trend and forecast of every resource."""
    return build_star_lake(spark, data_dir).catalog.read("resource_information")


def resource_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource group's share of the total cost."""
    totals = closes.aggregate_cost_by(
        materialize(read_closes(spark, data_dir)), "resource_group"
    )
    return reports.with_cost_share(totals)


def rank_resources_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all resource names by total cost in descending order."""
    totals = closes.aggregate_cost_by(
        materialize(read_closes(spark, data_dir)), "resource_name"
    )
    return reports.rank_by_cost(totals)


def resource_cost_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all resources joined to their facts as CSV, and return the rows read back from the export."""
    lake = build_star_lake(spark, data_dir)
    serving.export_detail(lake)
    return lake.detail_export.read()


def publish_serving_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both serving tables and the four reports, and return the row count and total cost of each."""
    return serving.inventory(build_star_lake(spark, data_dir))


def adhoc_cost_sql(
    spark: SparkSession, data_dir: str, sql: str = GROUPS_WITH_INACTIVE_RESOURCES_SQL
) -> DataFrame:
    """Run read-only SQL over the serving tables and reports. The default query lists groups with inactive resources."""
    return serving.run_serving_query(build_star_lake(spark, data_dir), sql)
