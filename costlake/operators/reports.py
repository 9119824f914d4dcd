"""Reports over the star schema.

The four standard reports are written in SQL so that one definition works both as a catalog view and on DataFrames.
``{resources}`` and ``{facts}`` are placeholders for the dimension and fact tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc_nulls_last, try_divide

from costlake.functions.amounts import total, sum_sql
from costlake.model import ACTIVE
from costlake.operators.ordering import with_row_number

_USAGE_DAY_SQL = (
    "date_from_unix_date(CAST(floor(unix_seconds(usage_ts) / 86400) AS INT))"
)

# Cost is a daily running total, so use only the last fact per resource and day.
_DAILY_CLOSES_SQL = f"""
    SELECT resource_key, max(struct(usage_ts, cost)).cost AS cost, max(usage_ts) AS close_ts, count(*) AS facts
    FROM {{facts}}
    GROUP BY resource_key, {_USAGE_DAY_SQL}
"""

# The closing timestamps are small enough to broadcast: one row per day.
CLOSING_FACTS_SQL = f"""
    SELECT /*+ BROADCAST(closing) */ fact.*
    FROM {{facts}} AS fact
    LEFT SEMI JOIN (SELECT max(usage_ts) AS usage_ts FROM {{facts}} GROUP BY {_USAGE_DAY_SQL}) AS closing
        ON fact.usage_ts = closing.usage_ts
"""

_LATEST_TIMESTAMPS_SQL = (
    "SELECT resource_key, max(usage_ts) AS last_ts FROM {facts} GROUP BY resource_key"
)

# A shuffle hash join avoids sorting the facts, and each task holds only its partition of the latest timestamps.
LATEST_FACTS_SQL = f"""
    SELECT /*+ SHUFFLE_HASH(latest) */ fact.*
    FROM {{facts}} AS fact
    LEFT SEMI JOIN ({_LATEST_TIMESTAMPS_SQL}) AS latest ON fact.resource_key = latest.resource_key AND usage_ts = last_ts
"""

RESOURCE_SUMMARY_SQL = f"""
    SELECT resource.*, coalesce(fact_rows, 0) AS fact_rows, last_usage_ts, total_cost
    FROM {{resources}} AS resource
    LEFT JOIN (
        SELECT resource_key, sum(facts) AS fact_rows, max(close_ts) AS last_usage_ts,
            {sum_sql("cost")} AS total_cost
        FROM ({_DAILY_CLOSES_SQL})
        GROUP BY resource_key
    ) USING (resource_key)
"""


def _build_totals_sql(attribute: str) -> str:
    """Build SQL that sums daily closes by a resource attribute. Orphaned facts are grouped under null."""
    return f"""
        SELECT {attribute}, {sum_sql("cost")} AS total_cost
        FROM ({_DAILY_CLOSES_SQL}) LEFT JOIN {{resources}} USING (resource_key)
        GROUP BY {attribute}
        ORDER BY {attribute} NULLS LAST
    """


STANDARD_REPORTS = {
    "resource_group_totals": _build_totals_sql("resource_group"),
    "resource_totals": _build_totals_sql("resource_name"),
    "cost_by_date": f"""
        SELECT {_USAGE_DAY_SQL} AS usage_day, {sum_sql("cost")} AS total_cost
        FROM ({CLOSING_FACTS_SQL})
        GROUP BY usage_day
        ORDER BY usage_day
    """,
    # Write the left join as a union of matched and unmatched rows, because Spark cannot split a skewed key on its right side.
    "resource_information": f"""
        SELECT resource_name, status, pct_change, trend, forecast_cost
        FROM {{resources}} JOIN ({LATEST_FACTS_SQL}) USING (resource_key)
        UNION ALL
        SELECT resource_name, status, NULL, trend, NULL
        FROM {{resources}} LEFT JOIN ({_LATEST_TIMESTAMPS_SQL}) USING (resource_key)
        WHERE last_ts IS NULL
    """,
}


def run_report(sql: str, **tables: DataFrame) -> DataFrame:
    """Run one of this module's queries against the DataFrames ``facts`` and, if referenced, ``resources``."""
    return tables["facts"].sparkSession.sql(sql, **tables)


def summarize_by(summary: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate the output of ``RESOURCE_SUMMARY_SQL`` by the given dimension attributes."""
    return summary.groupBy(*attributes).agg(
        count("*").alias("resources"),
        count_if(col("status") == ACTIVE).alias("active_resources"),
        F.sum("fact_rows").alias("fact_rows"),
        total("total_cost").alias("total_cost"),
    )


def with_cost_share(totals: DataFrame) -> DataFrame:
    """Add each row's share of the overall ``total_cost``, or null if that total is zero. Scans the input twice."""
    return totals.withColumn(
        "share", try_divide("total_cost", totals.select(total("total_cost")).scalar())
    )


def rank_by_cost(
    totals: DataFrame, tiebreak_column: str = "resource_name"
) -> DataFrame:
    """Rank and sort totals by descending cost with nulls last, breaking ties by ``tiebreak_column``."""
    ranked = with_row_number(
        totals, "cost_rank", [desc_nulls_last("total_cost"), tiebreak_column]
    )
    return ranked.select("cost_rank", *totals.columns).orderBy("cost_rank")
