"""Key columns, labels and table schemas shared by all jobs.

A *record* is one raw result from the cost service. A *snapshot* is a record with a valid minute timestamp and
resource path. Its cost is a running total that resets at midnight UTC, so snapshots are never summed: a
resource's daily cost is its last snapshot of the day, called the *close*. A *tombstone* is a zero-cost row that
ends the time series of a resource that is no longer reported.
"""

RESOURCE_KEY_COLUMNS = ("subscription_id", "resource_group", "resource_name")
NAME_KEY_COLUMNS = ("resource_name",)
RECORD_COLUMNS = (
    "pre_tax_cost",
    "usage_date",
    "resource_group",
    "resource_id",
    "currency",
)

# Status and trend labels as displayed on the dashboards, in Portuguese.
ACTIVE = "Ativo"
INACTIVE = "Inativo"
RISING = "Subindo"
FALLING = "Descendo"
STABLE = "Estável"

# Polling interval for the cost service, and the forecast horizon.
POLL_SECONDS = 300
FORECAST_SECONDS = 600

RECORD_SCHEMA = "pre_tax_cost double, usage_date string, resource_group string, resource_id string, currency string"
BRONZE_SCHEMA = f"{RECORD_SCHEMA}, data_ref string"
SILVER_SCHEMA = (
    "subscription_id string, resource_group string, provider string, resource_name string, status string, "
    "cost double, pct_change double, currency string, usage_ts timestamp, partition_date date"
)
GOLD_SCHEMA = f"{SILVER_SCHEMA}, trend string, usage_epoch bigint, forecast_cost double"
DIMENSION_SCHEMA = (
    "resource_key bigint, resource_name string, subscription_id string, resource_group string, "
    "provider string, status string, currency string, trend string"
)
FACT_SCHEMA = "resource_key bigint, cost double, pct_change double, forecast_cost double, usage_ts timestamp"
FILE_LISTING_SCHEMA = "object_name string, modified_at timestamp, size_bytes bigint"
