"""Paths, schemas, column roles and loaders for the churn tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.config import Roles
from scorewright.models.bundle import Bundle
from scorewright.operators import targets
from scorewright.sources.tables import lowercase_columns

ROLES = Roles(target="churned", key="row_id", identifiers=("account_id",))

# Scored rows are evaluated per build, model and dataset.
MODEL_KEYS = ["build_id", "model_type"]
GROUP = [*MODEL_KEYS, "dataset"]

# Feature columns of the subscriber tables and their data types, in schema order.
FEATURE_TYPES = {
    "service_region": "string",
    "market": "string",
    "node_code": "string",
    "product_mix": "string",
    "contract_type": "string",
    "pay_method": "string",
    "signup_channel": "string",
    "modem_model": "string",
    "last_call_reason": "string",
    "winback_offer": "string",
    "tenure_months": "int",
    "months_to_renewal": "int",
    "monthly_bill_amt": "decimal(9,2)",
    "bill_change_amt": "double",
    "past_due_amt": "double",
    "discount_amt": "double",
    "refund_amt": "double",
    "late_pay_cnt": "smallint",
    "care_call_cnt": "int",
    "tech_visit_cnt": "smallint",
    "outage_cnt": "int",
    "outage_minutes": "int",
    "speed_mbps": "int",
    "data_down_gb": "double",
    "data_up_gb": "float",
    "peak_bytes": "bigint",
    "tv_hours": "float",
    "video_order_cnt": "int",
    "voice_minutes": "int",
    "app_login_cnt": "int",
    "device_cnt": "int",
    "wifi_score": "double",
    "signal_db": "float",
    "rival_cnt": "tinyint",
    "household_size": "tinyint",
    "income_band": "int",
    "credit_band": "int",
    "bill_cycle_day": "int",
    "survey_score": "int",
    "legacy_points": "int",
    "layout_version": "int",
    "autopay_flag": "boolean",
    "paperless_flag": "boolean",
    "promo_flag": "boolean",
}

# Explicit schemas for streaming sources and uploaded text files.
FEED_SCHEMA = (
    "row_id bigint, account_id bigint, snapshot_date date, extracted_at timestamp_ntz, "
    + ", ".join(f"{name} {data_type}" for name, data_type in FEATURE_TYPES.items())
)
OUTCOME_SCHEMA = "row_id bigint, reported_at timestamp_ntz, churned int"
SCORED_SCHEMA = (
    "row_id bigint, build_id bigint, dataset string, model_type string,"
    " actual int, score double, prediction double"
)
UPLOAD_SCHEMA = (
    "row_id bigint, snapshot_date date, service_region string, contract_type string,"
    " last_call_reason string, tenure_months int, bill_change_amt double, care_call_cnt int,"
    " late_pay_cnt int, rival_cnt int, wifi_score double, autopay_flag boolean, churned int"
)


def path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table and lowercase its column names."""
    return lowercase_columns(spark.read.parquet(path(data_dir, table_name)))


def register_table(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Register a table as a temporary view and return the view name."""
    load(spark, data_dir, table_name).createOrReplaceTempView(table_name)
    return table_name


def load_subscriber_tables(
    spark: SparkSession, data_dir: str, *periods: str
) -> dict[str, DataFrame]:
    """Load the subscriber table for each period, such as ``dev``, ``oot1`` or ``feed``."""
    return {period: load(spark, data_dir, f"subscriber_{period}") for period in periods}


def labelled(spark: SparkSession, data_dir: str, period: str) -> DataFrame:
    """Load the rows of a subscriber table whose target is 0 or 1."""
    return targets.labelled(load(spark, data_dir, f"subscriber_{period}"), ROLES.target)


def load_saved_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    """Load the production model bundle."""
    return Bundle.load(spark, path(data_dir, "saved_models"))
