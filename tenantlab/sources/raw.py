"""Declared schemas of the five raw tables and readers that never infer types.

Times are stored as text ``YYYY-MM-DDTHH:MM:SSZ`` in every raw table, so the
declared schemas keep them as ``STRING``; parsing happens in staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tenantlab.session import spread

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)

APP_USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)

SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("subscription_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("plan", T.StringType()),
        T.StructField("start_at", T.StringType()),
        T.StructField("end_at", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("subscription_id", T.LongType()),
        T.StructField("paid_at", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

USAGE_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("occurred_at", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("os", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "app_users": APP_USERS,
    "subscriptions": SUBSCRIPTIONS,
    "payments": PAYMENTS,
    "usage_events": USAGE_EVENTS,
}

# Key column of each raw table. payments and usage_events may hold exact
# copies of a row (re-exports and re-deliveries); the others are unique.
KEYS: dict[str, str] = {
    "accounts": "account_id",
    "app_users": "user_id",
    "subscriptions": "subscription_id",
    "payments": "payment_id",
    "usage_events": "event_id",
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root`` (one Parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class RawTables:
    """Lazy handles on the five raw tables stored under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def accounts(self) -> DataFrame:
        return self["accounts"]

    @property
    def app_users(self) -> DataFrame:
        return self["app_users"]

    @property
    def subscriptions(self) -> DataFrame:
        return self["subscriptions"]

    @property
    def payments(self) -> DataFrame:
        return self["payments"]

    @property
    def usage_events(self) -> DataFrame:
        return self["usage_events"]


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per payment_id.

    Repeated rows of a payment are exact copies, so ``distinct`` over the
    projected columns is exact. It groups on the columns themselves, which
    keeps the aggregation hash-based and combines copies map-side (keeping
    non-key string columns through ``first`` would force a sort-based one).
    """
    return payments.distinct()


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id (re-delivered copies are exact copies).

    Few events have copies, so combining them before the shuffle would only fill
    the memory of the tasks that read the log.
    """
    return spread(events, "event_id").distinct()
