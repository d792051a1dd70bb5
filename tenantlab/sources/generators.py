"""Distributed generators of the five related raw tables.

Every table starts from dense keys ``1..n`` (``spark.range``) and every value
is a keyed draw, so a table is the same however it is partitioned, and
resizing one table moves only the tables that depend on its keys. Foreign
keys are drawn by joins against the parent table (never collected to the
driver): uniform for subscriptions and payments, lognormal-weighted for users,
and weighted with fresh weights per block of ``epoch_rows`` events for the
usage log, where the acting user's account is then looked up.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlab.functions import draws, isotime, text
from tenantlab.operators import defects, relations
from tenantlab.session import materialize
from tenantlab.sources.raw import KEYS, SCHEMAS

DEFAULT_SEED = 42
# Bulk generation hashes with xxhash64, about five times cheaper per draw than
# md5; the operator jobs that are checked against SQL keep md5.
DEFAULT_HASH = "xxhash64"
DEFAULT_START = "2024-01-01"
DEFAULT_END = "2025-12-31"
DEFAULT_EPOCH_ROWS = 250_000
ROWS_PER_PARTITION = 1_000_000
# Small tables are spread over all cores, too, down to this many rows for each.
LEAST_ROWS_PER_PARTITION = 10_000

# Category values and weights of the generated columns.
INDUSTRIES = (["SaaS", "Ecommerce", "Healthcare", "Finance", "Education", "Media", "Retail", "Logistics"],
              [40, 15, 10, 10, 10, 5, 5, 5])
REGIONS = (["NA", "EMEA", "APAC", "LATAM"], [55, 20, 15, 10])
TIERS = (["SMB", "Mid-Market", "Enterprise"], [65, 25, 10])
ROLES = (["admin", "member", "viewer"], [8, 82, 10])
PLANS = (["Free", "Starter", "Pro", "Business", "Enterprise"], [10, 35, 35, 15, 5])
CURRENCIES = (["USD", "EUR", "GBP"], [85, 10, 5])
PAYMENT_STATUSES = (["paid", "failed", "refunded"], [92, 6, 2])
EVENT_TYPES = (["login", "page_view", "click", "export", "api_call", "error"], [10, 45, 30, 5, 8, 2])
DEVICES = (["web", "ios", "android"], [78, 12, 10])
OPERATING_SYSTEMS = (["windows", "mac", "linux", "ios", "android"], [55, 20, 8, 9, 8])

# Defect rates and distribution parameters.
INDUSTRY_NULL_RATE = 0.03
BAD_EMAIL_RATE = 0.01
AMOUNT_NULL_RATE = 0.003
EVENT_TIME_NULL_RATE = 0.002
UNKNOWN_EVENT_RATE = 0.002
CHURN_RATE = 0.30
CHURN_DAYS = (30, 365)
AMOUNT_MU, AMOUNT_SIGMA = 4.2, 0.6
USER_WEIGHT_SIGMA = 1.0
EVENT_WEIGHT_SIGMA = 1.2


@dataclass(frozen=True)
class DatasetSize:
    accounts: int
    users: int
    subscriptions: int
    payments: int
    events: int


# Size presets (rows per table).
PRESETS = {
    "small": DatasetSize(500, 5_000, 650, 12_000, 300_000),
    "medium": DatasetSize(5_000, 50_000, 6_000, 120_000, 4_000_000),
    "large": DatasetSize(25_000, 250_000, 30_000, 600_000, 20_000_000),
}


def dataset_size(size: str | DatasetSize) -> DatasetSize:
    """A preset by name (case-insensitive) or explicit counts; unknown names fail."""
    if isinstance(size, DatasetSize):
        counts = size
    else:
        key = str(size).strip().lower()
        if key not in PRESETS:
            raise ValueError(f"unknown size {size!r}; use one of {sorted(PRESETS)} or DatasetSize")
        counts = PRESETS[key]
    for name, value in vars(counts).items():
        if value < 0:
            raise ValueError(f"{name} must be non-negative")
    return counts


def _window(start, end) -> tuple[int, int]:
    lo, hi = isotime.to_epoch_seconds(start), isotime.to_epoch_seconds(end)
    if lo >= hi:
        raise ValueError(f"window start {start} must precede end {end}")
    return lo, hi


def id_range(spark: SparkSession, n: int, name: str, rows_per_partition: int = ROWS_PER_PARTITION,
             first: int = 1) -> DataFrame:
    """``n`` unbroken keys from ``first`` on in column ``name``, at most ``rows_per_partition`` per partition."""
    n = int(n)
    if n < 0:
        raise ValueError("n must be non-negative")
    cores = min(spark.sparkContext.defaultParallelism, n // LEAST_ROWS_PER_PARTITION)
    parts = max(1, cores, math.ceil(n / rows_per_partition))
    return spark.range(first, first + n, 1, parts).withColumnRenamed("id", name)


def gen_accounts(spark: SparkSession, n: int, seed: int = DEFAULT_SEED, start=DEFAULT_START, end=DEFAULT_END,
                 method: str = DEFAULT_HASH, first: int = 1) -> DataFrame:
    """Companies with invented names, industry (3% missing), region, tier and creation time."""
    lo, hi = _window(start, end)
    k = "account_id"
    df = id_range(spark, n, k, first=first).select(
        k,
        text.company_name(seed, "accounts.name", k, method=method).alias("account_name"),
        draws.weighted_choice(seed, "accounts.industry", k, *INDUSTRIES, method=method).alias("industry"),
        draws.weighted_choice(seed, "accounts.region", k, *REGIONS, method=method).alias("region"),
        draws.weighted_choice(seed, "accounts.tier", k, *TIERS, method=method).alias("tier"),
        draws.random_timestamp(seed, "accounts.created_at", k, lo, hi, method=method).alias("created_at"),
    )
    return defects.inject_nulls(df, "industry", INDUSTRY_NULL_RATE, seed, "accounts.industry.null", k, method)


def gen_users(accounts: DataFrame, n: int, seed: int = DEFAULT_SEED, start=DEFAULT_START, end=DEFAULT_END,
              method: str = DEFAULT_HASH, first: int = 1) -> DataFrame:
    """Users spread over accounts with lognormal(0, 1) account weights; 1% of
    emails become the literal 'bad_email'."""
    lo, hi = _window(start, end)
    k = "user_id"
    ids = id_range(accounts.sparkSession, n, k, first=first)
    picked = relations.sample_fk_weighted(ids, k, accounts, "account_id", seed, "users.account",
                                          sigma=USER_WEIGHT_SIGMA, method=method)
    df = picked.select(
        k,
        F.col("account_id").cast("bigint").alias("account_id"),
        text.email_address(seed, "users.email", k, method=method).alias("email"),
        draws.weighted_choice(seed, "users.role", k, *ROLES, method=method).alias("role"),
        draws.random_timestamp(seed, "users.created_at", k, lo, hi, method=method).alias("created_at"),
    )
    return defects.inject_sentinel(df, "email", "bad_email", BAD_EMAIL_RATE, seed, "users.email.bad", k, method)


def gen_subscriptions(accounts: DataFrame, n: int, seed: int = DEFAULT_SEED, start=DEFAULT_START,
                      end=DEFAULT_END, method: str = DEFAULT_HASH, first: int = 1) -> DataFrame:
    """Subscriptions on uniformly drawn accounts with a weighted plan and 30%
    churn that sets end time and status together."""
    lo, hi = _window(start, end)
    k = "subscription_id"
    ids = id_range(accounts.sparkSession, n, k, first=first)
    picked = relations.sample_fk_uniform(ids, k, accounts, "account_id", seed, "subscriptions.account", method=method)
    df = picked.select(
        k,
        F.col("account_id").cast("bigint").alias("account_id"),
        draws.weighted_choice(seed, "subscriptions.plan", k, *PLANS, method=method).alias("plan"),
        draws.random_timestamp(seed, "subscriptions.start_at", k, lo, hi, method=method).alias("start_at"),
    )
    df = defects.assign_churn(df, k, "start_at", seed, "subscriptions", CHURN_RATE, *CHURN_DAYS, method=method)
    return df.select(k, "account_id", "plan", "start_at", "end_at", "status")


def gen_payments(subscriptions: DataFrame, n: int, seed: int = DEFAULT_SEED, start=DEFAULT_START,
                 end=DEFAULT_END, method: str = DEFAULT_HASH, first: int = 1) -> DataFrame:
    """Payments on uniformly drawn subscriptions with lognormal amounts
    (0.3% missing), currency and outcome."""
    lo, hi = _window(start, end)
    k = "payment_id"
    ids = id_range(subscriptions.sparkSession, n, k, first=first)
    picked = relations.sample_fk_uniform(ids, k, subscriptions, "subscription_id", seed, "payments.subscription",
                                         method=method)
    df = picked.select(
        k,
        F.col("subscription_id").cast("bigint").alias("subscription_id"),
        draws.random_timestamp(seed, "payments.paid_at", k, lo, hi, method=method).alias("paid_at"),
        draws.lognormal_cents(seed, "payments.amount", k, AMOUNT_MU, AMOUNT_SIGMA, method=method).alias("amount"),
        draws.weighted_choice(seed, "payments.currency", k, *CURRENCIES, method=method).alias("currency"),
        draws.weighted_choice(seed, "payments.status", k, *PAYMENT_STATUSES, method=method).alias("status"),
    )
    return defects.inject_nulls(df, "amount", AMOUNT_NULL_RATE, seed, "payments.amount.null", k, method)


def gen_events(users: DataFrame, n: int, seed: int = DEFAULT_SEED, start=DEFAULT_START, end=DEFAULT_END,
               epoch_rows: int = DEFAULT_EPOCH_ROWS, method: str = DEFAULT_HASH, first: int = 1) -> DataFrame:
    """Usage events whose acting user is drawn with lognormal(0, 1.2) weights
    redrawn for every block of ``epoch_rows`` event ids; the user's account is
    copied in (a user without one fails the job); 0.2% of times are null and
    0.2% of types are 'unknown_event'."""
    if int(epoch_rows) <= 0:
        raise ValueError("epoch_rows must be positive")
    lo, hi = _window(start, end)
    k = "event_id"
    ids = id_range(users.sparkSession, n, k, first=first).withColumn(
        "epoch", F.floor((F.col(k) - 1) / F.lit(int(epoch_rows))).cast("bigint")
    )
    parents = users.select("user_id", "account_id")
    picked = relations.sample_fk_by_epoch(ids, k, "epoch", parents, "user_id", seed, "events.user",
                                          sigma=EVENT_WEIGHT_SIGMA, attrs=["account_id"], method=method)
    no_account = F.raise_error(F.lit("a sampled user has no account"))
    df = picked.where(F.when(F.col("account_id").isNull(), no_account).otherwise(F.lit(True))).select(
        k,
        F.col("account_id").cast("bigint").alias("account_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        draws.weighted_choice(seed, "events.event_type", k, *EVENT_TYPES, method=method).alias("event_type"),
        draws.random_timestamp(seed, "events.occurred_at", k, lo, hi, method=method).alias("occurred_at"),
        draws.weighted_choice(seed, "events.device", k, *DEVICES, method=method).alias("device"),
        draws.weighted_choice(seed, "events.os", k, *OPERATING_SYSTEMS, method=method).alias("os"),
    )
    df = defects.inject_nulls(df, "occurred_at", EVENT_TIME_NULL_RATE, seed, "events.occurred_at.null", k, method)
    return defects.inject_sentinel(df, "event_type", "unknown_event", UNKNOWN_EVENT_RATE, seed,
                                   "events.event_type.unknown", k, method)


def gen_tables(spark: SparkSession, size: str | DatasetSize = "medium", seed: int = DEFAULT_SEED,
               start=DEFAULT_START, end=DEFAULT_END, epoch_rows: int = DEFAULT_EPOCH_ROWS,
               method: str = DEFAULT_HASH) -> dict[str, DataFrame]:
    """All five tables as lazy DataFrames, each child drawn from its parent."""
    counts = dataset_size(size)
    _window(start, end)
    # Parent tables are stored once: each child reads its parent several times.
    accounts = materialize(gen_accounts(spark, counts.accounts, seed, start, end, method))
    users = materialize(gen_users(accounts, counts.users, seed, start, end, method))
    subscriptions = materialize(gen_subscriptions(accounts, counts.subscriptions, seed, start, end, method))
    payments = gen_payments(subscriptions, counts.payments, seed, start, end, method)
    events = gen_events(users, counts.events, seed, start, end, epoch_rows, method)
    return {"accounts": accounts, "app_users": users, "subscriptions": subscriptions,
            "payments": payments, "usage_events": events}


def gen_dataset(spark: SparkSession, location: str, size: str | DatasetSize = "medium", seed: int = DEFAULT_SEED,
                start=DEFAULT_START, end=DEFAULT_END, epoch_rows: int = DEFAULT_EPOCH_ROWS,
                max_rows_per_file: int = 250_000, method: str = DEFAULT_HASH) -> DataFrame:
    """Generate and write all five tables under ``location`` (CSV, and zstd
    Parquet for the usage log) and return each table's path and row count.

    Parent tables are written first and children are drawn from the stored
    parents, which cuts the lineage and keeps each write's plan small.
    """
    from tenantlab.sources import files

    counts = dataset_size(size)
    _window(start, end)
    if int(epoch_rows) <= 0:
        raise ValueError("epoch_rows must be positive")
    base = location.rstrip("/")
    results = []

    def stored(name: str, df: DataFrame, parquet: bool = False) -> DataFrame:
        path = f"{base}/{name}"
        if parquet:
            results.append(files.write_parquet(df, path, name, max_rows_per_file).select(
                "table_name", "path", "row_count").first())
            return spark.read.parquet(path)
        results.append(files.write_csv(df, path, name).first())
        return files.read_csv(spark, path, name)

    accounts = stored("accounts", gen_accounts(spark, counts.accounts, seed, start, end, method))
    users = stored("app_users", gen_users(accounts, counts.users, seed, start, end, method))
    subscriptions = stored("subscriptions", gen_subscriptions(accounts, counts.subscriptions, seed, start, end, method))
    stored("payments", gen_payments(subscriptions, counts.payments, seed, start, end, method))
    stored("usage_events", gen_events(users, counts.events, seed, start, end, epoch_rows, method), parquet=True)
    return spark.createDataFrame([tuple(r) for r in results], files.SUMMARY_SCHEMA)


def next_delivery(raw: dict[str, DataFrame], location: str, start, end, growth: float | Fraction, seed: int = DEFAULT_SEED,
                  epoch_rows: int = DEFAULT_EPOCH_ROWS, method: str = DEFAULT_HASH) -> DataFrame:
    """Generate and write the rows that follow the five tables of ``raw`` in [start, end).

    Each table grows by ``growth`` times its number of keys, rounded up, or not at
    all if the table it refers to is empty. New keys follow the largest stored one.
    Foreign keys are drawn from stored and new parents together, so that known users
    and contracts stay active. Written are four CSV tables and the usage log as
    Parquet. Returns for each table its stored_keys and the new_rows, first_key and
    last_key found in the written files; broken or repeated keys fail the job.
    """
    from tenantlab.sources import files

    spark = raw["accounts"].sparkSession
    sizes = {}
    for name, key in KEYS.items():
        sizes[name] = raw[name].agg(F.count_distinct(key).alias("keys"), F.max(key).alias("largest")).first()
    parents = {"app_users": "accounts", "subscriptions": "accounts", "payments": "subscriptions", "usage_events": "app_users"}
    results = []

    def stored(name: str, generate) -> DataFrame:
        keys, largest = sizes[name]
        n = 0 if name in parents and not sizes[parents[name]].keys else math.ceil(keys * growth)
        path, first = f"{location.rstrip('/')}/{name}", (largest or 0) + 1
        rows = generate(n, first).select(SCHEMAS[name].names)
        if name == "usage_events":
            files.write_parquet(rows, path, name)
            written = spark.read.parquet(path)
        else:
            files.write_csv(rows, path, name)
            written = files.read_csv(spark, path, name)
        key = KEYS[name]
        found = written.agg(F.count("*"), F.count_distinct(key), F.min(key), F.max(key)).first()
        if tuple(found) != ((n, n, first, first + n - 1) if n else (0, 0, None, None)):
            raise ValueError(f"{name}: expected {n} new keys from {first} on, found {tuple(found)}")
        results.append((name, keys, n, found[2], found[3]))
        return written

    def with_stored(name: str, new: DataFrame, *columns: str) -> DataFrame:
        old = raw[name].where(F.col(columns[0]).isNotNull()).dropDuplicates([columns[0]])
        return materialize(old.select(*columns).union(new.select(*columns)))

    options = {"seed": seed, "start": start, "end": end, "method": method}
    accounts = stored("accounts", lambda n, first: gen_accounts(spark, n, first=first, **options))
    accounts = with_stored("accounts", accounts, "account_id")
    users = stored("app_users", lambda n, first: gen_users(accounts, n, first=first, **options))
    users = with_stored("app_users", users, "user_id", "account_id")
    contracts = stored("subscriptions", lambda n, first: gen_subscriptions(accounts, n, first=first, **options))
    contracts = with_stored("subscriptions", contracts, "subscription_id")
    stored("payments", lambda n, first: gen_payments(contracts, n, first=first, **options))
    stored("usage_events", lambda n, first: gen_events(users, n, epoch_rows=epoch_rows, first=first, **options))
    return spark.createDataFrame(
        results, "table_name string, stored_keys long, new_rows long, first_key long, last_key long"
    )
