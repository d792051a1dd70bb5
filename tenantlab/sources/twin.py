"""An invented data set that is distributed like a stored one.

Sizes, shares of categories, gaps, amounts and the unevenness of users per account
and events per user are measured on the stored tables; names, addresses and every
single row are drawn anew. The twin lies in a folder of its own, laid out like the
stored tables, so every job can run on it instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlab.functions import draws, isotime, text
from tenantlab.operators import relations
from tenantlab.operators.ordered import ordered_prefix
from tenantlab.session import materialize, spread, store
from tenantlab.sources.generators import DEFAULT_HASH, DEFAULT_SEED, id_range
from tenantlab.sources.raw import KEYS, SCHEMAS, table_path

# Columns whose shares are kept, value by value.
CATEGORIES = {
    "accounts": ["industry", "region", "tier"],
    "app_users": ["role"],
    "subscriptions": ["plan", "status"],
    "payments": ["currency", "status"],
    "usage_events": ["event_type", "device", "os"],
}
# Columns of which only the share of missing values is kept.
GAPS = {"payments": ["amount"], "usage_events": ["occurred_at"]}
TIMES = {
    "accounts": "created_at", "app_users": "created_at", "subscriptions": "start_at",
    "payments": "paid_at", "usage_events": "occurred_at",
}
# A column with more values is no category: they become part of the plan.
MAX_VALUES = 1000


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, value and rows for CATEGORIES and GAPS of ``tables``.

    The tables have one row per key. Of GAPS only the missing values have a row.
    """
    counts = []
    for name, columns in CATEGORIES.items():
        gaps = GAPS.get(name, [])
        values = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns + gaps]
        cells = tables[name].select(F.inline(F.array(*values)))
        kept = ~F.col("column_name").isin(gaps) | F.col("value").isNull()
        rows = cells.where(kept).groupBy("column_name", "value").agg(F.count("*").alias("rows"))
        counts.append(rows.select(F.lit(name).alias("table_name"), "column_name", "value", "rows"))
    return reduce(DataFrame.union, counts)


class _Profile:
    """What the twin keeps of the stored tables: numbers and category values only."""

    def __init__(self, raw: dict[str, DataFrame], counts: DataFrame):
        self.values: dict[tuple[str, str], dict] = {}
        columns = sum(map(len, CATEGORIES.values())) + sum(map(len, GAPS.values()))
        found = counts.limit(columns * MAX_VALUES + 1).collect()
        if len(found) > columns * MAX_VALUES:
            raise ValueError(f"the category columns hold more than {columns * MAX_VALUES} values")
        for r in found:
            self.values.setdefault((r.table_name, r.column_name), {})[r.value] = r.rows
        self.sizes, self.windows = {}, {}
        for name, column in TIMES.items():
            at = isotime.iso_epoch(column)
            keys, low, high = raw[name].agg(F.count(KEYS[name]), F.min(at), F.max(at)).first()
            self.sizes[name], self.windows[name] = keys, (low or 0, (high or 0) + 1)
        log = F.ln(F.when(F.col("amount") > 0, F.col("amount")))
        mu, sigma = raw["payments"].agg(F.avg(log), F.stddev_pop(log)).first()
        self.amounts = mu or 0.0, sigma or 0.0
        days = (isotime.iso_epoch("end_at") - isotime.iso_epoch("start_at")) / isotime.SECONDS_PER_DAY
        shortest, longest = raw["subscriptions"].agg(F.floor(F.min(days)), F.floor(F.max(days))).first()
        self.lengths = max(1, shortest or 1), max(1, longest or 1) + 1


def _uneven_parents(parents: DataFrame, children: DataFrame, key: str, seed: int) -> DataFrame:
    """Keys 1..n for the ``parents``, in hashed order, with each one's number of children as weight."""
    counts = children.groupBy(key).agg(F.count("*").alias("weight"))
    keys = parents.select(key).where(F.col(key).isNotNull()).distinct()
    weighted = keys.join(counts, key, "left").select(
        F.xxhash64(F.lit(seed), key).alias("place"), F.coalesce("weight", F.lit(0).cast("long")).alias("weight")
    )
    return materialize(ordered_prefix(weighted, "place", F.lit(1).cast("long"), key, inclusive=True).select(key, "weight"))


def _draw_uneven(ids: DataFrame, id_key: str, parents: DataFrame, key: str, **draw) -> DataFrame:
    """Give each id a parent in proportion to its weight; all are alike if none has any."""
    if parents.where("weight > 0").isEmpty():
        return relations.sample_fk_uniform(ids, id_key, parents, key, **draw)
    return relations.sample_fk_weighted(ids, id_key, parents, key, weight_col="weight", **draw)


def _new_values(df: DataFrame, column: str, key: str, stored: DataFrame, mark: Column) -> DataFrame:
    """Replace invented values of ``column`` that happen to be stored ones by ``mark``."""
    taken = stored.select(F.col(column).alias("_taken")).distinct()
    return df.join(taken, F.col(column) == F.col("_taken"), "left").withColumn(
        column, F.when(F.col("_taken").isNull(), F.col(column)).otherwise(mark)
    ).drop("_taken")


def write_twin(spark: SparkSession, raw: dict[str, DataFrame], location: str, seed: int = DEFAULT_SEED,
               method: str = DEFAULT_HASH) -> DataFrame:
    """Write a twin of the tables of ``raw`` to ``location`` and compare it with them.

    Every table has as many rows as the stored one has keys, numbered from 1 on. All
    foreign keys exist, an event's account is its user's, and end_at is set exactly
    for canceled subscriptions; else columns are drawn independently. Events of
    unknown users are given to known ones. An empty parent table with children fails.

    Returns table_name, column_name, value, stored_rows and twin_rows for each
    category and each column's missing values.
    """
    # Repeated rows are dropped once, not for each thing that is measured.
    raw = {name: store(spread(df, KEYS[name]).dropDuplicates([KEYS[name]])) for name, df in raw.items()}
    counts = materialize(value_counts(raw))
    profile = _Profile(raw, counts)

    def pick(name: str, column: str) -> Column:
        values = profile.values.get((name, column))
        if not values:
            return F.lit(None).cast("string")
        ordered = sorted(values, key=lambda v: (v is None, v))
        return draws.weighted_choice(
            seed, f"twin.{name}.{column}", KEYS[name], ordered, [values[v] for v in ordered], method
        ).cast("string")

    def gap(name: str, column: str, value: Column) -> Column:
        missing = profile.values.get((name, column), {}).get(None, 0) / max(1, profile.sizes[name])
        return F.when(~draws.bernoulli(seed, f"twin.{name}.{column}.missing", KEYS[name], missing, method), value)

    def moment(name: str) -> Column:
        return draws.random_timestamp(seed, f"twin.{name}.time", KEYS[name], *profile.windows[name], method=method)

    def stored(name: str, df: DataFrame) -> DataFrame:
        path = table_path(location, name)
        df.select([F.col(f.name).cast(f.dataType) for f in SCHEMAS[name]]).write.option("compression", "zstd").parquet(path)
        return spark.read.schema(SCHEMAS[name]).parquet(path)

    ids = lambda name: id_range(spark, profile.sizes[name], KEYS[name])
    categories = lambda name: {c: pick(name, c) for c in CATEGORIES[name]}
    draw = {"seed": seed, "method": method}

    accounts = ids("accounts").withColumns(categories("accounts")).withColumns(
        {"account_name": text.company_name(seed, "twin.accounts.name", "account_id", method=method), "created_at": moment("accounts")}
    )
    other_name = F.concat("account_name", F.lit(" No. "), "account_id")
    accounts = stored("accounts", _new_values(accounts, "account_name", "account_id", raw["accounts"], other_name))

    held = _uneven_parents(raw["accounts"], raw["app_users"], "account_id", seed)
    users = _draw_uneven(
        ids("app_users"), "user_id", held, "account_id", tag="twin.users.account", **draw
    ).withColumns(categories("app_users")).withColumns(
        {"email": text.email_address(seed, "twin.users.email", "user_id", method=method), "created_at": moment("app_users")}
    )
    other_email = F.concat(F.lit("user"), "user_id", F.lit("."), "email")
    users = stored("app_users", _new_values(users, "email", "user_id", raw["app_users"], other_email))

    contracts = relations.sample_fk_uniform(
        ids("subscriptions"), "subscription_id", accounts, "account_id", tag="twin.subscriptions.account", **draw
    ).withColumns(categories("subscriptions")).withColumn("start_at", moment("subscriptions"))
    length = draws.uniform_int(seed, "twin.subscriptions.length", "subscription_id", *profile.lengths, method=method)
    end = isotime.format_iso(isotime.add_days_epoch(isotime.iso_epoch("start_at"), length))
    contracts = stored("subscriptions", contracts.withColumn("end_at", F.when(F.col("status") == "canceled", end)))

    amount = draws.lognormal_cents(seed, "twin.payments.amount", "payment_id", *profile.amounts, method=method)
    payments = relations.sample_fk_uniform(
        ids("payments"), "payment_id", contracts, "subscription_id", tag="twin.payments.subscription", **draw
    ).withColumns(categories("payments")).withColumns(
        {"paid_at": moment("payments"), "amount": gap("payments", "amount", F.greatest(amount, F.lit(0.01)))}
    )
    payments = stored("payments", payments)

    busy = _uneven_parents(raw["app_users"], raw["usage_events"], "user_id", seed)
    events = _draw_uneven(
        ids("usage_events"), "event_id", busy, "user_id", tag="twin.events.user", **draw
    ).join(users.select("user_id", "account_id"), "user_id").withColumns(categories("usage_events")).withColumn(
        "occurred_at", gap("usage_events", "occurred_at", moment("usage_events"))
    )
    events = stored("usage_events", events)

    twin = value_counts({"accounts": accounts, "app_users": users, "subscriptions": contracts, "payments": payments,
                         "usage_events": events})
    gaps = spark.createDataFrame([(t, c) for t, columns in GAPS.items() for c in columns], "table_name string, column_name string")
    none = F.lit(0).cast("long")
    return (
        counts.withColumn("twin", none)
        .union(twin.select("table_name", "column_name", "value", none, "rows"))
        .union(gaps.select("*", F.lit(None).cast("string"), none, none))
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("rows").alias("stored_rows"), F.sum("twin").alias("twin_rows"))
    )
