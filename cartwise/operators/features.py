"""Model features and labels: first chain, one-hot columns, next-purchase
targets and day offsets, the seasonal training table, a stable split and
standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import date_literal, days_between
from cartwise.operators.baskets import dated_baskets

# The retail chains of the purchase data, one feature column each.
CHAINS = ["ch01", "ch02", "ch03", "ch04", "ch05", "ch06", "ch07", "ch08", "ch09"]


def first_chain(lines: DataFrame) -> DataFrame:
    """Chain of each customer's earliest line with a chain.

    Earliest is by timestamp, then transaction, then chain text, so a tie
    inside one transaction goes to the smallest chain. A struct minimum is a
    partial aggregate, safe for a customer with very many lines.
    """
    rows = lines.where(F.col("customer").isNotNull() & F.col("chain").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy("customer").agg(F.min(F.struct("timestamp", "transaction", "chain")).alias("_first")).select(
        "customer", F.col("_first.chain").alias("chain")
    )


def one_hot_encode(df: DataFrame, col: str, categories: list[str], prefix: str | None = None, drop_first: bool = False) -> DataFrame:
    """One 0/1 integer column per category, named ``<prefix>_<value>``."""
    prefix = prefix or col
    cats = categories[1:] if drop_first else categories
    cols = [F.when(F.col(col) == F.lit(c), 1).otherwise(0).cast("int").alias(f"{prefix}_{c}") for c in cats]
    return df.select(*[c for c in df.columns if c != col], *cols)


def first_chain_one_hot(lines: DataFrame, chains: list[str] | None = None) -> DataFrame:
    """Each customer's first chain as one 0/1 column per known chain.

    The columns come from a fixed chain list, so the schema does not depend on
    which chains a given slice of data happens to contain and no extra pass
    is needed to find them; pass ``chains`` for other data.
    """
    return one_hot_encode(first_chain(lines), "chain", chains or CHAINS)


def next_purchase_target(lines: DataFrame, cutoff) -> DataFrame:
    """Per customer, day and spend of the first basket strictly after ``cutoff``."""
    after = lines.where(
        F.col("customer").isNotNull()
        & F.col("timestamp").isNotNull()
        & (F.col("timestamp") >= F.to_timestamp_ntz(F.date_add(date_literal(cutoff), 1).cast("string")))
    )
    baskets = dated_baskets(after).where(F.col("date") > date_literal(cutoff))
    return baskets.groupBy("customer").agg(
        F.min_by(F.struct("date", "billing"), F.struct("timestamp", "transaction")).alias("_t")
    ).select("customer", F.col("_t.date").alias("date"), F.col("_t.billing").alias("billing"))


def target_day_offset(truth: DataFrame) -> DataFrame:
    """Each target day as days since the earliest target day (the origin).

    The origin is one scalar, computed by a subquery and not by a window over
    the whole table.
    """
    origin = truth.select(F.min("date")).scalar()
    return truth.select("customer", "billing", origin.alias("origin"), days_between("date", origin).alias("label"))


def training_table(
    panel: DataFrame,
    cadence: DataFrame,
    gaps: DataFrame,
    truth: DataFrame,
    seasons: list[int],
    feature_season: int | None = None,
) -> DataFrame:
    """Per-customer training rows: seasonal labels and metrics, the latest
    overall score, cadence and return gap of ``feature_season`` (by default
    the second-latest season) and the next-purchase day offset as label.

    Rows with any missing value are dropped. The latest season's return gap
    is never used, as it would leak the label.
    """
    feature_season = feature_season if feature_season is not None else seasons[-2]
    latest = seasons[-1]
    labels = [f"{m}_label_{s}" for s in seasons for m in ("recency", "frequency", "billing")]
    metrics = [f"{m}_{s}" for s in seasons for m in ("recency", "frequency", "billing")]
    cad = cadence.where(F.col("season") == feature_season).select(
        "customer", *[f"d{k}" for k in range(1, 7)], "gap_mean", "gap_std"
    )
    nxt = gaps.where(F.col("season") == feature_season).select("customer", "next_day")
    offsets = target_day_offset(truth).groupBy("customer").agg(F.min("label").alias("label"))
    table = (
        panel.select("customer", *labels, *metrics, F.col(f"overall_{latest}").alias("overall"))
        .join(cad, "customer", "left")
        .join(nxt, "customer", "left")
        .join(offsets, "customer", "left")
    )
    return table.na.drop(how="any")


FEATURES_EXCLUDED = ("customer", "label", "is_test")


def feature_columns(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c not in FEATURES_EXCLUDED]


def train_test_split(df: DataFrame, key: str = "customer", test_percent: int = 20, seed: int = 0) -> DataFrame:
    """Add ``is_test``, true for about ``test_percent`` percent of keys.

    Membership hashes the seed and the key, so it never depends on the
    partitioning or on which other keys are present.
    """
    h = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))), 1, 8)
    bucket = F.conv(h, 16, 10).cast("bigint") % 100
    return df.withColumn("is_test", bucket < F.lit(test_percent))


def standardize(df: DataFrame, cols: list[str], is_test: str = "is_test", suffix: str = "") -> DataFrame:
    """Centre and scale with the training rows' mean and population deviation.

    A constant column is divided by 1. The means and deviations are two
    numbers per column, the only values that reach the driver.
    """
    train = df.where(~F.col(is_test))
    stats = train.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)],
    ).first()
    out = []
    for i, c in enumerate(cols):
        mean = stats[f"m_{i}"] or 0.0
        sd = stats[f"s_{i}"] or 0.0
        scale = sd if sd > 0 else 1.0
        out.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(scale)).alias(c + suffix))
    keep = [c for c in df.columns if c not in cols or suffix]
    return df.select(*keep, *out)
