"""Skew-resistant aggregation, ranking and sampling of groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    md5,
    pmod,
    row_number,
    size,
    xxhash64,
)

from newsdesk.functions import ColumnOrName

MAX_SALTS = 1024

# An aggregate that can merge its own partial results (e.g. sum, min, max), and its input column.
MergeableAggregate = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def groups_with_min_rows(df: DataFrame, key: str, min_rows: int = 1000) -> DataFrame:
    """Return the groups that have at least `min_rows` rows, with the row count as `n_rows`."""
    return (
        df.groupBy(key)
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") >= min_rows)
    )


def group_totals(df: DataFrame, key: str, value: str = "article_count") -> DataFrame:
    """Return the sum of `value` per group as `total`."""
    return df.groupBy(key).agg(F.sum(value).alias("total"))


def top_groups(totals: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Return the top `k` groups by `total`, breaking ties by ascending key."""
    return totals.orderBy(desc("total"), key).limit(k)


def filter_top_groups(
    df: DataFrame, key: str, k: int = 10, value: str = "article_count"
) -> DataFrame:
    """Keep rows belonging to the `k` groups with the largest sum of `value`."""
    top_totals = top_groups(group_totals(df, key, value), key, k)
    return df.join(broadcast(top_totals), key, "left_semi")


def sample_groups(df: DataFrame, key: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Sample `k` group keys deterministically per seed; return no rows if fewer than `k` exist."""
    seeded_hash = md5(concat(lit(f"{seed}:"), key))
    sampled = (
        df.select(key)
        .filter(isnotnull(key))
        .distinct()
        .orderBy(seeded_hash, key)
        .limit(k)
    )
    full_sample = sampled.agg(collect_list(key).alias("keys")).filter(size("keys") == k)
    return full_sample.select(explode("keys").alias(key))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows per group in the given order, with a 1-based `rank`.

    Spark applies the limit within each task before the shuffle, so a task shuffles at most `k`
    rows per group. This optimization only applies to limits of up to 1,000.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_group_stats(
    df: DataFrame,
    key: str,
    spread_by: str,
    source: DataFrame | None = None,
    **stats: MergeableAggregate,
) -> DataFrame:
    """Add group-level aggregates to each row, like a window over `key` but safe for hot keys.

    Groups are salted by the hash of `spread_by`. Partial aggregates are computed per salt, merged,
    and joined back on key and salt. Pass `source` to aggregate over the full dataset when `df` is
    a subset of it. Both sides of the join scan the input, so it should be cheap to read twice.
    Rows with a null key are dropped.
    """
    num_salts = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    salt = pmod(xxhash64(spread_by), num_salts).alias("_salt")
    partial = (df if source is None else source).groupBy(key, salt)
    partial = partial.agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in stats.items()]
    )
    window = Window.partitionBy(key)
    merged = partial.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in stats.items()}
    )
    return df.select("*", salt).join(merged, [key, "_salt"]).select(*df.columns, *stats)
