"""Raw zone: unmodified feed payloads, stored as rows partitioned by `landing=N/period=YYYY-MM`.

Storing payloads in Parquet avoids creating one file per feed and month. Each write creates a new
landing, and the current payload for a feed and period is the one in its latest landing. An
interrupted write leaves no partial payloads and is safe to retry.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.types import StructType

from newsdesk import filesystem, schema
from newsdesk.operators.periods import filter_matching_partitions
from newsdesk.scratch import materialize
from newsdesk.sources.tables import empty_table, with_schema

_LANDING_PREFIX = "landing="
_STORED_SCHEMA = StructType(list(schema.LANDED_PAYLOAD)).add("landing", "long")


def write_raw(payloads: DataFrame, root: str) -> None:
    """Write payloads to a new landing, superseding earlier ones for the same feed and period.

    Safe to retry. Existing data is not read or rewritten. `delivery_id` and `fetched_at` are
    optional.
    """
    landing_id = max(_list_landing_ids(payloads.sparkSession, root), default=0) + 1
    df = with_schema(payloads, schema.LANDED_PAYLOAD).hint("rebalance", "period")
    df.write.partitionBy("period").parquet(f"{root}/{_LANDING_PREFIX}{landing_id}")


def read_raw(
    spark: SparkSession, root: str, feed_periods: DataFrame | None = None
) -> DataFrame:
    """Read the current payloads, optionally restricted to `feed_periods`.

    Current versions are resolved from the key columns alone. If `feed_periods` is set, only the
    matching partitions are scanned. Returns an empty DataFrame if the raw zone does not exist.
    """
    join_keys = [*schema.FEED_PERIOD_KEY, "landing"]
    stored = _read_all_landings(spark, root)
    if feed_periods is None:
        latest = F.max("landing").over(Window.partitionBy(schema.FEED_PERIOD_KEY))
        stale_keys = (
            stored.select(*join_keys, latest.alias("last"))
            .filter("landing < last")
            .select(join_keys)
        )
        return stored.join(materialize(stale_keys), join_keys, "left_anti").select(
            stored.columns
        )
    current_keys = materialize(
        current_versions(spark, root, feed_periods).select(join_keys)
    )
    pruned = filter_matching_partitions(stored, current_keys, ["landing", "period"])
    return pruned.join(current_keys, join_keys, "left_semi").select(stored.columns)


def current_versions(
    spark: SparkSession, root: str, feed_periods: DataFrame | None = None
) -> DataFrame:
    """Return each current payload's `landing`, `delivery_id` and `fetched_at`.

    The `body` column is not read.
    """
    stored = _read_all_landings(spark, root)
    if feed_periods is not None:
        stored = filter_matching_partitions(stored, feed_periods, ["period"])
        stored = stored.join(
            feed_periods.select(schema.FEED_PERIOD_KEY),
            schema.FEED_PERIOD_KEY,
            "left_semi",
        )
    latest = F.max(struct("landing", "delivery_id", "fetched_at")).alias("last")
    return (
        stored.groupBy(schema.FEED_PERIOD_KEY)
        .agg(latest)
        .select(*schema.FEED_PERIOD_KEY, "last.*")
    )


def filter_newer_than_landed(candidates: DataFrame, root: str) -> DataFrame:
    """Keep candidates that are newer than the stored payload, if any, for their feed and period.

    Rows are compared by `fetched_at`, then `delivery_id`. `candidates` is shuffled and evaluated
    multiple times, so drop the `body` column first.
    """
    version = struct("fetched_at", "delivery_id")
    landed = current_versions(candidates.sparkSession, root, candidates)
    landed = landed.select(*schema.FEED_PERIOD_KEY, version.alias("_held"))
    joined = candidates.join(landed, schema.FEED_PERIOD_KEY, "left")
    return joined.filter(isnull("_held") | (version > col("_held"))).drop("_held")


def _list_landing_ids(spark: SparkSession, root: str) -> list[int]:
    names = filesystem.list_names(spark, root)
    return [
        int(n.removeprefix(_LANDING_PREFIX))
        for n in names
        if n.startswith(_LANDING_PREFIX)
    ]


def _read_all_landings(spark: SparkSession, root: str) -> DataFrame:
    if not _list_landing_ids(spark, root):
        return empty_table(spark, _STORED_SCHEMA)
    return spark.read.schema(_STORED_SCHEMA).parquet(root).select(_STORED_SCHEMA.names)
