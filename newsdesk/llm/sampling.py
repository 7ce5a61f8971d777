"""Bounded, deterministic sampling of labelled rows for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    isnotnull,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)

from newsdesk.operators.groups import top_per_group

MAX_LABELS = 1_000


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id cast to string, modulo `num_folds`."""
    return crc32(col(id_col).cast("string").cast("binary")) % num_folds


def label_counts(df: DataFrame) -> dict:
    """Count rows per `label`, sorted by label. Rows with a null label or id are excluded."""
    counts = (
        df.dropna(subset=["doc_id", "label"])
        .groupBy("label")
        .count()
        .take(MAX_LABELS + 1)
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"a classifier can tell apart at most {MAX_LABELS} labels")
    return dict(sorted(counts))


def sample_ids(df: DataFrame, counts: dict, max_per_label: int) -> DataFrame:
    """Sample up to `max_per_label` rows per label by id hash, returning `doc_id` and `label`.

    Each label is first downsampled by its count, so no task receives all rows of a frequent label.
    """
    uniform_hash = shiftrightunsigned(xxhash64("doc_id", lit("sample")), 11) / 2**53
    fractions = [2 * (max_per_label + 10) / count for count in counts.values()]
    fraction = map_from_arrays(lit(list(counts)), lit(fractions))[col("label")]
    downsampled = df.select("doc_id", "label").filter(
        isnotnull("doc_id") & (uniform_hash < fraction)
    )
    return top_per_group(
        downsampled.distinct(), ["label"], [uniform_hash, "doc_id"], max_per_label
    ).drop("rank")
