"""Filter source documents to the rows retained by deduplication."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from newsdesk.llm.batches import sanitize_text


def text_key() -> Column:
    """Return `text_key`, a hash distinguishing rows with the same `doc_id` but different text."""
    return xxhash64(sanitize_text("text")).alias("text_key")


def select_retained_rows(docs: DataFrame, retained_keys: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each (`doc_id`, `text_key`) pair in `retained_keys`."""
    non_text_cols = [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    keyed = docs.select(
        col("doc_id").cast("bigint"),
        text_key(),
        xxhash64(struct(*non_text_cols).cast("string")).alias("tiebreak"),
        struct("*").alias("row"),
    )
    # Spark deduplicates within each task first, and the join reuses the window's single shuffle.
    join_keys = ["doc_id", "text_key"]
    row_number = F.row_number().over(Window.partitionBy(join_keys).orderBy("tiebreak"))
    deduplicated = keyed.withColumn("repeat", row_number).filter("repeat = 1")
    return deduplicated.join(retained_keys, join_keys, "left_semi").select("row.*")
