"""Archive input tables, each stored as a `<name>.parquet` file or directory under `data_dir`."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from newsdesk import schema

TABLE_SCHEMAS = {
    "articles": schema.PARTITIONED_ARTICLE,
    "refetched_articles": schema.PARTITIONED_ARTICLE,
    "feeds": schema.FEED,
    "manifests": schema.MANIFEST,
    "ingest_log": schema.LOG_ENTRY,
    "deliveries": schema.DELIVERY,
    "polled_deliveries": schema.DELIVERY,
    "raw_files": schema.RAW_FILE,
    "relanded_files": schema.RAW_FILE,
    "stop_words": schema.STOP_WORD,
}

MAX_INLINE_STOP_WORDS = 5_000

# Stored tables are mostly text, which zstd compresses much better than Spark's default, Snappy.
COMPRESSION = "zstd"


def empty_table(spark: SparkSession, table_schema: StructType) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], table_schema).limit(0)


def with_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select and cast columns to match `target_schema`, filling missing columns with null."""
    missing_cols = dict.fromkeys(set(target_schema.names) - set(df.columns), lit(None))
    return df.withColumns(missing_cols).select(
        [col(f.name).cast(f.dataType) for f in target_schema]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened, uncleaned articles."""
    return read_table(spark, data_dir, "articles")


def read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of raw feed files."""
    return read_table(spark, data_dir, "raw_files")


def read_stop_words(
    spark: SparkSession, data_dir: str, max_inline: int = MAX_INLINE_STOP_WORDS
) -> Collection[str] | DataFrame:
    """Read stop words as a list for filtering or, above `max_inline` rows, a DataFrame to join."""
    df = read_table(spark, data_dir, "stop_words")
    head = df.take(max_inline + 1)
    return df if len(head) > max_inline else [row.word for row in head]
