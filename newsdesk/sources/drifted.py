"""Read monthly Parquet with schema drift caused by per-month type inference."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    FractionalType,
    IntegralType,
    NullType,
    StringType,
    StructType,
)

from newsdesk import filesystem, schema
from newsdesk.operators.periods import union_periods
from newsdesk.sources.monthly import PERIOD_PARTITION_PREFIX, restore_blank_period
from newsdesk.sources.tables import empty_table

_MONTH_FILE_PATTERN = r"(\d{4}-\d\d)\.parquet"
_CONCURRENT_MONTHS = 8


def scan_drifted_articles(spark: SparkSession, root: str) -> DataFrame:
    """Read each file under `root` with its own schema and conform it to the article schema.

    A month is a `period=YYYY-MM` partition directory or a `YYYY-MM.parquet` file. Tasks read all
    Parquet footers up front, and months or files with the same schema are read in a single scan.
    """
    months = [
        name
        for name in filesystem.list_names(spark, root)
        if name.startswith(PERIOD_PARTITION_PREFIX)
        or re.fullmatch(_MONTH_FILE_PATTERN, name)
    ]
    if not months:
        return empty_table(spark, schema.PARTITIONED_ARTICLE)

    @inheritable_thread_target(spark)
    def read_month_schemas(name: str) -> list[tuple[StructType, list[str]]]:
        return _group_paths_by_schema(spark, [f"{root}/{name}"])

    paths_by_schema = defaultdict(list)
    with ThreadPoolExecutor(_CONCURRENT_MONTHS) as pool:
        for name, groups in zip(months, pool.map(read_month_schemas, months)):
            for source_schema, paths in groups:
                paths_by_schema[
                    source_schema, name.startswith(PERIOD_PARTITION_PREFIX)
                ] += paths

    scans = []
    for (source_schema, is_partitioned), paths in paths_by_schema.items():
        if is_partitioned:
            reader = spark.read.schema(
                StructType(list(source_schema)).add("period", "string")
            )
            df = restore_blank_period(reader.option("basePath", root).parquet(*paths))
        else:
            period = regexp_extract(
                "_metadata.file_path", f".*/{_MONTH_FILE_PATTERN}", 1
            )
            df = (
                spark.read.schema(source_schema)
                .parquet(*paths)
                .withColumn("period", period)
            )
        scans.append(conform_to_schema(df, schema.PARTITIONED_ARTICLE))
    return union_periods(*scans)


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast a DataFrame to the target schema, matching columns and nested fields by name.

    Missing columns and values that cannot be cast to the target type become null.
    """
    return df.select(_conform_fields(df, df.schema, target_schema))


def _group_paths_by_schema(
    spark: SparkSession, paths: list[str]
) -> list[tuple[StructType, list[str]]]:
    """Group paths by merged schema, recursively bisecting them on type conflicts."""
    try:
        reader = spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        return [(reader.parquet(*paths).schema, paths)]
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    if len(paths) == 1:
        names = filesystem.list_names(spark, paths[0])
        paths = [
            f"{paths[0]}/{name}" for name in names if not name.startswith(("_", "."))
        ]
    halves = paths[: len(paths) // 2], paths[len(paths) // 2 :]
    return [
        group
        for half in halves
        if half
        for group in _group_paths_by_schema(spark, half)
    ]


def _conform_fields(
    parent: DataFrame | Column, source_schema: StructType, target_schema: StructType
) -> list[Column]:
    fields = []
    for field in target_schema:
        if field.name in source_schema.names:
            value = _conform_value(
                parent[field.name], source_schema[field.name].dataType, field.dataType
            )
        else:
            value = lit(None).cast(field.dataType)
        fields.append(value.alias(field.name))
    return fields


def _conform_value(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    if source_type == target_type:
        return value
    match source_type, target_type:
        case ArrayType(), ArrayType():
            return transform(
                value,
                lambda item: _conform_value(
                    item, source_type.elementType, target_type.elementType
                ),
            )
        case StructType(), StructType():
            return when(
                value.isNotNull(),
                struct(_conform_fields(value, source_type, target_type)),
            )
        case (FractionalType(), StringType()) | (StringType(), IntegralType()):
            # Type inference promotes integer columns to float if any value is missing.
            return regexp_replace(value.cast("string"), r"\.0+\z", "").try_cast(
                target_type
            )
        case FractionalType(), IntegralType():
            return when(value % 1 == 0, value.try_cast(target_type))
        case (AtomicType() | NullType(), AtomicType()):
            return value.try_cast(target_type)
        case _, StringType():
            return to_json(value)
        case _:
            return lit(None).cast(target_type)
