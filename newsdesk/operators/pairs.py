"""Co-occurrence counts for array items, such as the tags or authors of an article."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sort_array

from newsdesk.functions import ColumnOrName

BLOCK_SIZE = 64


def cooccurrence_counts(
    df: DataFrame, items: ColumnOrName, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """For each pair `a <= b`, count the rows `n` whose array of distinct items contains both.

    Where `a = b`, `n` is the number of arrays containing that item. Pairs are generated within
    each row, without a self-join. Arrays are split into blocks, and each pair of blocks forms a
    tile. Tiles are deduplicated and shuffled before being exploded, so duplicate arrays are
    exploded only once and very long arrays are spread across tasks instead of truncated.
    """
    arrays = df.select(sort_array(items).alias("items"))
    block_offsets = arrays.selectExpr(
        "items",
        f"explode(sequence(1, nullifzero(array_size(items)), {block_size})) AS i",
    )
    tile_offsets = block_offsets.selectExpr(
        "*", f"explode(sequence(i, size(items), {block_size})) AS j"
    )
    tiles = tile_offsets.groupBy(
        expr(f"slice(items, i, {block_size}) AS rows"),
        expr(f"if(i < j, slice(items, j, {block_size}), NULL) AS columns"),
    ).count()
    left_items = tiles.selectExpr(
        "count", "coalesce(columns, rows) AS partners", "explode(rows) AS a"
    )
    pairs = left_items.selectExpr("count", "a", "explode(partners) AS b").filter(
        "a <= b"
    )
    return pairs.groupBy("a", "b").agg(F.sum("count").alias("n"))
