"""Ordered scans that stay parallel when one partition key is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows per chunk of a segmented scan; bounds the rows one window task sorts.
CHUNK_ROWS = 1_000_000


def running_max_before(df: DataFrame, partition: Sequence[str], order: str, value: str,
                       out: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same partition with a smaller ``order``.

    ``order`` is an integer position (such as a delivery sequence number), so rows are cut
    into chunks of ``chunk_rows`` consecutive positions.  The maximum of whole earlier
    chunks comes from a small per-chunk aggregate; only the rows of one chunk are ever
    sorted together.  An empty ``partition`` scans the whole table in order.
    """
    partition = list(partition)
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / chunk_rows))
    per_chunk = chunked.groupBy(*partition, "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier = Window.partitionBy(*partition).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select(*partition, "_chunk", F.max("_chunk_max").over(earlier).alias("_prefix_max"))
    inside = Window.partitionBy(*partition, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = chunked.withColumn("_inside_max", F.max(value).over(inside))
    joined = scanned.join(prefix, partition + ["_chunk"], "left")
    return joined.withColumn(out, F.greatest("_prefix_max", "_inside_max")).drop("_chunk", "_prefix_max",
                                                                                "_inside_max")
