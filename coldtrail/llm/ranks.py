"""Global row numbering for tables too large to fit in a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.workspace import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition id in the bits above.
_ROW_INDEX_BITS = 33


def with_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a zero-based ``rank`` column in the given sort order. Only partition sizes are collected to the driver."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("rank", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("rank", _ROW_INDEX_BITS).cast("int")
    row_index = F.col("rank") % (1 << _ROW_INDEX_BITS)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0)
    )
    return sorted_df.withColumn("rank", F.get(F.lit(offsets), partition_id) + row_index)
