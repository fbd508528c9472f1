"""Running totals within large groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Blocks that each group is dealt into; a group of a billion rows gives tasks of about 250,000.
BLOCKS = 4096


def with_running_total(
    rows: DataFrame, group: str, order: str, value: str, total: str, blocks: int = BLOCKS
) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of the group that come before this one.

    The order is fixed but arbitrary: rows are dealt into blocks by a hash of
    ``order`` and sorted by it within a block, so that each block is summed by
    itself and starts where the blocks before it end. ``group`` must not be null.
    """
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(order), F.lit(blocks)))
    ahead = W.partitionBy(group).orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_block")
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_start", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)))
        .drop("_sum")
    )
    before = W.partitionBy(group, "_block").orderBy(order).rowsBetween(W.unboundedPreceding, -1)
    return (
        dealt.join(starts, [group, "_block"])
        .withColumn(total, (F.col("_start") + F.coalesce(F.sum(value).over(before), F.lit(0))).cast("long"))
        .drop("_start", "_block")
    )
