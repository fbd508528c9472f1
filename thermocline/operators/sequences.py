"""Order-dependent operators that stay parallel under skew.

A window partitioned by a hot key (a topic partition, a busy sensor, or no key
at all) sends the whole group to one task. These operators cut the ordering
column into fixed-size blocks: row-level work runs in windows over
``(group, block)`` whose size is bounded by the block, and only one summary
row per block crosses blocks. The summaries are small and are combined with a
window over ``group`` alone.

Each summary is aggregated from the row-level window's output, which is
already partitioned by ``(group, block)``, and joined back with null-safe
keys. Both branches then start from the same shuffle, which Spark reuses, so
the input (often a decoded topic) is computed once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_block"


def _block(order_col: str, block_size: float) -> Column:
    return F.floor(F.col(order_col) / F.lit(block_size))


def _join_blocks(rows: DataFrame, summary: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating null as equal, without inferred not-null filters."""
    renamed = summary.select(*[F.col(k).alias(f"_s_{k}") for k in keys],
                             *[c for c in summary.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(renamed[f"_s_{k}"]) for k in keys])
    return rows.join(renamed, cond, how).drop(*[f"_s_{k}" for k in keys])


def previous_in_group(df: DataFrame, group_cols: list[str], order_col: str, block_size: float,
                      prev_name: str = "prev") -> DataFrame:
    """Pairs of consecutive order values in each group.

    ``df`` must hold distinct ``(group, order)`` values. Returns
    ``group_cols``, ``prev_name`` and ``order_col`` for every row except the
    first of each group.
    """
    blocked = df.select(*group_cols, order_col).withColumn(_BLOCK, _block(order_col, block_size))
    inner_w = Window.partitionBy(*group_cols, _BLOCK).orderBy(order_col)
    windowed = blocked.withColumn(prev_name, F.lag(order_col).over(inner_w))
    inner = windowed.where(F.col(prev_name).isNotNull()).select(*group_cols, prev_name, order_col)
    summary = windowed.groupBy(*group_cols, _BLOCK).agg(
        F.min(order_col).alias("_first"), F.max(order_col).alias("_last")
    )
    across_w = Window.partitionBy(*group_cols).orderBy(_BLOCK)
    boundary = (
        summary.withColumn(prev_name, F.lag("_last").over(across_w))
        .where(F.col(prev_name).isNotNull())
        .select(*group_cols, prev_name, F.col("_first").alias(order_col))
    )
    return inner.unionByName(boundary)


def max_before(df: DataFrame, group_cols: list[str], order_col: str, value_col: str, block_size: float,
               out_name: str = "prior_max") -> DataFrame:
    """Add the greatest ``value_col`` among rows of the same group with a smaller order value.

    Order values must be unique within a group. Null values are ignored; the
    result is null when no earlier row has a value.
    """
    blocked = df.withColumn(_BLOCK, _block(order_col, block_size))
    inner_w = (
        Window.partitionBy(*group_cols, _BLOCK).orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inner = blocked.withColumn("_within", F.max(value_col).over(inner_w))
    summary = inner.groupBy(*group_cols, _BLOCK).agg(F.max(value_col).alias("_block_max"))
    across_w = Window.partitionBy(*group_cols).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    before = summary.select(*group_cols, _BLOCK, F.max("_block_max").over(across_w).alias("_before"))
    joined = _join_blocks(inner, before, [*group_cols, _BLOCK], "left")
    return joined.withColumn(out_name, F.greatest("_within", "_before")).drop(_BLOCK, "_within", "_before")


def rank_in_group(df: DataFrame, group_cols: list[str], order_col: str, block_size: float,
                  out_name: str = "rank") -> DataFrame:
    """Add the 0-based position of each row within its group by ``order_col``.

    Order values must be unique within a group.
    """
    blocked = df.withColumn(_BLOCK, _block(order_col, block_size))
    inner_w = Window.partitionBy(*group_cols, _BLOCK).orderBy(order_col)
    inner = blocked.withColumn("_within", F.row_number().over(inner_w) - 1)
    counts = inner.groupBy(*group_cols, _BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    across_w = Window.partitionBy(*group_cols).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, _BLOCK, F.coalesce(F.sum("_n").over(across_w), F.lit(0)).alias("_offset"))
    joined = _join_blocks(inner, offsets, [*group_cols, _BLOCK], "inner")
    return joined.withColumn(out_name, F.col("_offset") + F.col("_within")).drop(_BLOCK, "_within", "_offset")
