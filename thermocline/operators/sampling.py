"""Limits, splits and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def head_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a distributed top-k), or any ``n`` rows for a preview."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def split_bucket(key: Column, seed: int = 0, buckets: int = 10_000) -> Column:
    """A stable bucket in [0, buckets) from a hash of the key: the same key always lands the same way."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(buckets))


def train_test_split(df: DataFrame, weights=(0.9, 0.1), seed: int | None = None,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into disjoint training and test sets of approximately the given shares.

    With ``key`` the split is a function of the key's hash and repeats exactly
    whatever the partitioning; without it, ``randomSplit`` is used.
    """
    total = float(sum(weights))
    if key is None:
        first, second = df.randomSplit([w / total for w in weights], seed)
        return first, second
    cut = int(round(10_000 * weights[0] / total))
    bucket = split_bucket(F.col(key), seed or 0)
    return df.where(bucket < cut), df.where(bucket >= cut)


def round_robin_shard(df: DataFrame, n: int = 2, seq_col: str | None = None) -> DataFrame:
    """Deal rows to ``n`` writers: exactly ``seq mod n`` with an ordering column, else by spreading."""
    if seq_col is not None:
        return df.withColumn("writer", F.pmod(F.col(seq_col), F.lit(n)).cast("int"))
    return df.repartition(n).withColumn("writer", F.spark_partition_id())
