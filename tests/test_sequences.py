"""Block-partitioned order operators against plain windows, with a hot group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from thermocline.operators.sequences import max_before, previous_in_group, rank_in_group


def _rows(seed=1):
    rnd = random.Random(seed)
    rows = []
    for g in range(5):
        n = 400 if g == 0 else 20 + g  # group 0 is hot
        orders = rnd.sample(range(0, 5000), n)
        rows += [(g, o, rnd.choice([None, rnd.uniform(0, 100)])) for o in orders]
    return rows


def test_previous_in_group(spark):
    df = spark.createDataFrame(_rows(), "g int, o long, v double")
    got = previous_in_group(df, ["g"], "o", 64).collect()
    w = Window.partitionBy("g").orderBy("o")
    want = df.withColumn("prev", F.lag("o").over(w)).where(F.col("prev").isNotNull()).select("g", "prev", "o").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_max_before(spark):
    df = spark.createDataFrame(_rows(2), "g int, o long, v double")
    got = max_before(df, ["g"], "o", "v", 50).select("g", "o", "prior_max").collect()
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prior_max", F.max("v").over(w)).select("g", "o", "prior_max").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_max_before_without_groups(spark):
    df = spark.createDataFrame(_rows(3), "g int, o long, v double").dropDuplicates(["o"])
    got = max_before(df, [], "o", "v", 100).select("o", "prior_max").collect()
    w = Window.orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prior_max", F.max("v").over(w)).select("o", "prior_max").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_rank_in_group(spark):
    df = spark.createDataFrame(_rows(4), "g int, o long, v double")
    got = rank_in_group(df, ["g"], "o", 37).select("g", "o", "rank").collect()
    w = Window.partitionBy("g").orderBy("o")
    want = df.withColumn("rank", F.row_number().over(w) - 1).select("g", "o", "rank").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
