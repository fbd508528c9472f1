"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Unit vectors are projected on random directions and the projections cut into
steps; the steps of several directions together name a bucket of one table.
Close vectors share a bucket in at least one of the tables with high
probability, and vectors that share one are compared by exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.llm.components import connected_components
from thermocline.sources.session import materialize

COSINE = 0.95
STEP = 2.0
#: Chance that a pair exactly at the cosine limit shares no bucket.
MISS = 0.02
#: Buckets above this size are compared block by block, each pair of blocks in its own group.
BLOCK_ROWS = 1000
#: Rows that one task group compares, from one bucket or many.
GROUP_ROWS = 20_000


def same_step(distance: float, step: float = STEP) -> float:
    """Chance that one random projection puts two points at this distance in the same step."""
    x = step / distance
    tail = math.erfc(x / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * x) * (1 - math.exp(-x * x / 2))


def table_shape(vectors: int, cosine: float = COSINE) -> tuple[int, int]:
    """How many tables, and directions in each.

    Directions grow with the logarithm of the row count, so that a bucket holds
    half an unrelated (orthogonal) vector at any size; tables make up for them.
    """
    directions = max(4, math.ceil(math.log(max(vectors, 8) * 2) / -math.log(same_step(math.sqrt(2)))))
    together = same_step(math.sqrt(2 - 2 * cosine)) ** directions
    return math.ceil(math.log(MISS) / math.log(1 - together)), directions


def unit_rows(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of length one."""
    flat = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_keys(units: np.ndarray, tables: int, directions: int, seed: int = 0) -> np.ndarray:
    """One 64-bit bucket key for each row and table."""
    rng = np.random.default_rng(seed)
    normals = rng.standard_normal((units.shape[1], tables * directions))
    steps = np.floor((units @ normals + rng.uniform(0, STEP, tables * directions)) / STEP).astype(np.int64)
    factors = rng.integers(1, 2**62, (tables, directions)) * 2 + 1
    return (steps.reshape(-1, tables, directions) * factors).sum(axis=2)


def _hash(batches: Iterator[pa.RecordBatch], tables: int, directions: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch.column("embedding"))
        for length in pc.unique(lengths):
            rows = batch.filter(pc.equal(lengths, length))
            keys = bucket_keys(unit_rows(rows.column("embedding")), tables, directions)
            columns = {
                "node": np.repeat(rows.column("node").to_numpy(), tables),
                "length": np.full(keys.size, length.as_py(), np.int32),
                "table_no": np.tile(np.arange(tables, dtype=np.int32), len(rows)),
                "bucket": keys.ravel(),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _compare(group: pa.Table, tables: int, directions: int, cosine: float) -> pa.Table:
    """Links within each bucket of the group, or between two blocks of a large bucket.

    Returns each linked row's number of links and the least row it is connected
    to here. A pair that met in an earlier table already is not counted again.
    """
    order = np.lexsort((group.column("node").to_numpy(), group.column("comparison").to_numpy()))
    node, comparison, table, block, copies = (
        group.column(name).to_numpy()[order] for name in ("node", "comparison", "table_no", "block", "copies")
    )
    units = unit_rows(group.column("embedding"))[order]
    keys = bucket_keys(units, tables, directions)
    crossed = group.column("crossed").to_numpy(zero_copy_only=False)[order]
    left, right = [], []
    rows, shift = np.arange(len(node)), 0
    while len(rows):
        shift += 1
        rows = rows[rows + shift < len(node)]
        rows = rows[comparison[rows] == comparison[rows + shift]]
        others = rows + shift
        near = np.einsum("ij,ij->i", units[rows], units[others]) >= cosine
        near &= ~crossed[rows] | (block[rows] != block[others])
        a, b = rows[near], others[near]
        met = (keys[a] == keys[b]) & (np.arange(tables) < table[a][:, None])
        first = ~met.any(axis=1)
        left.append(a[first])
        right.append(b[first])
    a, b = (np.concatenate(x or [np.empty(0, np.int64)]).astype(np.int64) for x in (left, right))
    links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
    root = np.arange(len(node))
    while True:
        least, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            break
    linked = links > 0
    return pa.table({"node": node[linked], "links": links[linked].astype(np.int64), "root": node[root[linked]]})


def near_duplicate_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = COSINE
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link at a cosine of ``cosine`` or more, in double precision. Null,
    empty and zero vectors, and those with null or non-finite components, link
    with nothing, nor do vectors of different lengths. Equal vectors are
    compared once and counted as often as they occur. Ids are expected to be
    unique longs; other columns are ignored, an empty table gives no rows.
    """
    every = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("embedding"))
    infinite = [F.lit(float(x)) for x in ("inf", "-inf", "nan")]
    usable = (
        F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~x.isin(*infinite))
        & F.exists("embedding", lambda x: x != 0)
    )
    good = every.where(usable)
    distinct = materialize(good.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    tables, directions = table_shape(distinct.count(), cosine)

    hashed = materialize(
        distinct.select("node", "embedding").mapInArrow(
            lambda batches: _hash(batches, tables, directions), "node long, length int, table_no int, bucket long"
        )
    )
    bucket = ["length", "table_no", "bucket"]
    shared = hashed.groupBy(*bucket).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS))
    groups = math.ceil((shared.agg(F.sum(F.col("count") * F.col("blocks"))).first()[0] or 0) / GROUP_ROWS) + 1
    members = (
        hashed.join(shared, bucket)
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("comparison", F.xxhash64(*bucket, F.least("block", "other"), F.greatest("block", "other")))
        # Rows of one block meet in that block's own comparison; in the others only rows of different blocks do.
        .withColumn("crossed", F.col("block") != F.col("other"))
        .withColumn("part", F.pmod("comparison", F.lit(groups)))
        .select("node", "length", "table_no", "block", "comparison", "crossed", "part")
    )
    links = materialize(
        members.join(distinct, "node")
        .groupBy("length", "part")
        .applyInArrow(lambda group: _compare(group, tables, directions, cosine), "node long, links long, root long")
    )
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    answers = (
        distinct.join(counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "embedding",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    alone = every.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return (
        good.join(answers, "embedding")
        .select("vec_id", "n_links", "component_id")
        .unionByName(alone)
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
