"""Exact duplicate texts, found by comparing little first and everything last.

Texts are grouped by length, then by the hash of a short prefix, and only texts
that share both are read whole for a full hash. Each step reads the documents
again and picks the shared groups by a filter of bounded size, so no text is
ever shuffled. The filter may let through a text that shares nothing; its full
hash then stands alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.sources.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 256
#: Shared groups are told apart by this many hash slots, which bounds what is broadcast.
SLOTS = 1 << 20
#: A group with over one in this many of all rows is joined by broadcast; there can't be more such groups than that.
LARGE_GROUPS = 1 << 12


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _slot(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")


def _shared(slots: DataFrame) -> DataFrame:
    """The slots that more than one row has, and a mark."""
    several = slots.where("slot is not null").groupBy("slot").count().where("count > 1")
    return F.broadcast(materialize(several.select("slot", F.lit(True).alias("shared"))))


def exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix_chars: int = PREFIX_CHARS,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carried`` columns.

    Texts are equal when they are identical after white-space normalisation.
    The smallest id of a group stays. Null and empty texts are equal to each
    other. A null id never wins against another id. Rows that repeat both id
    and text get the same answer and each count in ``group_size``. Other input
    columns are ignored, whatever their names; an empty table gives no rows.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("content"), F.struct(F.lit(0), *carried).alias("carried")
    )
    length, prefix = F.char_length("content"), F.substring("content", 1, prefix_chars)

    by_length = texts.select("*", _slot(length).alias("slot"))
    lengths = _shared(by_length.select("slot"))
    by_prefix = by_length.join(lengths, "slot", "left").withColumn("slot", F.when(F.col("shared"), _slot(length, prefix))).drop("shared")
    prefixes = _shared(by_prefix.select("slot"))
    full = F.when(F.col("shared"), F.sha2("content", 256)).alias("digest")
    hashed = materialize(by_prefix.join(prefixes, "slot", "left").select("id", full, "carried"))

    groups = hashed.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    several = materialize(groups.where("group_size > 1"))
    is_large = F.col("group_size") > max(1, hashed.count() // LARGE_GROUPS)
    large = hashed.join(F.broadcast(several.where(is_large)), "digest", "left")
    found = large.where("group_size is not null").unionByName(
        large.where("group_size is null").drop("keep_id", "group_size").join(several.where(~is_large), "digest", "left")
    )
    return found.select(
        F.col("id").alias("doc_id"),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        *[F.col("carried")[name].alias(name) for name in carried],
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents, with all their columns, without the copies that ``exact_duplicates`` drops.

    Ids are expected to be unique: a row goes when its id is that of a dropped copy.
    """
    dropped = exact_duplicates(documents, id_column, text_column).where("not kept")
    gone = dropped.select(F.col("doc_id").alias("dropped_id"))
    return documents.join(gone, documents[id_column].eqNullSafe(gone["dropped_id"]), "left_anti")
