"""Corpus queries: each applies one operator to a whole stored table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm import (
    benchmark_passages,
    byte_bpe,
    collocations,
    credentials,
    embedding_neighbours,
    exact_dedup,
    line_quality,
    mixing,
    ngram_join,
    pseudo_likelihood,
    sharding,
)
from thermocline.sources.session import work_folder
from thermocline.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Documents that score less are of bad quality.
GOOD_ENOUGH = 0.3


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, which copy stays, and each text's digest."""
    digest = F.sha2(exact_dedup.normalised(F.col("text")), 256)
    documents = read_table(spark, folder, "documents").select("doc_id", "text", digest.alias("text_sha256"))
    return exact_dedup.exact_duplicates(documents, carried=("text_sha256",))


def token_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to.

    ``tokenizer_dir`` holds the rank file and defaults to TOKENIZER_DIR.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens = byte_bpe.tokenize(read_table(spark, folder, "documents").select("doc_id", "text"), rank_file)
    codec = byte_bpe.BytePairCodec(spark, rank_file)
    return tokens.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("token_ids")), 256).alias("decoded_sha256"),
    )


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials: counts, all spans, and a digest of the strong ones."""
    found = credentials.find_credentials(read_table(spark, folder, "documents"))
    strong = {kind.name: n for n, kind in enumerate(credentials.KINDS) if not kind.weak}
    base = F.filter("spans", lambda x: x["kind"].isin(list(strong.values())))
    kinds = F.col("spans.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{name}")
        for name, n in strong.items()
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(credentials.span_text(base), 256).alias("base_sha256"),
        credentials.span_text(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Write the documents as shards of nearly equal bytes, equal texts together, and list what each shard holds."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size")
    rows = read_table(spark, folder, "documents").select("doc_id", "text", size)
    placed = sharding.shard_by_size(rows, shards, "doc_id", "size", "text").drop("size")
    stored = sharding.write_shards(placed, work_folder(spark, "document_shards"))
    return stored.select(
        "doc_id",
        size,
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Write a weighted mix of the sources as shards, and count the words that it takes of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    laid, taken = mixing.mix_plan(documents)
    mixed = sharding.write_shards(mixing.mixed_shards(documents, laid, taken), work_folder(spark, "mixed_sources"))
    words = mixed.groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD))).alias("taken"))
    return laid.join(words, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and survivor among all stored embeddings."""
    return embedding_neighbours.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return ngram_join.similar_documents(read_table(spark, folder, "documents"))


def _held_out(doc_id: Column) -> Column:
    """One document in five is never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learned from the labelled ones that are not held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~_held_out(F.col("doc_id")))
    model = line_quality.fit_line_model(documents, labels)
    scored = documents.select(
        "doc_id",
        _held_out(F.col("doc_id")).alias("held_out"),
        line_quality.quality_score(model, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_ENOUGH).cast("int"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    documents = read_table(spark, folder, "documents")
    model = pseudo_likelihood.fit_window_model(documents)
    return pseudo_likelihood.score_documents(spark, model, documents)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat passages of which benchmark items, and how many of their words lie in them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_passages.find_passages(documents, read_table(spark, folder, "benchmark"))
    n_hit, items = benchmark_passages.words_in_passages(F.col("passages")), F.array_distinct("passages.item")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        (F.size(items) > 0).alias("contaminated"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words belong together most, best first."""
    return collocations.mine_collocations(read_table(spark, folder, "documents"))
