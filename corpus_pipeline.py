"""From raw documents to token ids: drop bad and repeated texts, mix the sources, encode.

Each stage is a function of (spark, docs, folder). Its result is written as
Parquet and read again as the next stage's documents, so a lost executor costs
a part of one stage. ``folder`` holds the stored tables, for the labels.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm import byte_bpe, exact_dedup, line_quality, mixing, ngram_join
from thermocline.llm.queries import GOOD_ENOUGH, RANK_FILE
from thermocline.sources.session import work_folder
from thermocline.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the line model takes for bad ones."""
    model = line_quality.fit_line_model(docs, read_table(spark, folder, "labels"))
    return docs.where(line_quality.quality_score(model, F.col("text")) >= GOOD_ENOUGH)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of texts that share most of their word shingles."""
    return ngram_join.drop_similar_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out words of each source until the sources have their weights."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text."""
    return byte_bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the stored documents and return the encoded ones."""
    docs, base = read_table(spark, folder, "documents"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
