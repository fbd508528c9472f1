"""Byte-level BPE: texts to token ids and back, with the tiktoken library.

The rank file is read once on the driver and broadcast (its size is that of a
vocabulary, about a megabyte), so executors need no copy of it.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are cut into pieces before merging; it belongs to the rank file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Texts longer than this many characters are encoded in parts.
PART_CHARS = 200_000
#: Results are handed on once they take this many bytes.
SLICE_BYTES = 1 << 20
#: The end of a run of letters or digits always ends a piece of the split pattern.
SAFE_BOUNDARY = re.compile(r"[^\W_](?=[\W_])")
#: White space as the split pattern knows it.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: Runs of white space too long for the lookahead of the split pattern, which fails on about a million characters.
LONG_SPACE = re.compile(rf"(?<!{SPACE}){SPACE}{{100000,}}")


@functools.lru_cache(maxsize=4)
def encoding(rank_bytes: bytes, pattern: str = SPLIT_PATTERN):
    """The tiktoken encoding for the content of a rank file, built once per process."""
    import tiktoken

    pairs = (line.split() for line in rank_bytes.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text where the split pattern would cut anyway; a run without such a place stays whole."""
    start = 0
    while len(text) - start > part_chars:
        cut = SAFE_BOUNDARY.search(text, start + part_chars)
        if cut is None:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:] if start else text


def encode_text(coder, text: str | None) -> bytes:
    """Token ids of one text as little-endian unsigned 32-bit integers."""
    text, ids, start = text or "", [], 0
    for run in LONG_SPACE.finditer(text):
        # A run of white space is one piece, without its last character if anything follows.
        end = run.end() - (run.end() < len(text))
        ids += [i for part in parts(text[start : run.start()]) for i in coder.encode_ordinary(part)]
        ids += coder._encode_single_piece(text[run.start() : end])
        start = end
    ids += [i for part in parts(text[start:]) for i in coder.encode_ordinary(part)]
    return np.asarray(ids, dtype="<u4").tobytes()


def in_slices(batches: Iterator[pa.Array], convert: Callable, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Convert every value to bytes, handing results on after about ``slice_bytes`` of them.

    Spark's batches are cut by rows, so those of long texts are large; a worker
    holds one of them, but never all of its results.
    """
    for batch in batches:
        held, size = [], 0
        for value in batch:
            held.append(convert(value.as_py()))
            size += len(held[-1] or b"")
            if size >= slice_bytes:
                yield pa.array(held, pa.binary())
                held, size = [], 0
        if held:
            yield pa.array(held, pa.binary())


class BytePairCodec:
    """Columns that encode texts and decode token ids with one rank file.

    Ids are stored packed, four bytes each (little-endian), the form training
    jobs read. A null text is encoded as an empty one; null ids decode to null.
    """

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as file:
            ranks = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coder = encoding(ranks.value, pattern)
            return in_slices(batches, lambda text: encode_text(coder, text))

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coder = encoding(ranks.value, pattern)
            return in_slices(
                batches, lambda ids: None if ids is None else coder.decode_bytes(np.frombuffer(ids, "<u4").tolist())
            )

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, token_ids: Column) -> Column:
        """The raw bytes; they need not be whole UTF-8 characters when the ids are a slice."""
        return self._decode(token_ids)


def tokenize(documents: DataFrame, rank_file: str, text_column: str = "text") -> DataFrame:
    """The documents plus ``token_ids`` (packed) and ``n_tokens``.

    Columns of those names are replaced. Null texts have no tokens; an empty
    table stays empty.
    """
    codec = BytePairCodec(documents.sparkSession, rank_file)
    coded = documents.withColumn("token_ids", codec.encode(F.col(text_column)))
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
