"""Hashes of words and word shingles, computed on whole Arrow columns of text at once."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a single word of this length or more is hashed by itself.
CHUNK_BYTES = 1 << 20
#: Texts are handled in groups of about this many bytes.
GROUP_BYTES = 8 << 20


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """White space by byte, a random value by lower-cased byte, and powers of an odd base and its inverse."""
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    values = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    base = 0x9E3779B97F4A7C15
    powers = [np.full(CHUNK_BYTES, x, np.uint64) for x in (base, pow(base, -1, 2**64))]
    for power in powers:
        power[0] = 1
        np.multiply.accumulate(power, out=power)
    return space, values, *powers


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of non-space bytes, A-Z lower-cased) of texts laid end to end.

    ``offsets`` holds each text's first byte and the end of the last; the second
    result likewise holds each text's first word.
    """
    space, values, powers, inverse = _tables()
    gap = space[data]
    first = ~gap
    first[1:] &= gap[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = ~gap[inner]
    last = ~gap
    last[:-1] &= gap[1:]
    last[inner - 1] = ~gap[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        stop = np.searchsorted(ends, begin + CHUNK_BYTES - 1, side="left")
        if stop == at:
            word = bytes(data[begin : ends[at]]).lower()
            hashes[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            at += 1
            continue
        size = ends[stop - 1] - begin
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[begin : begin + size]] * powers[:size], out=sums[1:])
        s, e = starts[at:stop] - begin, ends[at:stop] - begin
        hashes[at:stop] = mix((sums[e] - sums[s]) * inverse[s])
        at = stop
    return hashes, np.searchsorted(starts, offsets)


def text_groups(texts: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into groups of texts: first row, UTF-8 bytes and offsets. Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + group_bytes, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = 5) -> list[np.ndarray]:
    """For each text its distinct word shingles as sorted hashes.

    A text with fewer words has its whole word sequence as one shingle, one without words has none.
    """
    hashes, first = word_hashes(data, offsets)
    factors = np.random.default_rng(2).integers(0, 2**63, words, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for n, factor in enumerate(factors):
        rolled += hashes[n : n + len(rolled)] * factor
    rolled = mix(rolled)
    sets = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - begin >= words:
            found = np.sort(rolled[begin : end - words + 1])
            distinct = np.empty(len(found), bool)
            distinct[0] = True
            np.not_equal(found[1:], found[:-1], out=distinct[1:])
            sets.append(found[distinct])
        elif end > begin:
            short = (hashes[begin:end] * factors[: end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
            sets.append(mix(np.array([short], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
