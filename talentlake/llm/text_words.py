"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Sketching and counting need a hash of every word of every text.  A Python loop
over words costs far more than the work itself, so a batch of texts is read as
one byte buffer: word borders come from a table of separator bytes and word
hashes from one running polynomial sum.  Memory stays in proportion to a block
of ``BLOCK`` bytes plus a few numbers for each word, whatever a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from talentlake.sources.tables import stored

BLOCK = 1 << 18
"""Bytes hashed at once; blocks end between words."""

SLICE_BYTES = 1 << 20
"""Text bytes handed on at once by ``slices``."""

TEXTS_AT_ONCE = 1000
"""Texts sent to a Python worker in one batch by ``stored_from_texts``."""

MULTIPLIER = 0x9E3779B97F4A7C15


def separator_table(separators: bytes) -> np.ndarray:
    """True for each byte value that separates words."""
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


WHITE_SPACE = separator_table(b" \t\n\x0b\x0c\r")


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    x = np.asarray(values, dtype=np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A random number for each byte value; ``A`` to ``Z`` share those of ``a`` to ``z``."""
    codes = np.arange(256)
    codes[65:91] += 32
    return mix(codes.astype(np.uint64) * np.uint64(MULTIPLIER) + np.uint64(1))


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of the multiplier and of its inverse, modulo 2**64."""
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    pair = []
    for base in (MULTIPLIER, inverse):
        steps = np.full(count, base, dtype=np.uint64)
        steps[0] = 1
        pair.append(np.multiply.accumulate(steps))
    return pair[0], pair[1]


class Words(NamedTuple):
    """Words of a batch: hash and byte span of each, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    """``firsts[i]:firsts[i + 1]`` are the words of text ``i``."""


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and each text's offset; a null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def hashed_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Every word of every text, with ``A`` to ``Z`` read as ``a`` to ``z``."""
    data, offsets = text_bytes(texts)
    size = len(data)
    letter = ~separators[data]
    borders = np.zeros(size + 1, dtype=bool)
    borders[offsets] = True
    first = letter.copy()
    first[1:] &= ~letter[:-1] | borders[1:-1]
    last = letter.copy()
    last[:-1] &= ~letter[1:] | borders[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    del letter, borders, first, last
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, "right")))
        low, high = int(starts[at]), int(ends[to - 1])
        up, down = _powers(BLOCK if high - low <= BLOCK else 1 << (high - low).bit_length())
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_letters()[data[low:high]] * up[: high - low], out=sums[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = (sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)
        at = to
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets))


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole sequence as its only shingle; a text
    without words has an empty set.
    """
    step = np.uint64(MULTIPLIER)
    hashes, firsts = words.hashes, words.firsts
    runs = hashes[: max(0, len(hashes) - size + 1)].copy()
    for k in range(1, size):
        runs = runs * step + hashes[k : k + len(runs)]
    runs = mix(runs)
    sets = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            whole = np.full(1, b - a, dtype=np.uint64)
            for k in range(a, b):
                whole = whole * step + hashes[k : k + 1]
            sets.append(mix(whole))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of ``column`` fill about ``most`` bytes in each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def texts_at_once(spark: SparkSession, most: int = TEXTS_AT_ONCE) -> str:
    """From now on send at most ``most`` rows of this session to a Python worker in one batch; returns the setting before.

    Spark's usual batch of 10,000 rows takes tens of megabytes of texts for each
    task, both in the executor and in its worker.
    """
    conf, key = spark.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(key)
    conf.set(key, str(min(most, int(before)) if int(before) > 0 else most))
    return before


def stored_from_texts(df: DataFrame, label: str, most: int = TEXTS_AT_ONCE) -> DataFrame:
    """Store a plan that reads whole texts in Python, with at most ``most`` of them in a batch.

    The session's setting is put back.
    """
    before = texts_at_once(df.sparkSession, most)
    try:
        return stored(df, label)
    finally:
        df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
