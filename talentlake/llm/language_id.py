"""The language of a text from the pieces of its words, summed over all ways to cut them.

Each language has a probability for every piece of a fixed public vocabulary.  A
word may be cut into pieces in many ways; its probability is the sum over all of
them, found by a forward pass over its bytes.  The probabilities are learned
from all documents of known language: with all languages starting alike, a
forward and a backward pass tell how often each piece is expected in each way of
cutting, and these numbers are added up by language.

A batch's distinct words are scored once, side by side as columns of a matrix.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.packing import VOCABULARY_BYTES
from talentlake.llm.text_words import MULTIPLIER, slices, text_bytes

UNKNOWN = "und"
"""The language of texts without a letter."""

LONGEST_WORD = 32
"""Bytes of a word with its leading space; a longer run of letters is read as several words."""

LONGEST_PIECE = 16
"""Bytes of the longest piece in use."""

MOST_LANGUAGES = 200
"""Most languages that can be told apart; every worker holds a number for each piece and language."""

PORTION = 16_384
"""Words scored side by side."""

_SLOTS = 21
_STEP = np.uint64(MULTIPLIER)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Vocabulary:
    """Pieces that can be looked up for many words at once, by a hash that grows byte by byte."""

    def __init__(self, content: bytes) -> None:
        pieces = [base64.b64decode(line.split()[0]) for line in content.splitlines() if line]
        self.pieces = [p for p in pieces if len(p) <= LONGEST_PIECE]
        self.size = len(self.pieces)
        hashes = np.zeros(self.size, dtype=np.uint64)
        self.begins = np.zeros(1 << _SLOTS, dtype=bool)
        lengths = np.array([len(p) for p in self.pieces])
        for k in range(LONGEST_PIECE):
            rows = np.flatnonzero(lengths > k)
            hashes[rows] = (hashes[rows] + np.array([self.pieces[r][k] + 1 for r in rows], dtype=np.uint64)) * _STEP
            self.begins[hashes[rows] >> np.uint64(64 - _SLOTS)] = True
        self.hashes = hashes
        self.order = np.argsort(hashes)
        self.ordered = hashes[self.order]
        self.slots = np.full(1 << _SLOTS, -1, dtype=np.int32)
        self.slots[hashes >> np.uint64(64 - _SLOTS)] = np.arange(self.size)
        # The vocabulary lists its commonest pieces first.
        self.start = 1.0 / (np.arange(self.size) + 10.0)
        self.start /= self.start.sum()

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        found = self.slots[hashes >> np.uint64(64 - _SLOTS)].copy()
        open_ = np.flatnonzero((found >= 0) & (self.hashes[found] != hashes))
        at = np.minimum(np.searchsorted(self.ordered, hashes[open_]), self.size - 1)
        found[open_] = np.where(self.ordered[at] == hashes[open_], self.order[at], -1)
        return found

    def cuts(self, letters: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """All pieces in all words as ``start, end, words, pieces``, by rising start.

        ``letters[k]`` holds byte ``k`` of every word; ``lengths`` falls from word to word.
        """
        longer = np.searchsorted(-lengths, -np.arange(letters.shape[0] + 1), "right")
        for start in range(letters.shape[0]):
            words = np.arange(longer[start + 1])
            hashes = np.zeros(len(words), dtype=np.uint64)
            for end in range(start + 1, min(start + LONGEST_PIECE, letters.shape[0]) + 1):
                most = np.searchsorted(words, longer[end])
                words, hashes = words[:most], (hashes[:most] + letters[end - 1, words[:most]] + np.uint64(1)) * _STEP
                going = self.begins[hashes >> np.uint64(64 - _SLOTS)]
                words, hashes = words[going], hashes[going]
                if not len(words):
                    break
                pieces = self.find(hashes)
                known = pieces >= 0
                yield start, end, words[known], pieces[known]


@lru_cache(maxsize=1)
def _vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words as a matrix with a column each, longest first, and their lengths; the word and the text of each occurrence."""
    data, offsets = text_bytes(texts)
    letter = _LETTER[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1] | edge[1:-1]
    last[:-1] &= ~letter[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    parts = -(-(ends - starts) // (LONGEST_WORD - 1))
    if len(parts) and parts.max() > 1:
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, ends = np.repeat(starts, parts) + nth * (LONGEST_WORD - 1), np.repeat(ends, parts)
        ends = np.minimum(ends, starts + LONGEST_WORD - 1)
    sizes = np.zeros(len(starts) + 1, dtype=np.int32)
    np.cumsum(ends - starts, out=sizes[1:])
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(sizes), pa.py_buffer(data[letter])]).dictionary_encode()
    _, buffer, letters = words.dictionary.buffers()
    spans = np.frombuffer(buffer, dtype=np.int32)[: len(words.dictionary) + 1] if len(starts) else np.zeros(1, dtype=np.int32)
    lengths = np.diff(spans)
    order = np.argsort(-lengths, kind="stable")
    matrix = np.zeros((LONGEST_WORD, len(lengths)), dtype=np.uint64)
    matrix[0] = 32
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    if len(order):
        values = np.frombuffer(letters, dtype=np.uint8)[: spans[-1]]
        matrix[np.arange(len(values)) - np.repeat(spans[:-1], lengths) + 1, np.repeat(place, lengths)] = values
    return matrix, lengths[order] + 1, place[np.asarray(words.indices)], np.searchsorted(offsets, starts, "right") - 1


def word_chances(vocabulary: Vocabulary, letters: np.ndarray, lengths: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language; ``chances`` has a row for each piece."""
    total = np.zeros((len(lengths), chances.shape[1]))
    for low in range(0, len(lengths), PORTION):
        own, sizes = letters[:, low : low + PORTION], lengths[low : low + PORTION]
        sums = np.zeros((sizes[0] + 1, len(sizes), chances.shape[1]))
        sums[0] = 1.0
        for start, end, words, pieces in vocabulary.cuts(own[: sizes[0]], sizes):
            sums[end][words] += sums[start][words] * chances[pieces]
        total[low : low + PORTION] = np.log(sums[sizes, np.arange(len(sizes))])
    return total


def expected_pieces(vocabulary: Vocabulary, letters: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Expected number of each piece if words occur ``weights`` times, by column of ``weights``; all cuts start from common chances."""
    total = np.zeros((vocabulary.size, weights.shape[1]))
    for low in range(0, len(lengths), PORTION):
        own, sizes = letters[:, low : low + PORTION], lengths[low : low + PORTION]
        cuts = list(vocabulary.cuts(own[: sizes[0]], sizes))
        before, after = np.zeros((2, sizes[0] + 1, len(sizes)))
        before[0] = 1.0
        for start, end, words, pieces in cuts:
            before[end][words] += before[start][words] * vocabulary.start[pieces]
        whole = before[sizes, np.arange(len(sizes))]
        after[sizes, np.arange(len(sizes))] = 1.0
        shares = []
        for start, end, words, pieces in reversed(cuts):
            onward = vocabulary.start[pieces] * after[end][words]
            after[start][words] += onward
            shares.append(before[start][words] * onward / whole[words])
        words, pieces = (np.concatenate([c[k] for c in reversed(cuts)]) for k in (2, 3))
        share = np.concatenate(shares)
        for column in range(weights.shape[1]):
            total[:, column] += np.bincount(pieces, share * weights[low : low + PORTION][words, column], vocabulary.size)
    return total


def _learn(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(sent.value)
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            letters, lengths, word, text = distinct_words(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            names, lang = langs.dictionary.to_pylist(), np.asarray(langs.indices)
            if len(word):
                weights = np.bincount(word * len(names) + lang[text], minlength=len(lengths) * len(names)).reshape(-1, len(names))
                found = expected_pieces(vocabulary, letters, lengths, weights)
                for column, name in enumerate(names):
                    totals[name] = totals.get(name, 0.0) + found[:, column]
        for name, found in totals.items():
            # Whole numbers add up to the same sum in any order.
            n = np.rint(found * 256).astype(np.int64)
            pieces = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(pieces), pa.string()), pa.array(pieces), pa.array(n[pieces])], names=["lang", "piece", "n"])

    return run


def _predict(sent, model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(sent.value)
        names, priors, chances = model.value
        for batch in slices(batches, "text"):
            letters, lengths, word, text = distinct_words(batch.column("text"))
            each = word_chances(vocabulary, letters, lengths, chances)
            sums = np.stack([np.bincount(text, each[word, k], batch.num_rows) for k in range(len(names))], axis=1) + priors
            best = sums.argmax(axis=1)
            share = 1.0 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            letterless = ~np.asarray(batch.column("lettered").fill_null(False))
            predicted = np.where(letterless, UNKNOWN, np.array(names, dtype=object)[best])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(predicted, pa.string()), pa.array(np.where(letterless, 0.0, share))], names=["id", "lang_pred", "score"]
            )

    return run


def predicted_languages(
    docs: DataFrame,
    vocabulary: str,
    training: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """The language of every document: ``id_column``, ``lang_pred`` and ``score``, its probability.

    ``vocabulary`` is a rank file (base64 token and rank in each line) with all
    single bytes, commonest pieces first.  ``training`` is a condition on the
    rows of ``docs`` that may be learned from; of these, all with a language
    are.  A prediction depends on nothing but the text.

    Texts that are null or hold no letter are ``und`` with score 0; so are all
    if no language is known.  Equally likely languages go to the first by name.
    Repeated rows get equal results, null ids stay null.  An empty table gives an
    empty result.  More than ``MOST_LANGUAGES`` languages are an error.
    """
    content = Path(vocabulary).read_bytes()
    if len(content) > VOCABULARY_BYTES:
        raise ValueError(f"vocabulary file has {len(content)} bytes; at most {VOCABULARY_BYTES} are sent to executors")
    context = docs.sparkSession.sparkContext
    sent = context.broadcast(content)
    text = F.lower(F.col(text_column))
    known = docs.where(F.col(lang_column).isNotNull() & (training if training is not None else F.lit(True)))
    known = known.select(F.col(lang_column).cast("string").alias("lang"), text.alias("text"))
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy("lang").limit(MOST_LANGUAGES + 1).collect()}
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages in column {lang_column}")
    every = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.col(text_column).rlike(r"\p{L}").alias("lettered"))
    if not sizes:
        return every.select(F.col("id").alias(id_column), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    # At most MOST_LANGUAGES numbers for each piece of the vocabulary.
    learned = known.mapInArrow(_learn(sent), "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    names, start = sorted(sizes), _vocabulary(content).start
    counts = np.zeros((len(start), len(names)))
    counts[learned["piece"].to_numpy(dtype=int), np.searchsorted(names, learned["lang"])] = learned["n"]
    chances = 0.99 * counts / np.maximum(1.0, counts.sum(axis=0)) + 0.01 * start[:, None]
    priors = np.log([sizes[name] / sum(sizes.values()) for name in names])
    scored = every.mapInArrow(_predict(sent, context.broadcast((names, priors, chances))), f"id {docs.schema[id_column].dataType.simpleString()}, lang_pred string, score double")
    return scored.withColumnRenamed("id", id_column)
