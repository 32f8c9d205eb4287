"""What the toxicity model sees of a text, computed on the executors.

Kept apart from the model, so that workers which only read texts need not load
Spark's machine-learning classes.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa

from talentlake.llm.text_words import slices

INSULTS = (
    "asshole", "bastard", "bitch", "clown", "cretin", "disgusting", "dumb", "filth", "garbage", "idiot", "imbecile",
    "loser", "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless",
)
"""English insults that count without having been learned."""

SECOND_PERSON = re.compile(
    " (?:you|your|yours|yourself|u|ur|du|dich|dir|dein|deine|euch|tu|toi|te|ton|ta|tes|vous|votre|tú|ti|usted|ustedes) ".encode().decode("latin-1")
)
"""Words that address the reader, in English, German, French and Spanish."""

NEAR = 40
"""Bytes on either side of an insult in which a second-person word counts as close."""

PREFIXES = (4, 5, 6)
"""Lengths of the word beginnings that can be learned."""

_WORDS = bytes(c if c >= 128 or chr(c).isalnum() or c == 39 else 32 for c in range(256))
_STRETCHED = re.compile(r"([a-z])\1\1")
_DISGUISED = re.compile(r"[a-z]+(?:[@$*!|0-9]+[a-z]+)+|[@$!|0-9][a-z]+(?:[@$*!|0-9]+[a-z]+)*")
_PLAIN = str.maketrans({"@": "a", "4": "a", "3": "e", "1": "i", "!": "i", "|": "i", "0": "o", "$": "s", "5": "s", "7": "t"})


def _spaced(text: str) -> str:
    """Lower-cased words between spaces, one character for each UTF-8 byte."""
    return f" {text.lower().encode('utf-8', 'surrogatepass').translate(_WORDS).decode('latin-1')} "


def _terms(text: str) -> set[str]:
    """A text's words, each closed by a space, and their beginnings; a space stands before each."""
    words = set(_spaced(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in PREFIXES if len(w) > n}


def insult_automaton(terms) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in {*terms, *(f" {w} " for w in INSULTS)}:
        automaton.add_word(term, len(term))
    automaton.make_automaton()
    return automaton


def text_features(text: str, insults: ahocorasick.Automaton) -> list[float]:
    """The dense features of one text; an empty text has only zeros."""
    if not text:
        return [0.0] * 9
    spaced = _spaced(text)
    n_words = max(1, len(spaced.split()))
    bytes_ = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8), minlength=256)
    capitals, small = int(bytes_[65:91].sum()), int(bytes_[97:123].sum())
    punctuation = int(bytes_[33:48].sum() + bytes_[58:65].sum() + bytes_[91:97].sum() + bytes_[123:127].sum())
    starts = {end - size + 1 for end, size in insults.iter(spaced)}
    close = sum(bool(SECOND_PERSON.search(spaced, max(0, s - NEAR), s + NEAR)) for s in starts)
    lower = text.lower()
    disguised = _DISGUISED.findall(lower)
    unmasked = 0
    for word in disguised:
        plain = word.translate(_PLAIN)
        unmasked += any(True for _ in insults.iter(f" {plain} ")) or "*" in word and _masked(word)
    return [
        1000 * len(starts) / n_words,
        math.log1p(len(starts)),
        1000 * close / n_words,
        capitals / max(1, capitals + small),
        int(bytes_[33] + bytes_[63]) / n_words,
        punctuation / n_words,
        1000 * len(_STRETCHED.findall(lower)) / n_words,
        1000 * len(disguised) / n_words,
        1000 * unmasked / n_words,
    ]


def _masked(word: str) -> bool:
    """Whether stars in ``word`` can stand for letters of a listed insult."""
    pattern = re.compile(re.escape(word.translate(_PLAIN)).replace(r"\*", "[a-z]"))
    return any(pattern.fullmatch(w) for w in INSULTS)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count in how many toxic and clean texts of each half each term stands."""
    counts: Counter = Counter()

    def flush() -> pa.RecordBatch:
        keys = list(counts)
        out = pa.RecordBatch.from_arrays(
            [
                pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()),
                pa.array([k[2] for k in keys], pa.int32()), pa.array([counts[k] for k in keys], pa.int64()),
            ],
            names=["term", "half", "toxic", "n"],
        )
        counts.clear()
        return out

    for batch in slices(batches, "text"):
        for row in batch.select(["text", "half", "toxic"]).to_pylist():
            counts.update((term, row["half"], row["toxic"]) for term in _terms(row["text"] or ""))
            if len(counts) > 30_000:
                yield flush()
    yield flush()


def feature_batches(insults):
    """Replaces the text in rows of ``id, text, half, toxic`` by ``features``; each half has its own list of insults.

    Further columns follow, unchanged.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [insult_automaton(terms) for terms in insults.value]
        for batch in slices(batches, "text"):
            texts, halves = batch.column("text").to_pylist(), batch.column("half").to_pylist()
            rows = [text_features(text or "", automata[half]) for text, half in zip(texts, halves)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("half"), batch.column("toxic"), pa.array(rows, pa.list_(pa.float64())), *batch.columns[4:]],
                names=["id", "half", "toxic", "features", *batch.schema.names[4:]],
            )

    return run
