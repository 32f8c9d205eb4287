"""Phrases compared with a count of every phrase in plain Python.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from talentlake.llm import collocations as module
from talentlake.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted_phrases(rows, least, most, covered=80):
    found, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            found.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in found.items() if len(key[1]) > 1 and a >= least}
    inside = {
        (lang, words[i : i + k])
        for (lang, words), a in frequent.items() for k in range(2, len(words)) for i in range(len(words) - k + 1)
        if 100 * a >= covered * frequent[lang, words[i : i + k]]
    }
    ranked = defaultdict(list)
    for (lang, words), a in frequent.items():
        if (lang, words) not in inside:
            parts = [(found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words))]
            score, _, (left, right) = min((2_000_000 * a // (x + y), k, (x, y)) for k, (x, y) in enumerate(parts))
            ranked[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, n, phrase.decode(), -a, left, right, sizes[lang], -score)
        for lang, rows in ranked.items() for n, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1)
    }


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("most", [5, 10_000])
def test_equals_a_plain_count(spark, monkeypatch, most):
    chance = random.Random(3)
    words = ["Zug", "zug", "a", "É", "é", "b-c", "\x01", "x" * 40, "ab", "cd"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "\v", "!?"]
    texts = ["".join(chance.choice(words) + chance.choice(ends) for _ in range(chance.randrange(60))) for _ in range(150)]
    rows = [(chance.choice(["de", "en", None]), text) for text in texts]
    rows += [("en", None), ("fr", ""), ("fr", " ., "), ("en", "ab cd ab cd " * 3000), *[("de", "ab cd ef")] * 40]
    docs = spark.createDataFrame([(n, *r, 1) for n, r in enumerate(rows)], "doc_id long, lang string, text string, n long")
    found = _rows(collocations(docs, least=3, most=most))
    assert len(found) == len(set(found)) and set(found) == counted_phrases(rows, 3, most)


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([("en", "one two"), (None, None)], "lang string, text string")
    assert _rows(collocations(docs)) == [] and _rows(collocations(docs.limit(0), least=1)) == []


def test_places_part_pieces_and_texts():
    import pyarrow as pa

    words, text, places = module.placed_words(pa.array(["A b.c", None, "", "d"]))
    assert words.to_pylist() == ["a", "b", "c", "d"] and text.tolist() == [0, 0, 0, 3]
    assert [b - a == 1 for a, b in zip(places, places[1:])] == [True, False, False]


def test_counts_summed_in_many_shares(spark, monkeypatch):
    monkeypatch.setattr(module, "KEYS_AT_ONCE", 40)
    chance = random.Random(5)
    rows = [(chance.choice(["de", "en"]), " ".join(f"w{int(chance.triangular(0, 60, 0))}" for _ in range(50))) for _ in range(80)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert set(_rows(collocations(docs, least=3))) == counted_phrases(rows, 3, 2000)


def test_phrases_are_shuffled_as_few_packed_tables():
    import numpy as np
    import pyarrow as pa

    words = np.arange(1, 5001)
    row = pa.record_batch({"gaps": [module._gaps(words)], "words": [module._bytes(words)]})
    dealt = pa.Table.from_batches(module._deal_phrases(4)(iter([row, row])))
    assert dealt["share"].to_pylist() == [0, 1, 2, 3]
    sums = module._unpacked(dealt["rows"])
    assert sorted(zip(sums["head"].to_pylist(), sums["a"].to_pylist())) == [(n << 32 | n + 1, 2) for n in range(1, 5000)]
