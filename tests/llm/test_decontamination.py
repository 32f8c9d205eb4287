"""Benchmark passages against a plain search for windows of words."""

from __future__ import annotations

import random
import re

import pytest

from talentlake.llm.decontamination import benchmark_hits, contaminated_removed

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text, items, window):
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        own = _words(item_text)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own and item is not None else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("automaton_chars", [20_000_000, 400])
def test_hits_equal_plain_search(spark, automaton_chars):
    rng = random.Random(8)
    items = [(n, " ".join(rng.choices("abcdef", k=rng.randint(1, 9)))) for n in range(12)]
    items += [(3, items[3][1]), (50, items[0][1].upper()), (None, "a b c"), (60, None), (61, "?!"), (62, "Über-Größe, 7")]
    docs = [(n, rng.choice([" ", ", ", "\n"]).join(rng.choices("abcdefgh", k=rng.randint(1, 60)))) for n in range(60)]
    docs += [(100, None), (101, ""), (102, "so Über--größe 7!"), (102, "so Über--Größe 7!"), (103, "ab cd " * 9000 + items[0][1])]
    got = benchmark_hits(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"),
        window=4, automaton_chars=automaton_chars,
    ).collect()
    rows = sorted((r.doc_id, r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in got)
    assert rows == sorted((i, *_plain(text, items, 4)) for i, text in docs)


def test_spans_are_places_in_the_original(spark):
    docs = spark.createDataFrame([(1, "Well: ÄH, One-two  THREE! four")], "doc_id long, text string")
    row = benchmark_hits(docs, spark.createDataFrame([(9, "one two three")], "item_id long, text string")).first()
    assert [docs.first().text[s.start : s.end] for s in row.spans] == ["One-two  THREE"]


@pytest.mark.parametrize("automaton_chars", [20_000_000, 10])
def test_null_and_shared_ids_lose_only_contaminated_rows(spark, automaton_chars):
    rows = [(None, "One two three", "x"), (None, "clean", "y"), (7, "one two three", None), (7, "clean too", "z"), (8, None, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    items = spark.createDataFrame([(9, "one two three"), (10, "four five")], "item_id long, text string")
    left = contaminated_removed(docs, items, automaton_chars=automaton_chars)
    assert left.columns == docs.columns
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, (rows[1], rows[3], rows[4])))


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    assert benchmark_hits(spark.createDataFrame([], docs), spark.createDataFrame([], items)).count() == 0
    row = benchmark_hits(spark.createDataFrame([(1, "a b")], docs), spark.createDataFrame([], items)).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)
