"""Near-copies against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from talentlake.llm.components import component_roots
from talentlake.llm.near_duplicates import near_duplicate_groups, near_duplicates_removed


def _set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _plain(docs, size, percent):
    """Smallest id of each document's group, by comparing all pairs."""
    group = {i: i for i, _ in docs}
    sets = [(i, _set(text, size)) for i, text in docs]

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            common = len(a & b)
            if common and 100 * common >= percent * (len(a) + len(b) - common):
                x, y = sorted((top(i), top(j)))
                group[y] = x
    return {i: (len(s), top(i)) for i, s in sets}


def _documents():
    """Made-up texts: one large family of copies with a few words changed each, smaller ones, and odd rows."""
    rng = random.Random(4)
    words = [f"w{n}" for n in range(400)]
    docs = []
    for copies, length, most in ((90, 120, 16), (12, 60, 6), (5, 30, 2), (1, 50, 0), (1, 8, 0)):
        base = rng.choices(words, k=length)
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randint(0, most)):
                text[rng.randrange(length)] = f"x{rng.randrange(10**6)}"
            docs.append(" ".join(text))
    docs += [None, "", " \t ", "one", "ONE", "one two", "One\ttwo ", "a b a b a b", "ärger Ärger", "x" * 50_000]
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_comparison_of_all_pairs(spark, size):
    docs = _documents()
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(frame, shingle=size).collect()}
    assert got == _plain(docs, size, 80)


def test_one_of_each_group_stays_with_its_columns(spark):
    rows = [(3, "a b c d e f g", "k"), (1, "a b c d e f g", "m"), (1, "a b c d e f g", "m"), (5, None, None), (None, "a b c d e f g", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    left = near_duplicates_removed(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.digest or "") for r in left.collect()) == [(1, "m"), (5, "")]


def test_null_and_shared_ids_are_told_apart_by_row(spark):
    copy, other, third = "a b c d e f g", "h i j k l m n", "o p q r s t u"
    rows = [(None, copy), (None, copy), (7, copy), (7, other), (7, other), (8, copy), (None, third), (None, third), (None, None), (None, None), (9, "")]
    left = near_duplicates_removed(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(7, copy), (7, other), (None, third), (None, None), (None, None), (9, "")]
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, expected))


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(200, 100 + i) for i in range(30)] + [(7, 7)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in (*range(101, 130), 200)}}


def test_columns_with_names_used_inside_stay(spark):
    names = ["_row", "_own", "row", "doc", "id", "own", "kept"]
    rows = [(1, "a b c d e f"), (1, "g h i j k l"), (2, "A b c d e f"), (None, "g h i j k l"), (None, "m n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", *(F.lit(name).alias(name) for name in names))
    for table, left in ((docs, {(1, rows[0][1]), (1, rows[1][1]), (None, "m n")}), (docs.where("doc_id = 2 OR text = 'm n'"), {(2, rows[2][1]), (None, "m n")})):
        got = near_duplicates_removed(table)
        assert got.columns == docs.columns
        assert {tuple(r) for r in got.collect()} == {(*row, *names) for row in left}
