"""Source targets against a plain redistribution, and token matrices read back."""

from __future__ import annotations

import base64
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from talentlake.llm.mixing import mix_sources, mixed_copies
from talentlake.llm.packing import SPLIT_PATTERN, best_fit_rows, packed_tokens, text_parts
from talentlake.llm.queries import vocabulary_file


def _targets(sizes, weights, most):
    """Share the total by weight; what a full source cannot take goes to the others."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        level = (total - sum(most * sizes[s] for s in full)) / (sum(w for s, w in weight.items() if s not in full) or 1)
        more = {s for s in names if s not in full and weight[s] * level > most * sizes[s]}
        if not more:
            return {s: most * sizes[s] if s in full else weight[s] * level for s in names}
        full |= more


def _docs(spark):
    sources = {"a": 4, "B": 60, "é": 900, "z": 1, None: 30, "empty": 0}
    rows = [(n * 10 + k, " w" * size, source, "clash") for k, (source, size) in enumerate(sources.items()) for n in range(40)]
    return spark.createDataFrame([*rows, (9999, None, "a", "clash")], "doc_id long, text string, source string, target string"), {
        s: 40 * n for s, n in sources.items()
    }


def test_few_long_documents_still_meet_the_target(spark):
    sizes = {"few": [3000, 2000, 2500, 1000, 10, 700, 1500], "many": [n % 50 for n in range(4000)]}
    rows = [(k, "w " * n, source) for source, ns in sizes.items() for k, n in enumerate(ns, len(source) * 10_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in (1, 2, 3):
        taken = {}
        for row in mixed_copies(docs, seed=seed).collect():
            total, _ = taken.get(row.source, (0, 0))
            taken[row.source] = total + row.taken, row.target
        # One document is the least by which a source can miss its target.
        for source, (total, target) in taken.items():
            assert abs(total - target) <= max(sizes[source]) + 200, source


def test_targets_and_copies(spark):
    docs, sizes = _docs(spark)
    rows = mixed_copies(docs).collect()
    want = _targets(sizes, (5, 2, 1), 3)
    assert sum(want.values()) == pytest.approx(sum(sizes.values()))
    assert len(rows) == docs.count()
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(want[row.source])
        rate = want[row.source] / sizes[row.source] if sizes[row.source] else 0
        assert row.copies in (int(rate + 1e-9), int(rate + 1e-9) + (rate % 1 > 1e-9)) and row.taken == row.size * row.copies
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixed_copies(docs).collect()))


def test_mix_repeats_whole_rows(spark):
    docs, _ = _docs(spark)
    mix, copies = mix_sources(docs), {r.doc_id: r.copies for r in mixed_copies(docs).collect()}
    assert mix.columns == docs.columns
    assert {r["doc_id"]: r["count"] for r in mix.groupBy("doc_id").count().collect()} == {i: n for i, n in copies.items() if n}
    assert mix_sources(docs.limit(0)).count() == 0


def test_columns_with_names_used_inside_stay(spark):
    docs, _ = _docs(spark)
    names = ["size", "doc", "draw", "of", "copies", "_mix", "_size"]
    mix = mix_sources(docs.select("*", *(F.lit(name).alias(name) for name in names)))
    assert mix.columns == [*docs.columns, *names] and mix.count() == mix_sources(docs).count()
    assert mix.select(*names).distinct().collect() == [tuple(names)]


def _plain_best_fit(lengths, width):
    """How full each row gets when every piece looks at all rows, the longest piece first."""
    rows = []
    for length in sorted(lengths, reverse=True):
        fitting = [k for k, full in enumerate(rows) if full + length <= width]
        if fitting:
            rows[max(fitting, key=lambda k: rows[k])] += length
        else:
            rows.append(length)
    return sorted(rows)


def test_packing_equals_plain_best_fit():
    rng = random.Random(8)
    for _ in range(300):
        width = rng.randint(1, 60)
        lengths = [rng.randint(1, width) for _ in range(rng.randint(0, 80))]
        rows = best_fit_rows(lengths, width)
        assert sorted(k for row in rows for k in row) == list(range(len(lengths)))
        assert sorted(sum(lengths[k] for k in row) for row in rows) == _plain_best_fit(lengths, width)


def test_rows_are_filled_tightly():
    assert sorted(map(sorted, best_fit_rows([6, 5, 4, 3, 2], 10))) == [[0, 2], [1, 3, 4]]
    assert best_fit_rows([], 10) == []


def test_documents_can_be_read_back(spark):
    texts = {1: "Hello <|endoftext|> world", 2: None, 3: "", 4: "long text, über 9 " * 400, 5: "x", 6: "日本語 🙂"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    parts = {}
    for row in packed_tokens(docs, vocabulary_file(), width=64, height=3, block_tokens=500).collect():
        ids, places = (np.frombuffer(data, "<u4") for data in (row.input_ids, row.position_ids))
        assert len(ids) == row.n_rows * row.width == row.cu_seqlens[-1]
        assert np.flatnonzero(places == 0).tolist() == row.cu_seqlens[:-1]
        for s in row.segments:
            assert s.start // 64 == (s.start + s.length - 1) // 64
            parts[s.doc_id, s.part] = ids[s.start : s.start + s.length].tolist()


    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(vocabulary_file(), "rb"))}
    encoding = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for doc, text in texts.items():
        ids = [i for (d, _), part in sorted(parts.items()) if d == doc for i in part]
        assert ids[-1] == 50256 and encoding.decode(ids[:-1]) == (text or "")
    assert packed_tokens(docs.limit(0), vocabulary_file()).count() == 0


def test_very_long_white_space_survives():
    with open(vocabulary_file(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 1_000_001, "a b", ""):
        parts = text_parts(text)
        assert "".join(parts) == text
        assert encoding.decode([t for part in parts for t in encoding.encode_ordinary(part)]) == text
    assert len(text_parts(" " * 400_000 + "a" * 2_000_000)) == 1
