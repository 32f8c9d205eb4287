"""Toxicity and quality: accuracy on held-out rows of the generated tables, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentlake.llm import queries
from talentlake.llm.quality import Logistic, quality_scores, surest_rows
from talentlake.llm.toxic_features import insult_automaton, text_features
from talentlake.llm.toxicity import toxic_documents_removed, toxicity_scores


@pytest.mark.parametrize(("query", "label", "column", "least"), [("toxicity", "toxic", "predicted", 0.95), ("quality", "quality", "kept", 0.97)])
def test_held_out_accuracy(spark, data_dir, query, label, column, least):
    folder = f"{data_dir}/sf0.1"
    rows = getattr(queries, query)(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = rows.agg(F.avg((F.col(column).cast("int") == F.col(label)).cast("int"))).first()[0]
    assert right >= least


@pytest.mark.parametrize("scores", [toxicity_scores, quality_scores])
def test_odd_rows_and_missing_labels(spark, scores):
    schema = "doc_id long, text string, lang string, source string, score string"
    docs = spark.createDataFrame([(1, None, None, None, "x"), (1, None, None, None, "x"), (None, "", "en", "", "x"), (2, "word " * 90_000, "en", "s", None)], schema)
    labels = spark.createDataFrame([(1, None, None), (9, 1, 1)], "doc_id long, toxic int, quality int")
    rows = scores(docs, labels).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert scores(docs.limit(0), labels).count() == 0


def test_pseudo_labels_come_from_all_rows(spark):
    chance = np.random.default_rng(2)
    content, facts = chance.normal(size=(4000, 3)), chance.normal(size=(4000, 2))
    labels = (content[:, 0] > 0).astype(float)
    models = [Logistic(content[:200], labels[:200]), Logistic(facts[:200], (facts[:200, 1] > 0).astype(float))]
    rows = [(n, a.tolist(), b.tolist()) for n, (a, b) in enumerate(zip(content, facts))]
    views = spark.createDataFrame(rows, "id long, content array<double>, facts array<double>").repartition(7)
    taken, numbers = [{5, 6}, set(range(0, 4000, 2))], {1.0: 30, 0.0: 11}
    found = surest_rows(views, models, taken, numbers).collect()
    for view, rows in enumerate((content, facts)):
        for label, sign in ((1.0, 1), (0.0, -1)):
            sure = sign * models[view].margin(rows)
            best = sorted((n for n in range(4000) if n not in taken[view] and sure[n] > 2), key=lambda n: -sure[n])[: numbers[label]]
            assert sorted(r.id for r in found if (r.view, r.label) == (view, label)) == sorted(best)


def test_toxic_rows_with_null_and_shared_ids_go(spark):
    # Made-up texts: every second one insults the reader.
    texts = ["you are an idiot and a moron, number {}", "the garden is green and quiet, number {}"]
    learned = [(n, texts[n % 2].format(n), "s") for n in range(200)]
    odd = [(None, texts[0].format("x"), "s"), (None, texts[1].format("x"), None), (500, texts[0].format("y"), "s"), (500, texts[1].format("y"), "s")]
    docs = spark.createDataFrame(learned + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(200)], "doc_id long, toxic int")
    left = toxic_documents_removed(docs, labels)
    assert left.columns == docs.columns
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [r for r in learned + odd if "garden" in r[1]]))


def test_features_see_disguised_insults():
    insults = insult_automaton({" zorb"})
    plain, disguised, clean = (text_features(t, insults) for t in ("you idiot", "you id10t st*pid", "you are kind"))
    assert plain[0] > 0 and plain[2] > 0 and disguised[8] > 0 and not any(clean[k] for k in (0, 2, 8))
    assert text_features("zorbing", insults)[0] > 0
