"""Document quality from two classifiers that teach each other.

One classifier sees only the text's content, the other only facts about the
document: its length, layout, language and source.  Each is fitted on the
labelled rows.  Then, for some rounds, each labels the unlabelled rows that it
is surest of and hands them to the other.  At the end each view's scores are
calibrated on labelled rows kept aside, and the calibrated views are combined as
independent evidence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.llm.sampling import hashed_sample
from talentlake.llm.text_words import hashed_words, slices
from talentlake.sources.tables import stored

SOURCE_BINS = 32
"""Columns over which sources and languages are spread by hash."""

VIEWS = ("content", "facts")

GROUPS = 256
"""Groups of tasks whose surest rows are ranked apart first."""

_ARROW = pa.schema([("id", pa.int64()), ("content", pa.list_(pa.float64())), ("facts", pa.list_(pa.float64()))])


def content_features(data: np.ndarray, words: np.ndarray) -> list[float]:
    """Rates over one text's bytes and word hashes; an empty text has only zeros."""
    if not len(words):
        return [0.0] * 12
    counts = np.bincount(data, minlength=256)
    size, n = len(data), len(words)
    capitals, small = counts[65:91].sum(), counts[97:123].sum()
    distinct, times = np.unique(words, return_counts=True)
    return [
        len(distinct) / n,
        times.max() / n,
        float((words[1:] == words[:-1]).mean()) if n > 1 else 0.0,
        float(((times / n) ** 2).sum()),
        capitals / max(1, capitals + small),
        counts[48:58].sum() / size,
        (counts[35:39].sum() + counts[42] + counts[124]) / size * 10,
        counts[33] / n,
        (counts[44] + counts[46]) / n,
        size / n / 10,
        counts[128:].sum() / size,
        np.log1p(n) / 10,
    ]


def fact_features(size: int, lines: int, lang: str | None, source: str | None) -> list[float]:
    """Length, layout, language and source of a document, without its words."""
    bins = [0.0] * SOURCE_BINS
    for name in (f"lang {lang}", f"source {source}"):
        bins[crc32(name.encode()) % SOURCE_BINS] += 1.0
    return [np.log1p(size) / 10, np.log1p(lines) / 5, np.log1p(size / (lines + 1)) / 10, *bins]


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = hashed_words(batch.column("text"))
        rows = batch.to_pylist()
        content, facts = [], []
        for k, row in enumerate(rows):
            data = np.frombuffer((row["text"] or "").encode(), dtype=np.uint8)
            content.append(content_features(data, words.hashes[words.firsts[k] : words.firsts[k + 1]]))
            facts.append(fact_features(len(data), int((data == 10).sum()), row["lang"], row["source"]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(content, pa.list_(pa.float64())), pa.array(facts, pa.list_(pa.float64()))], schema=_ARROW
        )


class Logistic:
    """Logistic regression with ridge penalty, on standardised features and their squares."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> None:
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-9
        x = self._inputs(rows)
        self.weights = np.zeros(x.shape[1])
        ridge = np.full(x.shape[1], penalty)
        ridge[0] = 1e-6
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (labels - p) - ridge * self.weights
            curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge)
            step = np.linalg.solve(curve, slope)
            self.weights += step
            if np.abs(step).max() < 1e-6:
                break

    def _inputs(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self.mean) / self.scale, -6, 6)
        return np.column_stack([np.ones(len(z)), z, z**2])

    def margin(self, rows: np.ndarray) -> np.ndarray:
        return self._inputs(rows) @ self.weights


def _surest(models: Sequence[Logistic], taken: Sequence[set], numbers: dict[float, int]):
    """Of each task's rows, those that each view's model is surest of, ``numbers`` of each label.

    ``taken`` holds for each view the ids that its model has already handed on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, float], pa.Table] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            ids = batch.column("id").to_pylist()
            for view, (name, model) in enumerate(zip(VIEWS, models)):
                margins = model.margin(_matrix(batch.column(name)))
                free = np.array([i not in taken[view] for i in ids])
                for label, sign in ((1.0, 1), (0.0, -1)):
                    chosen = np.flatnonzero(free & (sign * margins > 2))
                    found = rows.take(pa.array(chosen)).append_column("sure", pa.array(sign * margins[chosen]))
                    found = pa.concat_tables([best[view, label], found]) if (view, label) in best else found
                    best[view, label] = found.sort_by([("sure", "descending"), ("id", "ascending")])[: numbers[label]]
        for (view, label), found in best.items():
            for batch in found.combine_chunks().to_batches():
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array([view] * n, pa.int32()), pa.array([label] * n), batch.column("sure"), *(batch.column(c) for c in ("id", *VIEWS))],
                    names=["view", "label", "sure", "id", *VIEWS],
                )

    return run


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def surest_rows(views: DataFrame, models: Sequence[Logistic], taken: Sequence[set], numbers: dict[float, int]) -> DataFrame:
    """The rows of all of ``views`` that each view's model is surest of: ``view, label, sure, id`` and both views.

    At most ``numbers[label]`` for each view and label; of equally sure rows
    those with the smallest ids.
    """
    found = views.mapInArrow(
        _surest(models, taken, numbers), "view int, label double, sure double, id long, content array<double>, facts array<double>"
    )
    most = F.when(F.col("label") == 1, numbers[1.0]).otherwise(numbers[0.0])
    # First among groups of tasks, then among all, so no task ranks the rows of every other.
    found = found.withColumn("_group", F.spark_partition_id() % GROUPS)
    for keys in (["view", "label", "_group"], ["view", "label"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("sure"), "id")
        found = found.withColumn("_rank", F.row_number().over(order)).where((F.col("_rank") <= max(numbers.values())) & (F.col("_rank") <= most)).drop("_rank")
    return found.drop("_group")


def co_train(
    labelled: Sequence[np.ndarray], labels: np.ndarray, others: DataFrame, rounds: int, each: int
) -> list[tuple[Logistic, Logistic]]:
    """For both views a classifier and the calibration of its margins.

    Of the labelled rows every fourth is kept for calibration alone.  In each
    round both models search all of ``others`` for the rows they are surest of
    and hand about ``each`` of them, in the labels' proportion, to each other.
    """
    aside = np.arange(len(labels)) % 4 == 3
    known = [[view[~aside]] for view in labelled]
    given = [[labels[~aside]] for _ in labelled]
    taken: list[set] = [set(), set()]
    good = max(1, round(each * float(labels.mean())))
    models = [Logistic(np.concatenate(k), np.concatenate(g)) for k, g in zip(known, given)]
    for _ in range(rounds):
        # At most ``each`` rows and one for each view come back.
        rows = surest_rows(others, models, taken, {1.0: good, 0.0: max(1, each - good)}).toPandas()
        if not len(rows):
            break
        for teacher, learner in ((0, 1), (1, 0)):
            own = rows[rows["view"] == teacher]
            if len(own):
                known[learner].append(np.stack(own[VIEWS[learner]].to_list()).astype(float))
                given[learner].append(own["label"].to_numpy(dtype=float))
                taken[teacher].update(None if i != i else int(i) for i in own["id"])
        models = [Logistic(np.concatenate(k), np.concatenate(g)) for k, g in zip(known, given)]
    return [(m, Logistic(m.margin(view[aside])[:, None], labels[aside])) for m, view in zip(models, labelled)]


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    training: Column | None = None,
    most_rows: int = 20_000,
    rounds: int = 5,
    each: int = 1_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
    label_column: str = "quality",
) -> DataFrame:
    """Score every document: ``id_column`` and ``score``, the chance that it is good.

    ``labels`` holds ids and labels 0 or 1; ``training`` is a condition on its
    rows that may be learned from.  At most ``most_rows`` labelled documents,
    chosen by a hash of the id, are used for fitting.  Pseudo-labels may go to any
    other document: in each of ``rounds`` all are searched for about ``each``
    that a view is surest of.

    A null text is an empty one; null languages and sources are values of their
    own.  Rows with null ids are scored too; repeated rows have equal scores.
    Null labels are ignored.  With fewer than eight rows of either label nothing
    can be learned and all scores are 1, so nothing is lost to an unfounded
    filter.  An empty table gives an empty result.
    """
    views = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
        F.col(lang_column).cast("string").alias("lang"), F.col(source_column).cast("string").alias("source"),
    ).mapInArrow(_views, "id long, content array<double>, facts array<double>")
    views = stored(views, "quality-views")
    allowed = labels.where(training) if training is not None else labels
    known = allowed.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("double").alias("label")).where(
        "id IS NOT NULL AND label IN (0, 1)"
    ).dropDuplicates(["id"])
    taught = hashed_sample(views.join(F.broadcast(hashed_sample(known, most_rows)), "id"), most_rows).toPandas()
    every_label = labels.select(F.col(id_column).cast("long").alias("id"))
    others = stored(views.join(every_label, "id", "left_anti"), "unlabelled")
    good = taught["label"].to_numpy(dtype=float)
    if min((good == 1).sum(), (good == 0).sum()) < 8:
        return views.select(F.col("id").alias(id_column), F.lit(1.0).alias("score"))

    models = co_train([np.stack(taught[v].to_list()).astype(float) for v in VIEWS], good, others, rounds, each)
    prior = float(np.log(good.mean() / (1 - good.mean())))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.full(batch.num_rows, -prior)
            for name, (model, curve) in zip(VIEWS, models) if batch.num_rows else ():
                total += curve.margin(model.margin(_matrix(batch.column(name)))[:, None])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], names=["id", "score"])

    return views.mapInArrow(score, "id long, score double").withColumnRenamed("id", id_column)
