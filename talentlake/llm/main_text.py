"""The main text of web pages, by a conditional random field over their blocks.

A page is a sequence of leaf blocks, and each is either part of the article or
not.  A linear-chain conditional random field scores a whole labelling: features
of each block (its ancestors' tags and names, its length, links and punctuation)
and of each pair of neighbours, because articles are runs of blocks.  Its weights
are fitted on labelled pages, and the Viterbi algorithm finds the best labelling.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from talentlake.llm.html_blocks import HINTS, Block, leaf_blocks
from talentlake.llm.text_words import slices

TAGS = (
    "article", "main", "section", "nav", "header", "footer", "aside", "form", "ul", "ol", "table", "blockquote", "figure", "dialog",
    *(f".{hint}" for hint in HINTS),
)
"""Ancestor marks that are features."""

OWN_TAGS = ("p", "h1", "h2", "h3", "li", "div", "td", "pre", "blockquote", "figcaption")
"""Tags of the block itself that are features."""

LEGAL = ("©", "copyright", "all rights reserved", "cookies", "privacy policy", "terms of")
"""Phrases of page furniture.  One in 400 characters is the full sign; a long article may well name one."""


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    """One row for each block."""
    rows = []
    for place, block in enumerate(blocks):
        text, size = block.text, len(block.text)
        words = text.count(" ") + 1
        low = text.lower()
        rows.append(
            [
                1.0,
                *(tag in block.marks for tag in TAGS),
                *(tag == block.tag for tag in OWN_TAGS),
                block.linked / size,
                block.linked == size,
                words < 4, 4 <= words < 12, 12 <= words < 40, words >= 40,
                text[-1] in ".!?…:\"”»",
                min(text.count(",") + text.count("."), 10) / 10,
                min(1.0, 400 * sum(low.count(phrase) for phrase in LEGAL) / size),
                place == 0, place == len(blocks) - 1,
            ]
        )
    return np.array(rows, dtype=float)


class BlockLabeller:
    """Linear-chain conditional random field with labels 0 (furniture) and 1 (article)."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray) -> None:
        self.weights, self.steps = weights, steps

    @classmethod
    def fit(cls, pages: Sequence[tuple[Sequence[Block], Sequence[int]]], passes: int = 400, penalty: float = 0.02) -> "BlockLabeller":
        """Maximise the likelihood of the labels by gradient steps over all pages at once."""
        pages = [(block_features(blocks), np.array(labels)) for blocks, labels in pages if len(blocks)]
        longest, width = max(len(y) for _, y in pages), pages[0][0].shape[1]
        x, y, there = np.zeros((len(pages), longest, width)), np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
        for k, (rows, labels) in enumerate(pages):
            x[k, : len(labels)], y[k, : len(labels)], there[k, : len(labels)] = rows, labels, True
        both = there[:, 1:]
        seen_steps = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)], float)
        weights, steps = np.zeros((width, 2)), np.zeros((2, 2))
        moments = [np.zeros((width + 2, 2)) for _ in range(2)]
        for turn in range(1, passes + 1):
            scores = x @ weights
            before, after = scores.copy(), np.zeros_like(scores)
            for t in range(1, longest):
                reach = np.logaddexp.reduce(before[:, t - 1, :, None] + steps, axis=1) + scores[:, t]
                before[:, t] = np.where(there[:, t, None], reach, before[:, t - 1])
            for t in range(longest - 2, -1, -1):
                reach = np.logaddexp.reduce(steps + (scores[:, t + 1] + after[:, t + 1])[:, None, :], axis=2)
                after[:, t] = np.where(there[:, t + 1, None], reach, 0.0)
            total = np.logaddexp.reduce(before[:, -1], axis=1)
            chance = np.exp(np.minimum(before + after - total[:, None, None], 0)) * there[:, :, None]
            pair = before[:, :-1, :, None] + steps + (scores + after)[:, 1:, None, :] - total[:, None, None, None]
            pair = np.exp(np.minimum(pair, 0)) * both[:, :, None, None]
            truth = np.stack([(y == 0) & there, (y == 1) & there], axis=2)
            slope = np.vstack([np.einsum("ptf,ptl->fl", x, truth - chance), seen_steps - pair.sum(axis=(0, 1))]) / len(pages)
            slope -= penalty * np.vstack([weights, steps])
            moments = [0.9 * moments[0] + 0.1 * slope, 0.999 * moments[1] + 0.001 * slope**2]
            move = 0.05 * (moments[0] / (1 - 0.9**turn)) / (np.sqrt(moments[1] / (1 - 0.999**turn)) + 1e-8)
            weights, steps = weights + move[:-2], steps + move[-2:]
        return cls(weights, steps)

    def labels(self, blocks: Sequence[Block]) -> list[int]:
        """The most likely labelling, by the Viterbi algorithm."""
        if not blocks:
            return []
        scores = (block_features(blocks) @ self.weights).tolist()
        (s00, s01), (s10, s11) = self.steps.tolist()
        no, yes = scores[0]
        back = []
        for at_no, at_yes in scores[1:]:
            back.append((yes + s10 > no + s00, yes + s11 > no + s01))
            no, yes = max(no + s00, yes + s10) + at_no, max(no + s01, yes + s11) + at_yes
        path = [int(yes > no)]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def sample_pages(count: int = 400, seed: int = 5) -> list[tuple[str, list[str]]]:
    """Made-up web pages, each with the texts of its article's blocks.

    They follow the usual layouts: with semantic tags, with named ``div``
    elements, and with neither; with menus, notices, adverts, forms, sidebars and
    reader comments around and inside the article.
    """
    rng = random.Random(seed)
    letters = ["an", "be", "cor", "di", "el", "fo", "gar", "in", "lo", "mi", "no", "per", "qua", "ri", "sta", "tu", "ver"]

    def words(low: int, high: int, end: str = "") -> str:
        text = " ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high)))
        return text.capitalize() + end

    def prose() -> str:
        return " ".join(words(1, 22, rng.choice([".", ".", ".", "?", ","])) for _ in range(rng.choice([1, 1, 2, 3, 5, 8])))

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{words(1, 3)}</a></li>' for _ in range(n)) + "</ul>"

    def named(tag: str, *names: str) -> tuple[str, str]:
        plain = rng.random() < 0.5
        return (f"<{tag}>", f"</{tag}>") if plain and tag != "div" else (f'<div class="{rng.choice(names)}">', "</div>")

    def around(pair: tuple[str, str], inner: str) -> str:
        return pair[0] + inner + pair[1]

    pages = []
    for _ in range(count):
        title = words(1, 9, rng.choice(["", "."]))
        article, texts = f"<h1>{title}</h1>", [title]
        for _ in range(rng.choice([0, 1, 2, 4, 7, 12])):
            kind = rng.random()
            text = prose() if kind < 0.8 else words(1, 8)
            tag = "p" if kind < 0.85 else rng.choice(["h2", "h3", "blockquote", "li", "pre"])
            article += f"<ul><li>{text}</li></ul>" if tag == "li" else f"<{tag}>{text}</{tag}>"
            texts.append(text)
            if rng.random() < 0.06:
                article += f'<div class="{rng.choice(["ad", "share", "related", "newsletter"])}">{words(2, 12, ".")}</div>'
        comments = around(("<div class=\"comments\">", "</div>") if rng.random() < 0.7 else ('<section id="comments">', "</section>"),
                          "<h3>Comments</h3>" + "".join(f"<p>{prose()}</p>" for _ in range(rng.randint(1, 4))))
        inside = rng.random() < 0.3
        if inside:
            article += comments
        body = around(rng.choice([("<article>", "</article>")] * 3 + [("<main>", "</main>"), ('<div class="content">', "</div>"),
                                                                   ('<div id="post">', "</div>"), ("<div>", "</div>")]), article)
        before = [around(named("nav", "menu", "navbar nav"), links(rng.randint(2, 8)))]
        if rng.random() < 0.5:
            before.insert(0, around(named("header", "header", "masthead"), f"<p>{words(1, 8)}</p>"))
        if rng.random() < 0.6:
            before.append(around(("<div class=\"ad\">", "</div>"), words(2, 25, ".")))
        if rng.random() < 0.3:
            before.append(around(("<div class=\"cookie notice\">", "</div>"), f"<p>{prose()}</p>"))
        after = [around(named("footer", "footer", "legal"), rng.choice(["© 2020 ", "", "Copyright "]) + words(1, 14, rng.choice(["", "."])))]
        if rng.random() < 0.4:
            after.insert(0, around(named("aside", "sidebar", "related"), f"<h3>{words(1, 3)}</h3>{links(3)}<p>{prose()}</p>"))
        if rng.random() < 0.3:
            after.insert(0, f"<form><p>{words(2, 10)}</p></form>")
        if rng.random() < 0.3 and not inside:
            after.insert(0, comments)
        pages.append((f"<html><body>{''.join(before)}{body}{''.join(after)}</body></html>", texts))
    return pages


def labelled(pages: Sequence[tuple[str, Sequence[str]]]) -> list[tuple[list[Block], list[int]]]:
    """Blocks of pages with label 1 where the page's article texts hold them, in order."""
    out = []
    for html, texts in pages:
        blocks, left = leaf_blocks(html), [" ".join(t.split()) for t in texts]
        labels = []
        for block in blocks:
            labels.append(int(bool(left) and block.text == left[0]))
            if labels[-1]:
                left.pop(0)
        out.append((blocks, labels))
    return out


@lru_cache(maxsize=1)
def default_labeller() -> BlockLabeller:
    """A labeller fitted on ``sample_pages``."""
    return BlockLabeller.fit(labelled(sample_pages()))


def main_texts(
    pages: DataFrame,
    labeller: BlockLabeller | None = None,
    id_column: str = "page_id",
    html_column: str = "html",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Extract every page's article: ``id_column``, ``text`` and ``n_blocks``, the number of its blocks.

    Columns of ``pages`` named in ``carry`` follow, unchanged.

    White space inside a block becomes one space, blocks are joined by an empty
    line, and nothing else is changed.  Without a ``labeller`` of your own, one
    fitted on made-up pages is used.

    A null or empty page, or one without an article, has an empty text.  Repeated
    rows and rows with null ids are treated like others; other columns are
    ignored, and an empty table gives an empty result.
    """
    labeller = labeller or default_labeller()
    weights, steps = labeller.weights, labeller.steps

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = BlockLabeller(weights, steps)
        for batch in slices(batches, "text"):
            texts, counts = [], []
            for html in batch.column("text").to_pylist():
                blocks = leaf_blocks(html)
                kept = [block.text for block, label in zip(blocks, chosen.labels(blocks)) if label]
                texts.append("\n\n".join(kept))
                counts.append(len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(texts, pa.string()), pa.array(counts, pa.int32()), *batch.columns[2:]],
                names=["id", "text", "n_blocks", *batch.schema.names[2:]],
            )

    carried = [F.col(c).alias(f"carried_{k}") for k, c in enumerate(carry)]
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(html_column).alias("text"), *carried)
    schema = StructType(
        [StructField("id", LongType()), StructField("text", StringType()), StructField("n_blocks", IntegerType()), *rows.schema.fields[2:]]
    )
    return rows.mapInArrow(extract, schema).toDF(id_column, "text", "n_blocks", *carry)
