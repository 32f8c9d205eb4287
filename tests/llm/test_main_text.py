"""Article texts: accuracy on pages the labeller has not seen, and broken pages."""

from __future__ import annotations

from itertools import product

import numpy as np

from talentlake.llm.html_blocks import Block, leaf_blocks
from talentlake.llm.main_text import BlockLabeller, block_features, default_labeller, labelled, main_texts, sample_pages


def test_unseen_pages():
    wrong = total = 0
    for blocks, labels in labelled(sample_pages(200, seed=77)):
        wrong += sum(a != b for a, b in zip(default_labeller().labels(blocks), labels))
        total += len(labels)
    assert wrong <= 0.01 * total


def test_labelling_is_the_most_likely_of_all():
    rng = np.random.default_rng(9)
    pages = [blocks for blocks, _ in labelled(sample_pages(30, seed=78))]
    width = block_features(pages[0]).shape[1]
    for blocks in pages:
        blocks = blocks[: rng.integers(1, 10)]
        labeller = BlockLabeller(rng.normal(size=(width, 2)), rng.normal(scale=3, size=(2, 2)))
        scores = block_features(blocks) @ labeller.weights

        def score(labels):
            return sum(scores[k, x] for k, x in enumerate(labels)) + sum(labeller.steps[a, b] for a, b in zip(labels, labels[1:]))

        best = max(product((0, 1), repeat=len(blocks)), key=score)
        assert abs(score(labeller.labels(blocks)) - score(best)) < 1e-9


def test_blocks_of_broken_pages():
    def texts(html):
        return [b.text for b in leaf_blocks(html)]

    assert texts("<p>a &lt;b&gt; &amp;&nbsp; c<br>d<p>e <b>f") == ["a <b> & c d", "e f"]
    assert texts('<script>var t="</p>";<p>no</p></script><div title="a>b">x < y</div>') == ["x < y"]
    assert texts("<!-- <p>no</p> --><style>p{}</style><textarea>no</textarea>yes</section>") == ["yes"]
    assert texts("<p class='open>cut") == ["cut"] and texts(None) == [] and texts("<") == ["<"]
    assert len(texts("<div>a" * 5000)) == 5000
    # The dotted capital I is two characters long in lower case.
    assert texts("<script>a</SCRIPT><p>İzmir</p><STYLE>b</Style><p>more</p>") == ["İzmir", "more"]


def test_legal_phrases_count_wherever_they_stand():
    def features(text):
        return block_features([Block(text, frozenset({"p"}), "p", 0)])[0]

    long = "word " * 100
    assert (features(long + "our cookies.") != features(long + "our biscuit.")).any()
    # One mention weighs less in a long article than in a short notice.
    short, article = (features(start + "our cookies.") - features(start + "our biscuit.") for start in ("word " * 50, "word " * 2000))
    assert short.max() == 1 and 0 < article.max() < 0.1


def test_pages_in_order_with_nulls(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav>"
        "<article><h1>The title.</h1><p>First  paragraph, with\nwords &amp; more of them.</p><p>Second paragraph, which is long enough.</p></article>"
        "<footer>© somebody</footer></body></html>"
    )
    rows = [(1, "u", page), (1, "u", page), (2, None, None), (None, "v", "")]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"), carry=["url"]).collect()
    assert sorted((r.page_id or 0, r.url or "", r.text) for r in got) == [
        (0, "v", ""), *[(1, "u", "The title.\n\nFirst paragraph, with words & more of them.\n\nSecond paragraph, which is long enough.")] * 2, (2, "", ""),
    ]


def test_fallback_text_is_not_read():
    page = "<p>One <video controls>Your browser does not support video.</video>two</p><OBJECT><p>No viewer</p></OBJECT><p>three <video>four</p>"
    assert [b.text for b in leaf_blocks(page)] == ["One two", "three four"]
