"""Personal data against plain patterns; words that give an address away."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from talentlake.llm.private_data import passes_luhn, pattern_spans, sanitised_texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                or kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits)
                or kind == "phone" and 8 <= len(digits) <= 15
            ):
                spans.append((kind, *m.span()))
    return spans


def test_spans_equal_plain_patterns():
    # Addresses and numbers are made up for the test.
    rng = random.Random(1)
    pieces = ["a.b", "@", "@x.org", "1.2.3.4", ".5", "999", "4111 1111 1111 1111", "-", "+49 (30) 123-45", " ", "é", "+", "..", "x-y", "0"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert pattern_spans(text) == _plain(text), text
    zeros = "0" * 5000
    assert pattern_spans(f"{zeros}1.{zeros}.2.3") == [("ip", 0, 10006)]
    assert pattern_spans(f"{'9' * 5000}.1.2.3") == []


def test_disclosing_words_are_generalised(spark):
    # People and addresses are made up for the test.
    rng = random.Random(2)
    common = [f"word{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(300)]

    def prose(n):
        return " ".join(rng.choices(common, k=n))

    rows = [(n, f"{prose(60)} Zorbat writes from zb@mail.example {prose(60)}") for n in range(6)]
    rows += [(n, prose(120)) for n in range(10, 200)] + [(300, f"{prose(30)} Zorbat {prose(5)}"), (301, None), (301, None), (None, "a@b.cd"), (302, "")]
    got = {}
    for r in sanitised_texts(spark.createDataFrame(rows, "doc_id long, text string"), threshold=0.8).collect():
        got[r.doc_id] = r
    assert len(got) == len({i for i, _ in rows})
    assert "[NAME]" in got[0].sanitised and "[EMAIL]" in got[0].sanitised and "Zorbat" not in got[300].sanitised
    assert got[15].sanitised == dict(rows)[15] and got[301].sanitised == "" and got[None].sanitised == "[EMAIL]"


def _plain_terms(texts, threshold):
    """Disclosing words by counting everything in memory; the only protected values are mail addresses."""
    n, seen, places, surroundings = Counter(), Counter(), {}, {}
    for text in texts:
        tokens = re.findall(r"\S+@\S+|[^\W_]+", text.lower())
        n.update(w for t in tokens for w in re.findall(r"[^\W_]+", t))
        for at, value in enumerate(tokens):
            if "@" in value:
                before = [w for w in tokens[:at] if "@" not in w][-8:]
                near = frozenset(before + [w for w in tokens[at + 1 :] if "@" not in w][:8])
                places[value] = places.get(value, 0) + 1
                for word in near:
                    seen[value, word] += 1
                    surroundings.setdefault((value, word), set()).add(near)
    found = set()
    for (value, word), count in seen.items():
        p, z = min(1, count / n[word]), 1.28
        m = len(surroundings[value, word]) / p
        low = (p + z * z / (2 * m) - z * math.sqrt(p * (1 - p) / m + z * z / (4 * m * m))) / (1 + z * z / m)
        whole = -math.log(min(1, places[value] * 16 / sum(n.values())))
        if whole > 0 and whole + math.log(low) >= threshold * whole:
            found.add(word)
    return found


def test_terms_equal_a_plain_count(spark):
    # Names and addresses are made up for the test.
    rng = random.Random(4)
    words = [f"w{n}" for n in range(60)]
    texts = []
    for person in range(40):
        for _ in range(rng.randint(1, 4)):
            parts = rng.choices(words, k=40)
            parts.insert(rng.randint(0, 40), f"name{person} p{person % 25}@mail.example")
            texts.append(" ".join(parts))
    texts += texts[:30] + [" ".join(["name3", *rng.choices(words, k=50)]) for _ in range(9)] + ["z" * 900 + " a1@b.example " + "y" * 900]
    expected = _plain_terms(texts, 0.75)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("terms", F.lit(1)).withColumn("key", F.lit("k"))
    got = {
        texts[r.doc_id][s.start : s.end].lower() for r in sanitised_texts(frame, threshold=0.75).collect() for s in r.spans if s.kind == "term"
    }
    assert got == expected and "name3" not in got and {"name7", "z" * 900} <= got


def test_empty_table(spark):
    assert sanitised_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
