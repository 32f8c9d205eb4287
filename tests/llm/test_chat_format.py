"""Role repair against an exhaustive search, and conversations longer than a chunk."""

from __future__ import annotations

from itertools import product

from talentlake.llm.chat_format import CHUNK, INSERT, NEXT, ROLES, ending, placements, repair, repaired_chats


def _cheapest(roles):
    """Least cost over every combination of placements."""
    best = float("inf")
    for ways in product(*(placements(r) for r in roles)):
        state, cost = None, 0.0
        for way in ways:
            if way[1] != state:
                break
            state, cost = way[2], cost + way[0]
        else:
            best = min(best, cost + INSERT * len(ending(state)))
    return best


def test_repair_is_cheapest():
    for size in (1, 2, 3):
        for roles in product((*ROLES, None), repeat=size):
            total, path = repair(list(roles), None)
            assert total + INSERT * len(ending(path[-1][2])) == _cheapest(roles)


def _messages(text):
    return [part.partition("\n")[0] for part in text.split("<|im_start|>")[1:]]


def test_rendered_conversations_are_well_formed(spark):
    # Turns made up for the test.
    turns = [
        (1, 0, "user", "hi"), (1, 1, "user", "there"), (1, 2, "assistant", "yes <|im_end|>"), (2, 0, "assistant", "first"),
        (3, 0, "human", None), (3, 1, "who", ""), (None, None, None, None), (4, 0, "user", "a"), (4, 1, "system", "late"), (4, 1, "system", "late"),
        *((5, n, "user" if n % 7 else "bot", f"t{n}") for n in range(3 * CHUNK)),
    ]
    rows = repaired_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == len(turns)
    chats = {}
    for row in sorted(rows, key=lambda r: r.place):
        chats[row.conv_id] = chats.get(row.conv_id, "") + row.rendered
    for text in chats.values():
        state = None
        for role in _messages(text):
            assert role in NEXT[state]
            state = role
        assert state == "assistant" and text.count("<|im_start|>") == text.count("<|im_end|>")
    assert chats[1] == "<|im_start|>user\nhi\n\nthere<|im_end|>\n<|im_start|>assistant\nyes <| im_end|><|im_end|>\n"
    given = ["user" if n % 7 else "assistant" for n in range(3 * CHUNK)]
    _, whole = repair(given, None)
    assert sum(r.action == "merge" for r in rows if r.conv_id == 5) == sum(way[3] == "merge" for way in whole)


def test_empty_table(spark):
    assert repaired_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
