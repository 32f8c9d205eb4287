"""Repair the order of roles in conversations at the least cost, then render them.

A well-formed conversation may open with one system message; then user and
assistant take turns, and the assistant has the last word.  Each turn of a
conversation is placed as a message of some role.  It may need to be relabelled,
merged into the message before it, or preceded by empty messages; each of these
has a cost, and dynamic programming over the last message's role finds the
cheapest repair.

A conversation of any length is cut into chunks of ``CHUNK`` turns.  The cost of
going from one role to another across a chunk is a small matrix, and the
matrices of a conversation combine in order.  So each chunk can be decoded in a
task of its own once the roles at its ends are known, and the result has one row
for each turn: joined in order, the rows are the rendered conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.operators.ordering import ordinal
from talentlake.sources.tables import stored

CHUNK = 512
"""Turns of a conversation that one step decodes."""

ROLES = ("system", "user", "assistant")
ALIASES = {
    "human": "user", "prompter": "user", "customer": "user",
    "ai": "assistant", "bot": "assistant", "gpt": "assistant", "model": "assistant", "developer": "system",
}
"""Other names that datasets use for the three roles."""

NEXT = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
"""Roles that may follow each role; None stands for the start."""

STATES = (None, *ROLES)
MERGE, INSERT, RELABEL, RELABEL_SYSTEM, NAME_UNKNOWN = 1.0, 3.0, 4.0, 6.0, 0.5
NEVER = float("inf")


def known_role(role: str | None) -> str | None:
    """The standard name of a role, or None if it is missing or unknown."""
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    return name if name in ROLES else None


@lru_cache(maxsize=None)
def _fillers(state: str | None, role: str) -> tuple[str, ...] | None:
    """The fewest empty messages that must stand between two roles, or None if none will do."""
    paths: list[tuple[str | None, tuple[str, ...]]] = [(state, ())]
    for last, path in paths:
        if role in NEXT[last]:
            return path
        if len(path) < len(ROLES):
            paths += [(step, (*path, step)) for step in NEXT[last]]
    return None


@lru_cache(maxsize=None)
def placements(role: str | None) -> tuple[tuple[float, str | None, str, str, tuple[str, ...]], ...]:
    """All ways to place a turn: cost, role before, role given, action, empty messages before it."""
    ways = []
    for state in STATES:
        for given in ROLES:
            naming = 0.0 if given == role else NAME_UNKNOWN if role is None else RELABEL_SYSTEM if "system" in (given, role) else RELABEL
            action = "keep" if given == role else "relabel"
            if state == given:
                ways.append((naming + MERGE, state, given, "merge", ()))
            if (fill := _fillers(state, given)) is not None:
                ways.append((naming + INSERT * len(fill), state, given, action, fill))
    return tuple(ways)


def ending(state: str | None) -> tuple[str, ...]:
    """Empty messages that complete a conversation after its last message."""
    return () if state in (None, "assistant") else (*_fillers(state, "assistant"), "assistant")


def _reached(roles: list[str | None], first: str | None) -> tuple[dict, list[dict]]:
    """Least cost of each role that the turns can end with after a message of role ``first``, and the best way into it at every turn."""
    costs = {first: 0.0}
    steps: list[dict] = []
    for role in roles:
        best: dict = {}
        for way in placements(role):
            cost = costs.get(way[1], NEVER) + way[0]
            if cost < best.get(way[2], (NEVER,))[0]:
                best[way[2]] = (cost, way)
        steps.append(best)
        costs = {state: cost for state, (cost, _) in best.items()}
    return costs, steps


def repair(roles: list[str | None], first: str | None, last: str | None | type(...) = ...) -> tuple[float, list[tuple]]:
    """Cheapest placements of turns after a message of role ``first``.

    They end with role ``last`` or, if that is left out, so that completing the
    conversation is cheapest too.
    """
    costs, steps = _reached(roles, first)
    if last is ...:
        last = min(costs, key=lambda s: (costs[s] + INSERT * len(ending(s)), STATES.index(s)))
    total, path, state = costs.get(last, NEVER), [], last
    for best in reversed(steps if total < NEVER else []):
        path.append(best[state][1])
        state = path[-1][1]
    return total, path[::-1]


def _groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[list[dict]]:
    """Rows with equal keys, which follow one another."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda r: tuple(r[k] for k in keys)):
        yield list(group)


def _batched(run: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: pa.Schema):
    """Collect the rows that ``run`` yields into record batches."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in run(source):
            rows.append(row)
            if len(rows) == 2_000:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return batches


def _chunk_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for rows in _groups(batches, "conv", "chunk"):
        roles = [known_role(r["role"]) for r in rows]
        ends = [_reached(roles, first)[0] for first in STATES]
        yield {"conv": rows[0]["conv"], "chunk": rows[0]["chunk"], "costs": [costs.get(last, NEVER) for costs in ends for last in STATES]}


def _chunk_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The roles at the ends of every chunk on the cheapest way through its conversation."""
    for chunks in _groups(batches, "conv"):
        costs, back = [0.0, NEVER, NEVER, NEVER], []
        for row in chunks:
            ways = [min((costs[a] + row["costs"][4 * a + b], a) for a in range(4)) for b in range(4)]
            costs = [cost for cost, _ in ways]
            back.append([a for _, a in ways])
        state = min(range(4), key=lambda s: (costs[s] + INSERT * len(ending(STATES[s])), s))
        for k in range(len(chunks) - 1, -1, -1):
            before = back[k][state]
            yield {
                "conv": chunks[k]["conv"], "chunk": chunks[k]["chunk"], "first": STATES[before], "last": STATES[state],
                "final": k == len(chunks) - 1,
            }
            state = before


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for rows in _groups(batches, "conv", "chunk"):
        _, path = repair([known_role(r["role"]) for r in rows], rows[0]["first"], rows[0]["last"])
        for k, (row, (_, state, given, action, fill)) in enumerate(zip(rows, path)):
            # A marker inside a text must not open or close a message.
            text = (row["text"] or "").replace("<|im_", "<| im_")
            if action == "merge":
                piece = f"\n\n{text}"
            else:
                piece = "<|im_end|>\n" if state else ""
                piece += "".join(f"<|im_start|>{r}\n<|im_end|>\n" for r in fill) + f"<|im_start|>{given}\n{text}"
            if row["final"] and k == len(rows) - 1:
                piece += "<|im_end|>\n" + "".join(f"<|im_start|>{r}\n<|im_end|>\n" for r in ending(given))
                fill = (*fill, *ending(given))
            yield {
                "conv": row["conv"], "turn": row["turn"], "at": row["at"], "given": row["role"], "role": given,
                "action": action, "inserted": len(fill), "rendered": piece,
            }


def repaired_chats(
    turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """Repair and render every conversation, one row for each of its turns.

    Returns the conversation's id, ``turn``, ``place`` (order over the whole
    result), ``given_role``, ``role`` (repaired), ``action`` (``keep``,
    ``relabel`` or ``merge``), ``inserted`` (empty messages added around the
    turn) and ``rendered``.  The ``rendered`` pieces of a conversation, joined by
    ``place``, are its text between message markers.

    Turns are ordered by number, then role and text; a null number comes first.
    Repeated turns are turns like others.  A missing or unknown role is named as
    fits best; a null text is empty.  Turns with a null conversation id form one
    conversation.  Other columns are ignored, and an empty table stays empty.
    """
    rows = turns.select(
        F.col(conversation_column).cast("long").alias("conv"), F.col(turn_column).cast("long").alias("turn"),
        F.col(role_column).alias("role"), F.col(text_column).alias("text"),
    )
    rows = stored(ordinal(rows, ["conv", "turn", "role", "text"], "at").withColumn("chunk", F.floor(F.col("at") / CHUNK)), "turns")

    # The rows are small but costly, so Spark must not merge them into few tasks by size.
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    costs = rows.select("conv", "chunk", "at", "role").repartition(tasks, "conv", "chunk").sortWithinPartitions("conv", "chunk", "at").mapInArrow(
        _batched(_chunk_costs, pa.schema([("conv", pa.int64()), ("chunk", pa.int64()), ("costs", pa.list_(pa.float64()))])),
        "conv long, chunk long, costs array<double>",
    )
    ends = costs.repartition("conv").sortWithinPartitions("conv", "chunk").mapInArrow(
        _batched(
            _chunk_ends,
            pa.schema([("conv", pa.int64()), ("chunk", pa.int64()), ("first", pa.string()), ("last", pa.string()), ("final", pa.bool_())]),
        ),
        "conv long, chunk long, first string, last string, final boolean",
    )
    ends = stored(ends, "chunk-ends").select(F.col("conv").alias("_conv"), F.col("chunk").alias("_chunk"), "first", "last", "final")
    joined = rows.join(ends, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("chunk") == F.col("_chunk"))).drop("_conv", "_chunk")
    out = joined.repartition("conv", "chunk").sortWithinPartitions("conv", "chunk", "at").mapInArrow(
        _batched(
            _rendered,
            pa.schema(
                [("conv", pa.int64()), ("turn", pa.int64()), ("at", pa.int64()), ("given", pa.string()), ("role", pa.string()),
                 ("action", pa.string()), ("inserted", pa.int32()), ("rendered", pa.string())]
            ),
        ),
        "conv long, turn long, at long, given string, role string, action string, inserted int, rendered string",
    )
    return out.select(
        F.col("conv").alias(conversation_column), "turn", F.col("at").alias("place"), F.col("given").alias("given_role"),
        "role", "action", "inserted", "rendered",
    )
