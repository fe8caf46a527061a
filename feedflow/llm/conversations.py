"""Repair the turn structure of conversations at the least cost.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn. Each turn
is written as one symbol of its role and fault, so a conversation is a short string, and most of them are
made of few patterns. Those are found by Re-Pair: the commonest pairs of neighbours become symbols of
their own, round by round. For each rule one min-plus matrix holds the cheapest edits that lead from
one state of the conversation to another, with the letters of these edits as a rope that shares its parts
with other rules. Matrices are multiplied from the bottom up, once for all conversations; a conversation
then takes a product of a few of them.

Turns are sorted over the whole cluster and cut into segments of a bounded size, so a very long
conversation is spread out like many short ones.
"""

from __future__ import annotations

import functools
import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.session import ensure_checkpoint_dir, ship_package

#: Turns and characters of a segment.
SEGMENT_TURNS, SEGMENT_CHARS = 256, 1 << 20

#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for a truncated turn that stays.
TRUNCATED_COST = 5

#: States by the role of the last turn: none yet, system, user, assistant. A conversation may end in ENDS.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
#: The symbol of a turn that has to go. Others are the role's initial (o: any other), in capitals if truncated.
GONE = "x"

#: Rounds of Re-Pair, and most new rules in each.
ROUNDS, RULES_PER_ROUND = 5, 8
_FIRST_RULE = 0xE000

Rope = str | tuple
#: For each state before, the states after with the cheapest cost and its edits.
Matrix = list[dict[int, tuple[int, Rope]]]


def spell(rope: Rope) -> str:
    """The letters of a rope: a string, or two ropes in a row."""
    letters, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            letters.append(part)
        else:
            waiting += reversed(part)
    return "".join(letters)


def _offer(row: dict[int, tuple[int, Rope]], state: int, cost: int, rope: Rope) -> None:
    """Keep the cheaper way to a state; of equal ones, that with the lesser letters."""
    known = row.get(state)
    if known is None or cost < known[0] or (cost == known[0] and spell(rope) < spell(known[1])):
        row[state] = cost, rope


def times(a: Matrix, b: Matrix) -> Matrix:
    """Edits of ``a`` followed by those of ``b``.

    Equally cheap edits between the same two states are never the beginning of each other, so the
    least letters of the parts make the least letters of the whole.
    """
    product: Matrix = []
    for row in a:
        product.append({})
        for middle, (cost, rope) in row.items():
            for state, (more, rest) in b[middle].items():
                _offer(product[-1], state, cost + more, (rope, rest))
    return product


def _insertions() -> Matrix:
    """Turns put in between two others; no more than two are of use."""
    found: Matrix = [{i: (0, "")} for i in range(4)]
    for _ in range(2):
        for row in found:
            for state, (cost, rope) in list(row.items()):
                for role in "ua":
                    if (state, role) in NEXT:
                        _offer(row, NEXT[state, role], cost + COSTS[INSERT], (rope, INSERT))
    return found


INSERTIONS = _insertions()


def turn_matrix(symbol: str) -> Matrix:
    """What can happen to one turn, with insertions before it."""
    edits: Matrix = [{i: (COSTS[DELETE], DELETE)} for i in range(4)]
    extra = TRUNCATED_COST if symbol.isupper() else 0
    for (state, role), after in NEXT.items():
        if symbol != GONE and role == symbol.lower():
            _offer(edits[state], after, COSTS[KEEP] + extra, KEEP)
        if symbol != GONE and role in "ua":
            _offer(edits[state], after, COSTS[REROLE] + extra, REROLE)
    return times(INSERTIONS, edits)


@dataclass(frozen=True)
class Grammar:
    """Rules in order of creation; each stands for two neighbouring symbols."""

    rules: tuple[str, ...]

    @functools.cached_property
    def matrices(self) -> dict[str, Matrix]:
        found = {symbol: turn_matrix(symbol) for symbol in "suaoSUAO" + GONE}
        for number, (left, right) in enumerate(self.rules):
            found[chr(_FIRST_RULE + number)] = times(found[left], found[right])
        return found

    @functools.lru_cache(maxsize=1 << 16)
    def cheapest(self, symbols: str) -> tuple[int, str]:
        """Cost and letters of the cheapest edits of a conversation."""
        for number, pair in enumerate(self.rules):
            symbols = symbols.replace(pair, chr(_FIRST_RULE + number))
        left = [self.matrices[s] for s in symbols]
        while len(left) > 1:  # in pairs, so that ropes stay short
            left = [times(*left[i : i + 2]) if i + 1 < len(left) else left[i] for i in range(0, len(left), 2)]
        whole = times([left[0][0]], INSERTIONS) if left else [INSERTIONS[0]]
        return min((cost, spell(rope)) for state, (cost, rope) in whole[0].items() if state in ENDS)


def learn_grammar(sequences: DataFrame) -> Grammar:
    """Re-Pair over the ``symbols`` of many conversations. Equal ones are counted first.

    Each round takes the commonest pairs that share no symbol, so their order doesn't matter.
    """
    left = sequences.groupBy("symbols").agg(F.count("*").alias("n")).checkpoint()
    rules: list[str] = []
    for _ in range(ROUNDS):
        pairs = (
            left.where(F.length("symbols") > 1)
            .select("n", F.explode(F.transform(F.sequence(F.lit(1), F.length("symbols") - 1), lambda i: F.substring("symbols", i, 2))).alias("pair"))
            .groupBy("pair")
            .agg(F.sum("n").alias("uses"))
            .where("uses > 1")
            .orderBy(F.desc("uses"), "pair")
            .limit(8 * RULES_PER_ROUND)
        )
        taken: set[str] = set()
        chosen = []
        for row in pairs.collect():
            if len(chosen) < RULES_PER_ROUND and not taken & set(row.pair):
                taken |= set(row.pair)
                chosen.append(row.pair)
        if not chosen:
            break
        for pair in chosen:
            left = left.withColumn("symbols", F.replace("symbols", F.lit(pair), F.lit(chr(_FIRST_RULE + len(rules)))))
            rules.append(pair)
    return Grammar(tuple(rules))


def after(state: int, letter: str, symbol: str) -> int:
    """The state behind an edit; turns that are new or change their role take the one that is due."""
    if letter == DELETE:
        return state
    return NEXT[state, symbol.lower()] if letter == KEEP else NEXT[state, "a" if state == 2 else "u"]


def _in_segments(most_turns: int):
    """Pack sorted turns into segments of one conversation each, with what their ends show to their neighbours."""

    def run(batches):
        number, rows, chars, last = TaskContext.get().partitionId() << 32, [], 0, None

        def packed():
            roles = [r["role"] for r in rows]
            turns = [r["turn"] for r in rows if r["turn"] is not None]
            pairs = [a[:1] + b[:1] for a, b in zip(roles, roles[1:])]
            faults = [r["fault"] for r in rows]
            return {
                "conv": rows[0]["conv"],
                "segment": number,
                "symbols": "".join(r["symbol"] for r in rows),
                "roles": roles,
                "texts": [r["text"] for r in rows],
                "first_turn": min(turns, default=None),
                "last_turn": max(turns, default=None),
                "n_turns": len(set(turns)),
                **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
                "illegal": sum(p not in LEGAL for p in pairs),
            }

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if rows and (row["conv"] != rows[0]["conv"] or len(rows) >= most_turns or chars > SEGMENT_CHARS):
                    done.append(packed())
                    number, rows, chars = number + 1, [], 0
                same = (row["conv"], row["turn"], row["role"], row["text"])
                if row["fault"] != "blank" and (row["later"] or same == last):
                    row["fault"], row["symbol"] = "duplicate", GONE
                last = same
                rows.append(row)
                chars += len(row["text"])
            if done:
                yield pa.RecordBatch.from_pylist(done, _SEGMENT)
        if rows:
            yield pa.RecordBatch.from_pylist([packed()], _SEGMENT)

    return run


#: Initials of roles that may follow each other.
LEGAL = ("su", "ua", "au")
_COUNTS = ("blank", "duplicate", "truncated", "illegal")
_SEGMENT = pa.schema(
    [("conv", pa.int64()), ("segment", pa.int64()), ("symbols", pa.string()), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))]
    + [(name, pa.int64()) for name in ("first_turn", "last_turn", "n_turns", *_COUNTS)]
)


def _judged(grammar: Grammar):
    """Counts, cost and edits of each conversation, and the edits of each of its segments."""

    def judge(conv: int | None, segments: list[dict]) -> dict:
        segments.sort(key=lambda s: s["segment"])
        turns = [s for s in segments if s["n_turns"]]
        n_turns = sum(s["n_turns"] for s in turns) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(turns, turns[1:]))
        cost, audit = grammar.cheapest("".join(s["symbols"] for s in segments))
        state, at, parts = 0, 0, []
        for s in segments:
            first, begin = at, state
            for symbol in s["symbols"]:
                while audit[at] == INSERT:
                    state, at = after(state, INSERT, ""), at + 1
                state, at = after(state, audit[at], symbol), at + 1
            parts.append({"segment": s["segment"], "state": begin, "edits": audit[first:at]})
        parts[-1]["edits"] += audit[at:]
        counts = {name: sum(s[name] for s in segments) for name in _COUNTS}
        counts["illegal"] += sum(a["last_role"] + b["first_role"] not in LEGAL for a, b in zip(segments, segments[1:]))
        gaps = turns[-1]["last_turn"] - turns[0]["first_turn"] + 1 - n_turns if turns else 0
        return {"conv": conv, "gaps": gaps, **counts, "cost": cost, "audit": audit, "parts": parts}

    part = pa.struct([("segment", pa.int64()), ("state", pa.int32()), ("edits", pa.string())])
    schema = pa.schema([(name, pa.int64()) for name in ("conv", "gaps", *_COUNTS, "cost")] + [("audit", pa.string()), ("parts", pa.list_(part))])

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pylist([judge(r["conv"], r["segments"]) for r in batch.to_pylist()], schema)

    return run


def _edited(batches):
    """Carry out the edits of each segment."""
    schema = pa.schema([("conv", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    for batch in batches:
        for s in batch.to_pylist():
            rows, turns, state = [], zip(s["symbols"], s["roles"], s["texts"]), s["state"]
            for letter in s["edits"]:
                symbol, role, text = next(turns) if letter != INSERT else ("", "", "")
                state = after(state, letter, symbol)
                if letter != DELETE:
                    role = role if letter == KEEP else ("assistant" if state == 3 else "user")
                    rows.append({"conv": s["conv"], "position": (s["segment"] << 10) + len(rows), "role": role, "text": text})
            yield pa.RecordBatch.from_pylist(rows, schema)


def repair(turns: DataFrame, id_col: str = "conv_id", segment_turns: int = SEGMENT_TURNS) -> tuple[DataFrame, DataFrame]:
    """Judge every conversation and edit it at the least cost.

    ``turns`` has ``id_col``, ``turn``, ``role`` and ``text``. The first result has a row per conversation:
    ``gaps`` in its turn numbers; how many turns are ``blank``, ``duplicate`` or ``truncated`` (by the
    first that applies); ``illegal`` neighbours; ``cost`` and ``audit``, the initials of the edits (keep,
    rerole, delete, insert). The second has the repaired turns, in the order of ``position``.

    Turns are taken by number, those without one first, then by role and text. Null roles and texts are
    empty. Conversations without an id count as one. Other columns are ignored.
    """
    spark = turns.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    empty = F.lit("")
    rows = turns.select(F.col(id_col).cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")).withColumn("hash", F.md5("text"))
    last_sign = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    fault = F.when(last_sign == "", "blank").when(~last_sign.isin(".", "!", "?"), "truncated")
    # Turns without a number come first, so any of them makes all numbered ones later.
    numbered = F.struct(F.col("turn").isNotNull().alias("has"), "turn")
    first = rows.groupBy(F.col("conv").alias("_conv"), F.col("role").alias("_role"), F.col("hash").alias("_hash")).agg(F.min(numbered).alias("first"))
    flagged = rows.join(first, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("hash") == F.col("_hash"))).select(
        "conv", "turn", "role", "text", (numbered > F.col("first")).alias("later"), fault.alias("fault"),
        F.when(fault == "blank", GONE).when(fault == "truncated", F.upper(known)).otherwise(known).alias("symbol"),
    )
    segments = (
        flagged.repartitionByRange("conv", "turn", "role", F.left("text", F.lit(100)))
        .sortWithinPartitions("conv", "turn", "role", "text")
        .mapInArrow(_in_segments(segment_turns), "conv long, segment long, symbols string, roles array<string>, texts array<string>, first_turn long, last_turn long, n_turns long, blank long, duplicate long, truncated long, illegal long")
        .checkpoint()
    )
    grammar = learn_grammar(segments)
    ends = [F.left(F.element_at("roles", at), F.lit(1)).alias(name) for at, name in ((1, "first_role"), (-1, "last_role"))]
    judged = (
        segments.groupBy("conv")
        .agg(F.collect_list(F.struct("segment", "symbols", "first_turn", "last_turn", "n_turns", *_COUNTS, *ends)).alias("segments"))
        .mapInArrow(_judged(grammar), "conv long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, parts array<struct<segment: long, state: int, edits: string>>")
        .checkpoint()
    )
    edits = judged.select(F.inline("parts"))
    repaired = segments.join(edits, "segment").select("conv", "segment", "symbols", "roles", "texts", "state", "edits").mapInArrow(_edited, "conv long, position long, role string, text string")
    return judged.drop("parts").withColumnRenamed("conv", id_col), repaired.withColumnRenamed("conv", id_col)


def transcript_digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id_col`` and ``sha256`` of each conversation's ``role:text`` lines in the order of ``position``.

    Lines are hashed as they come by, so a conversation needn't fit in memory.
    """
    ship_package(turns.sparkSession)
    schema = pa.schema([("conv", pa.int64()), ("sha256", pa.string())])

    def run(batches):
        conv, digest = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                line = f"{row['role']}:{row['text']}".encode()
                if digest is None or row["conv"] != conv:
                    if digest is not None:
                        done.append({"conv": conv, "sha256": digest.hexdigest()})
                    conv, digest = row["conv"], hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield pa.RecordBatch.from_pylist(done, schema)
        if digest is not None:
            yield pa.RecordBatch.from_pylist([{"conv": conv, "sha256": digest.hexdigest()}], schema)

    lines = turns.select(F.col(id_col).alias("conv"), "position", "role", "text")
    return lines.repartition("conv").sortWithinPartitions("conv", "position").mapInArrow(run, "conv long, sha256 string").withColumnRenamed("conv", id_col)
