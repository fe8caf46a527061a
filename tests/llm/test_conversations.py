"""Structure repair against a search of all edits and plain counts; all conversations are made up."""

import hashlib
import itertools
import random
import re

import pytest

from feedflow.llm import conversations as conv

SOUND = re.compile(r"(s?(ua)+)?")
BLANK = " \t\n\x0b\x0c\r"


def symbols_of(turns):
    """Symbols, and counts of faults and illegal neighbours, of turns in order."""
    seen, out, counts = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        end = text.strip(BLANK)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        symbol = role[:1] if role[:1] in ("s", "u", "a") else "o"
        out += "x" if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol
        if fault:
            counts[fault] += 1
    counts["illegal"] = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return out, counts


def cheapest(symbols, most_inserted=2):
    """The least cost and letters of all edits that make a sound conversation."""
    gaps = [(5 * n, "I" * n, roles) for n in range(most_inserted + 1) for roles in map("".join, itertools.product("ua", repeat=n))]
    choices = [gaps]
    for s in symbols:
        stay = 5 * s.isupper()
        edits = [(2, "D", "")] + ([] if s == "x" else [(stay, "K", s.lower()), (1 + stay, "R", "u"), (1 + stay, "R", "a")])
        choices += [edits, gaps]
    best = None
    for way in itertools.product(*choices):
        cost = sum(c for c, _, _ in way)
        if (best is None or cost <= best[0]) and SOUND.fullmatch("".join(r for _, _, r in way)):
            found = cost, "".join(letters for _, letters, _ in way)
            best = min(best or found, found)
    return best


@pytest.mark.parametrize("rules", [(), ("ua", "aa", "\ue000\ue000", "sx", "\ue002u")])
def test_no_edits_are_cheaper(rules):
    grammar = conv.Grammar(rules)
    r = random.Random(2)
    cases = ["", *"suaoSUAOx"] + ["".join(r.choices("suaoSUAx", weights=(1, 4, 4, 1, 1, 1, 1, 1), k=r.randrange(2, 4))) for _ in range(60)]
    for symbols in cases:
        assert grammar.cheapest(symbols) == cheapest(symbols), symbols
    for symbols in ("".join(r.choices("suaxUA", k=5)) for _ in range(6)):
        assert grammar.cheapest(symbols) == cheapest(symbols, 1), symbols


def test_grammar_does_not_change_results():
    r = random.Random(3)
    plain, ruled = conv.Grammar(()), conv.Grammar(("ua", "\ue000\ue000", "\ue001\ue001", "xu", "Aa"))
    for n in (1, 2, 7, 50, 400):
        symbols = "".join(r.choices("suaoxUA", weights=(1, 9, 9, 1, 1, 1, 1), k=n))
        assert plain.cheapest(symbols) == ruled.cheapest(symbols)


def made_up(r, n):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Hello there.", "Yes!", "no end", " ", "", "a.\n", "Why? ", "\x85"]
    turns = [(r.choice([None, i, i, i, i // 2]), r.choice(roles), r.choice(texts) + r.choice(["", str(i) + "."])) for i in range(n)]
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))


@pytest.mark.parametrize("segment", [256, 3])
def test_whole_tables(spark, segment):
    r = random.Random(4)
    made = {i: made_up(r, r.randrange(1, 9)) for i in range(40)} | {40: made_up(r, 300), None: made_up(r, 4)}
    rows = [(i, *turn, "conv", 5) for i, turns in made.items() for turn in turns]
    r.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conv string, segment int").repartition(5)
    judged, repaired = conv.repair(df, segment_turns=segment)
    digests = {x.conv_id: x.sha256 for x in conv.transcript_digests(repaired).collect()}
    got = {x.conv_id: x for x in judged.collect()}
    assert got.keys() == made.keys()
    for i, turns in made.items():
        symbols, counts = symbols_of(turns)
        x = got[i]
        assert {k: x[k] for k in counts} == counts
        assert (x.cost, x.audit) == conv.Grammar(()).cheapest(symbols)
        numbers = {t for t, _, _ in turns if t is not None}
        assert x.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        state, left, lines = 0, iter(zip(symbols, turns)), []
        for letter in x.audit:
            symbol, (_, role, text) = next(left) if letter != "I" else ("", (0, "", ""))
            state = conv.after(state, letter, symbol)
            if letter != "D":
                lines.append(f"{role if letter == 'K' else 'assistant' if state == 3 else 'user'}:{text}")
        assert SOUND.fullmatch("".join(line[0] for line in lines))
        assert digests.get(i, "") == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else "")


def test_empty_table(spark):
    judged, repaired = conv.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert judged.count() == repaired.count() == conv.transcript_digests(repaired).count() == 0
