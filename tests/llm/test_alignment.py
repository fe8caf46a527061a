"""Token alignment against the tokenizer libraries and plain loops over all pairs of tokens."""

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedflow.llm import alignment

from .odd import ODD_TEXTS, documents, words

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs tokenizer files")


def token_ends(texts):
    """For each text, the tokens of both libraries as (id, end byte), or none where the bytes differ."""
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    shown = alignment._shown_bytes()
    for text in texts:
        if not text:
            yield [], []
            continue
        sides = []
        for ids, spell in (
            (a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(shown[c] for c in a.id_to_token(i))),
            (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()),
        ):
            data, tokens = b"", []
            for i in ids:
                data += spell(i)
                tokens.append((i, len(data)))
            sides.append((data, tokens))
        same = all(data == (" " + text).encode() for data, _ in sides)
        yield tuple(tokens if same else [] for _, tokens in sides)


def brute(texts):
    groups = []
    for a, b in token_ends(texts):
        cuts, of = sorted({e for _, e in a} & {e for _, e in b}), []
        start = 0
        for cut in cuts:
            of.append(([i for i, e in a if start < e <= cut], [i for i, e in b if start < e <= cut]))
            start = cut
        groups.append(of)
    links = [Counter((x, y) for xs, ys in of for x in xs for y in ys) for of in groups]
    count = Counter(pair for of in links for pair in of)
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    for of, uses in zip(groups, links):
        yield (
            sum(len(a) for a, _ in of), sum(len(b) for _, b in of), len(of), sum(uses.values()),
            sum(n for pair, n in uses.items() if count[pair] == best[pair[0]]), sum(n * count[pair] for pair, n in uses.items()),
            ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in of),
        )


def aligned(df):
    files = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.with_link_counts(alignment.align(df, *files), files[1])


@pytest.mark.parametrize("step,wide", [(1 << 19, 1000), (500, 2)])
def test_equals_plain_loops(spark, monkeypatch, step, wide):
    monkeypatch.setattr(alignment, "STEP_BYTES", step)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 4 * step)
    monkeypatch.setattr(alignment, "WIDE_GROUP", wide)
    texts = [*ODD_TEXTS, "▁ is a sign", " two  spaces ", "<0x0A><s></s><unk>", "z" * 3000, words(3, 400), words(3, 400), words(4, 200)]
    got = {r.doc_id: tuple(r)[1:] for r in aligned(documents(spark, texts).repartition(3)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()}
    assert len(got) == len(texts)
    for i, expected in enumerate(brute(texts)):
        assert got[i] == expected, repr(texts[i])[:80]


def test_empty_table(spark):
    assert aligned(documents(spark, [])).count() == 0
    assert [r.n_a for r in aligned(documents(spark, [None])).collect()] == [0]
