"""Small rows with awkward texts, made up for the tests."""

import random

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "It's 5 o'clock,  they'll say… naïve CAFÉ <|endoftext|> x",
    "a\x1cb\x1f c\x85d e f",
    "é ́x Σας ΣΑΣ İstanbul",
    "漢字かな交じり文。" * 20,
    "\U0001f600 emoji ‍\U0001f468 joined",
    "line one\nline one\n\nline one \r\nend",
    "nul\x00byte",
]


def words(seed: int, n: int, vocabulary: int = 5000) -> str:
    """Invented words, repeatable by seed."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(("ba", "do", "ki", "mu", "re", "st")) for _ in range(2 + r.randrange(vocabulary) % 5)) for _ in range(n))


def documents(spark, texts, first: int = 0):
    """A documents table with columns that an operator could clash with."""
    rows = [(first + i, t, "id", "row", "part") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, row string, part string")
