"""License scans: cosines by hand, inheritance by directories."""

import math
import re
import textwrap
from collections import Counter

import pytest

from feedflow.llm.licenses import NOTICES, SHARED, TEMPLATES, TEXTS, _can_match, own_notices, scan

from .odd import ODD_TEXTS, words

FILES = {
    "a/LICENSE": "Released under the MIT License.\n" + words(1, 60),
    "a/x.py": words(2, 30),
    "a/b/y.py": words(3, 30) + "\n# licensed under the APACHE license, version 2.0\n" + words(4, 30),
    "a/b/c/z.py": words(5, 9),
    "a/b/c/d/only": "Licensed under CC BY 4.0.",
    "a/b/c/d/e/w.py": "The license of the public is general.",
    "ab/q.py": words(6, 5) + " Apache",
    "top": None,
}


def cosines(texts, lines):
    terms = lambda t: re.findall(r"[a-z0-9]+(?:\.[0-9]+)*", t.lower())
    known = {t for _, n in TEMPLATES for t in terms(n)}
    idf = lambda t: math.log((1 + len(texts)) / (1 + sum(t in terms(x or "") for x in texts if t in known))) + 1

    def vector(text):
        return {t: n * idf(t) for t, n in Counter(terms(text)).items()}

    def cosine(a, b):
        norm = math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
        return sum(w * b.get(t, 0) for t, w in a.items()) / norm if norm else 0

    return [max((round(cosine(vector(line), vector(n)), 9), name or "") for name, n in TEMPLATES) for line in lines]


def test_scan(spark):
    rows = [*FILES.items(), (None, "Released under the MIT License."), ("ab/q.py", FILES["ab/q.py"])]
    files = spark.createDataFrame([(p, t, "l", "d") for p, t in rows], "path string, text string, license string, directory string")
    found = scan(files).collect()
    assert len(found) == len(rows)
    got = {r.path: (r.license, r.found_in, r.licensed_directory) for r in found}
    assert got == {
        "a/LICENSE": ("MIT", "file", None),
        "a/x.py": ("MIT", "directory", "a"),
        "a/b/y.py": ("Apache-2.0", "file", None),
        "a/b/c/z.py": ("MIT", "directory", "a"),
        "a/b/c/d/only": ("CC-BY-4.0", "file", None),
        "a/b/c/d/e/w.py": ("CC-BY-4.0", "directory", "a/b/c/d"),
        "ab/q.py": (None, None, None),
        "top": (None, None, None),
        None: (None, None, None),
    }


@pytest.mark.parametrize("least", [0.3, 0.7])
def test_cosines(spark, least):
    lines = [*NOTICES.values(), "MIT License", "the GNU license", "version 3", "public public domain", *(t.replace("\n", " ") for t in ODD_TEXTS if t)]
    files = spark.createDataFrame([(str(i), x) for i, x in enumerate(lines)], "path string, text string")
    got = {int(r.path): r for r in own_notices(files, least=least).collect()}
    for i, (best, _) in enumerate(cosines(lines, lines)):
        assert (i in got) == (best >= least), lines[i]
        assert i not in got or got[i].cosine == pytest.approx(best)
    assert [got[i].license for i in range(len(NOTICES))] == list(NOTICES)


def test_empty_table(spark):
    assert scan(spark.createDataFrame([], "path string, text string")).count() == 0


def wrapped(text, prefix="", width=60):
    return "\n".join(prefix + line for line in textwrap.wrap(text, width))


#: Files as projects have them, and their licenses.
USUAL = {
    "SPDX-License-Identifier: MIT\n" + words(1, 50): "MIT",
    "// spdx-license-identifier: Apache-2.0 OR Zlib\nReleased under the MIT License.": "Apache-2.0 OR Zlib",
    "SPDX-License-Identifier: Zlib": "Zlib",
    "SPDX-License-Identifier:": None,
    "MIT License\n\nCopyright (c) 2020 A. Person\n\n" + "\n\n".join(map(wrapped, TEXTS["MIT"][2:5])): "MIT",
    "/*\n * Copyright 2020 A. Person\n *\n" + wrapped(TEXTS["Apache-2.0"][2], " * ") + "\n *\n */\n" + words(2, 80): "Apache-2.0",
    wrapped(TEXTS["GPL-2.0"][1], "# ") + "\n#\n" + words(3, 80): "GPL-2.0",
    wrapped(TEXTS["GPL-3.0"][1], "# ") + "\n#\n" + words(3, 80): "GPL-3.0",
    wrapped(TEXTS["LGPL-3.0"][1], "; ") + "\n\n" + words(4, 80): "LGPL-3.0",
    "Copyright 2020\n" + wrapped(TEXTS["BSD-2-Clause"][3]): "BSD-2-Clause",
    "Copyright 2020\n" + wrapped(TEXTS["BSD-3-Clause"][3]): "BSD-3-Clause",
    "\n\n".join(map(wrapped, (TEXTS["BSD-2-Clause"][1], TEXTS["BSD-3-Clause"][1]))): "BSD-3-Clause",
    "\n\n".join((wrapped(TEXTS["BSD-3-Clause"][2].replace("copyright holder", "University")), wrapped(SHARED[0]))): "BSD-3-Clause",
    wrapped(SHARED[0]): None,
    "We publish software, and permission to copy a license is a matter of law.\n\n" + words(5, 80): None,
    "\n" * 5000 + "MIT License" + "\n" * 5000: "MIT",
}


def test_usual_files(spark):
    prose = [(f"other{i}/x", words(i + 10, 60)) for i in range(40)]
    files = spark.createDataFrame([*((f"{i}/x", text) for i, text in enumerate(USUAL)), *prose], "path string, text string")
    got = {r.path: r.license for r in scan(files).collect()}
    assert [got[f"{i}/x"] for i in range(len(USUAL))] == list(USUAL.values())
    assert {got[path] for path, _ in prose} == {None}


def test_only_passages_that_can_match_are_compared(spark):
    weights = {"apache": 3.0, "license": 2.0, "the": 1.0, "of": 1.0, "and": 1.0}
    rows = [(["apache", "license"], True), (["apache", "the", "of"], True), (["apache"], True), (["license", "the", "of", "and"], False), ([], False)]
    passages = spark.createDataFrame(rows, "known array<string>, expected boolean")
    # Of the whole length of 16, "apache" has 9 and the other terms have 7.
    for known, expected, found in passages.select("*", _can_match(passages.known, weights, 0.7)).collect():
        assert found == expected, known


def test_passages_move_whole(spark):
    files = spark.createDataFrame([("a", "Released under the MIT License.")], "path string, text string")
    plan = own_notices(files)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("term#" in line for line in moved)
