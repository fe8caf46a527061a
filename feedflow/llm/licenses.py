"""License scans: which license each file is under, by its own notice or by its directory's.

A tag like ``SPDX-License-Identifier: MIT`` is taken at its word, and the first of a file wins. Else
every line and every paragraph of the file is compared with known titles, notices, headers and
license texts by the cosine of their TF-IDF vectors. Each goes to its best match from ``MIN_COSINE``
on, and the license with most words is the file's own. Paragraphs end at lines without a letter or
digit, so headers are recognised inside comments and however they are wrapped.

A file that is called LICENSE or the like, or that is mostly notice, also speaks for its
directory. Files without a notice take the license of the nearest directory above them that has one.

All work is done by DataFrame functions. Lines and paragraphs are compared only if they share
enough terms with a template; with fewer the cosine can't reach the limit.
"""

from __future__ import annotations

import functools
import itertools
import json
import math
import operator
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.session import ensure_checkpoint_dir

#: Usual one-line notices by SPDX identifier.
NOTICES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, "
    "are permitted provided that the following conditions are met:"
)
_BSD_CLAUSES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, '
    "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
    "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
    "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
    "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MIT_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
    "subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
    "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
    "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
)

#: Titles, headers and paragraphs of license texts by SPDX identifier.
TEXTS = {
    "AGPL-3.0": (
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        _GNU_HEADER.format(name="Affero General Public License", version=3),
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ),
    "Artistic-1.0": (
        "The Artistic License",
        "The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright Holder "
        "maintains some semblance of artistic control over the development of the package, while giving the users of the package the "
        "right to use and distribute the Package in a more-or-less customary fashion, plus the right to make reasonable modifications.",
    ),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        _BSD_OPENING,
        " ".join((_BSD_OPENING, _BSD_CLAUSES)),
        " ".join((_BSD_OPENING, _BSD_CLAUSES, _BSD_DISCLAIMER)),
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        _BSD_NAMES,
        " ".join((_BSD_OPENING, _BSD_CLAUSES, _BSD_NAMES)),
        " ".join((_BSD_OPENING, _BSD_CLAUSES, _BSD_NAMES, _BSD_DISCLAIMER)),
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "Creative Commons Legal Code CC0 1.0 Universal"),
    "GFDL-1.2": ("GNU Free Documentation License Version 1.2, November 2002",),
    "GFDL-1.3": ("GNU Free Documentation License Version 1.3, 3 November 2008",),
    "GPL-1.0": (
        "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
        _GNU_HEADER.format(name="General Public License", version=1),
    ),
    "GPL-2.0": (
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        _GNU_HEADER.format(name="General Public License", version=2),
    ),
    "GPL-3.0": (
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        _GNU_HEADER.format(name="General Public License", version=3),
    ),
    "ISC": (
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.0": (
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
        _GNU_HEADER.format(name="Library General Public License", version=2),
    ),
    "LGPL-2.1": (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
        _GNU_HEADER.format(name="Lesser General Public License", version=2.1),
    ),
    "LGPL-3.0": (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        _GNU_HEADER.format(name="Lesser General Public License", version=3),
    ),
    "MIT": ("MIT License", "The MIT License (MIT)", *_MIT_TEXT, " ".join(_MIT_TEXT)),
    "MPL-1.1": (
        "Mozilla Public License Version 1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}

#: Disclaimers that several licenses share. What matches them best speaks for none.
SHARED = (
    _BSD_DISCLAIMER,
    'Software distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either express or implied. '
    "See the License for the specific language governing rights and limitations under the License.",
)

#: Everything that files are compared with: (SPDX identifier or None, text).
TEMPLATES = [*NOTICES.items(), *((name, text) for name, texts in TEXTS.items() for text in texts), *((None, text) for text in SHARED)]

MIN_COSINE = 0.7
LICENSE_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice)([.-].*)?$"
#: A file with this share of its words in notices is a license file whatever its name.
MOSTLY_NOTICE = 0.5
_TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
_PARAGRAPH_END = r"\n[^A-Za-z0-9]*\n"
_SPDX_TAG = r"(?i)SPDX-License-Identifier:[ \t]*([a-z0-9.+()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[a-z0-9.+()-]+)*)"


def _terms(text: str | Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0))


def _weights(files: DataFrame, templates: list[tuple[str | None, str]]) -> tuple[list[dict[str, float]], dict[str, float], float]:
    """TF-IDF weights of each template, inverse document frequencies of their terms, and that of unseen terms.

    Frequencies are counted over all files. Only the templates' own terms come to the caller.
    """
    terms = [re.findall(_TERM, text.lower()) for _, text in templates]
    vocabulary = sorted({t for ts in terms for t in ts})
    found = F.array_intersect(F.array(*map(F.lit, vocabulary)), _terms("text"))
    counts = files.select(F.explode(F.concat(found, F.array(F.lit("")))).alias("term")).groupBy("term").count()
    in_files = {r["term"]: r["count"] for r in counts.collect()}
    n = in_files.get("", 0)
    idf = {t: math.log((1 + n) / (1 + in_files.get(t, 0))) + 1 for t in vocabulary}
    return [{t: ts.count(t) * idf[t] for t in ts} for ts in terms], idf, math.log(1 + n) + 1


def _can_match(known: Column, weights: dict[str, float], least: float) -> Column:
    """Whether a passage with these of the templates' terms can reach ``least`` with a template.

    The cosine is at most the length of the template's vector in the shared terms, as a part of its whole length.
    """
    enough = least * least * 0.999
    whole = sum(w * w for w in weights.values())
    terms = sorted(weights, key=lambda t: (-weights[t], t))
    missed = list(itertools.accumulate(weights[t] ** 2 / whole for t in terms))
    # Without any of the heavy terms the rest is not enough.
    heavy = [t for t, before in zip(terms, [0, *missed]) if 1 - before >= enough]
    parts = F.create_map(*(F.lit(x) for t in terms for x in (t, weights[t] ** 2 / whole)))
    part = F.aggregate(known, F.lit(0.0), lambda total, t: total + F.coalesce(F.try_element_at(parts, t), F.lit(0.0)))
    return F.arrays_overlap(known, F.lit(heavy)) & (part >= enough)


def _constants(spark: SparkSession, fields: str, rows: list[dict]) -> DataFrame:
    """A small table of constants, as part of the plan."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")))


def _passages(files: DataFrame) -> DataFrame:
    """Every line that is not alone in its paragraph, and every paragraph (``line`` -1), with its ``terms``."""
    paragraphs = files.select("path", "n_words", F.posexplode(F.split("text", _PARAGRAPH_END)).alias("paragraph", "words"))
    lines = F.split("words", "\n")
    lines = F.when(F.size(lines) > 1, F.concat(F.array("words"), lines)).otherwise(F.array("words"))
    return paragraphs.select("path", "n_words", "paragraph", F.posexplode(lines).alias("line", "words")).select(
        "path", "n_words", "paragraph", (F.col("line") - 1).alias("line"), _terms("words").alias("terms")
    )


def own_notices(files: DataFrame, templates: list[tuple[str | None, str]] = TEMPLATES, least: float = MIN_COSINE) -> DataFrame:
    """``path``, ``license``, ``cosine``, ``notice_words`` and ``n_words``, for files with a notice.

    ``cosine`` is that of the license's best passage, or null if a tag names the license.
    """
    weights, idf, unseen = _weights(files, templates)
    comparable = functools.reduce(operator.or_, (_can_match(F.col("known"), of, least) for of in weights))
    shares = [
        {"template": k, "license": templates[k][0], "term": t, "share": w / math.sqrt(sum(x * x for x in of.values()))}
        for k, of in enumerate(weights)
        for t, w in of.items()
    ]
    of_templates = _constants(files.sparkSession, "template int, license string, term string, share double", shares)
    of_terms = _constants(files.sparkSession, "term string, idf double", [{"term": t, "idf": x} for t, x in idf.items()])
    sized = files.select("path", "text", F.size(_terms("text")).alias("n_words"))
    passage = ["path", "n_words", "paragraph", "line", "n"]
    vectors = (
        _passages(sized)
        # Exploding an array of one splits each passage into terms only once.
        .select(*passage[:-1], F.explode(F.array("terms")).alias("terms"))
        .select("*", F.explode(F.array(F.array_intersect(F.lit(list(idf)), "terms"))).alias("known"))
        .where(comparable)
        # Dealt out whole, a passage moves once; what follows groups its terms where they are.
        .select(*passage[:-1], F.size("terms").alias("n"), "terms")
        .repartition(*passage)
        .select(*passage, F.explode("terms").alias("term"))
        .groupBy(*passage, "term")
        .agg(F.count("*").alias("times"))
        .join(of_terms, "term", "left")
        .withColumn("weight", F.col("times") * F.coalesce("idf", F.lit(unseen)))
    )
    # One row per passage and template that share a term; terms in no template only add to a passage's length.
    cosines = (
        vectors.withColumn("norm", F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(*passage))))
        .join(of_templates, "term")
        .groupBy(*passage, "template", "license")
        .agg((F.sum(F.col("weight") * F.col("share")) / F.first("norm")).alias("cosine"))
        .where(F.col("cosine") >= least)
    )
    best = cosines.groupBy(*passage).agg(
        F.max("cosine").alias("cosine"), F.min_by("license", F.struct(-F.round("cosine", 9), "license")).alias("license")
    )
    # Lines of a paragraph that matches as a whole are not counted twice.
    whole, single = F.when(F.col("line") < 0, F.col("n")), F.when(F.col("line") >= 0, F.col("n"))
    alike = (
        best.where("license IS NOT NULL")
        .groupBy("path", "n_words", "paragraph", "license")
        .agg(F.max("cosine").alias("cosine"), F.greatest(F.max(whole), F.sum(single)).alias("words"))
        .groupBy("path", "license")
        .agg(F.max("cosine").alias("cosine"), F.sum("words").alias("words"), F.max("n_words").alias("n_words"))
        .withColumn("tagged", F.lit(False))
    )
    tag = F.regexp_extract("text", _SPDX_TAG, 1)
    tagged = sized.where(F.rlike("text", F.lit(_SPDX_TAG))).select(
        "path", tag.alias("license"), F.lit(None).cast("double").alias("cosine"), F.size(_terms(F.regexp_extract("text", _SPDX_TAG, 0))).alias("words"), "n_words", F.lit(True).alias("tagged")
    )
    first = F.struct(~F.col("tagged"), -F.col("words"), -F.round("cosine", 9), "license")
    return (
        alike.unionByName(tagged)
        .groupBy("path")
        .agg(
            F.min_by("license", first).alias("license"),
            F.min_by("cosine", first).alias("cosine"),
            F.sum("words").alias("notice_words"),
            F.max("n_words").alias("n_words"),
        )
    )


def _directory(path: str) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan(files: DataFrame, path_col: str = "path", text_col: str = "text", templates: list[tuple[str | None, str]] = TEMPLATES, least: float = MIN_COSINE) -> DataFrame:
    """``path_col``, ``license``, ``found_in`` (``file``, ``directory`` or null), ``cosine`` and ``licensed_directory``.

    One row per input row. Rows with one path count as one file. Where licenses match equally
    well, the first by name wins. Files with no text have no notice, and a null path is in no
    directory. Other columns are ignored.
    """
    files = files.select(F.col(path_col).alias("path"), F.coalesce(text_col, F.lit("")).alias("text"))
    ensure_checkpoint_dir(files.sparkSession)
    own = own_notices(files.where("path IS NOT NULL"), templates, least).checkpoint()
    speaks = F.rlike(F.regexp_extract("path", r"[^/]*$", 0), F.lit(LICENSE_FILE)) | (F.col("notice_words") >= MOSTLY_NOTICE * F.col("n_words"))
    directories = (
        own.where(speaks).groupBy(_directory("path").alias("above")).agg(F.min_by("license", F.struct(-F.round("cosine", 9), "license")).alias("inherited"))
    )
    # Each directory looks for the nearest one above it once, however many files it has.
    parts = F.split("directory", "/")
    nearest = (
        files.where("path IS NOT NULL")
        .select(_directory("path").alias("directory"))
        .distinct()
        .select("directory", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).alias("above"))
        .join(directories, "above")
        .groupBy("directory")
        .agg(F.max_by(F.struct("above", "inherited"), F.length("above")).alias("nearest"))
    )
    found_in = F.when(F.col("license").isNotNull(), "file").when(F.col("nearest").isNotNull(), "directory")
    return (
        files.select("path", _directory("path").alias("directory"))
        .join(own.drop("notice_words", "n_words"), "path", "left")
        .join(nearest, "directory", "left")
        .select(
            F.col("path").alias(path_col),
            F.coalesce("license", "nearest.inherited").alias("license"),
            found_in.alias("found_in"),
            "cosine",
            F.when(F.col("license").isNull(), F.col("nearest.above")).alias("licensed_directory"),
        )
    )
