"""Licences of files: from notices in their text, else from the nearest directory with a licence file.

A line, a paragraph, the comment at the top of a file or a whole licence file is a
notice if its TF-IDF vector lies close (by cosine) to that of a licence's usual
wording, standard header or full text. SPDX tags name their licence themselves.
All steps are DataFrame expressions.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The usual notice of each licence, under its SPDX name.
NOTICES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Released into the public domain under CC0 1.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
}
GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
GNU_ONLY = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} version {} as published by the Free Software Foundation."
GNU_NAMES = {"AGPL-3.0": "Affero General Public License", "GPL-2.0": "General Public License", "GPL-3.0": "General Public License",
             "LGPL-2.1": "Lesser General Public License", "LGPL-3.0": "Lesser General Public License"}
APACHE = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'
APACHE_END = ('http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
              "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.")
ASF = ("Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work for additional information regarding "
       "copyright ownership. The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at")
GNU_END = ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
           "See the GNU {0} for more details. You should have received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>.")
CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Standard headers, each by the paragraph that names the licence and as a whole.
HEADERS = [
    *(("Apache-2.0", t) for t in (APACHE, f"{APACHE} {APACHE_END}", ASF, f"{ASF} {APACHE_END}")),
    *((name, t.format(full, name.split("-")[1].removesuffix(".0"))) for name, full in GNU_NAMES.items() for t in (GNU, GNU_ONLY)),
    *((name, f"{GNU.format(full, name.split('-')[1].removesuffix('.0'))} {GNU_END.format(full)}") for name, full in GNU_NAMES.items()),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    *((f"CC-{kind}-4.0", f"Creative Commons {full} 4.0 International Public License") for kind, full in CREATIVE.items()),
]
#: Full licence texts, one file for each, under its SPDX name. Short ones also stand at the top of source files.
TEXTS = Path(__file__).parent / "license_texts"
SHORT_TEXT = 2000
#: A line that says who holds the copyright: not part of a licence's wording.
HOLDER = r"(?im)^.*copyright[ \t]+(\(c\)|©|[0-9]{4}).*$"
#: The comment lines that a file begins with; a paragraph ends at a line without letters and digits, or with its comment.
TOP_COMMENT = r"^\s*+((?:[ \t]*+(?:#|//|--|;|%|/?\*|dnl |REM )[^\n]*+\n?+)++)"
BETWEEN_PARAGRAPHS = r"\n[^A-Za-z0-9\n]*\n|\*/|-->"
TAG = r"SPDX-License-Identifier:[ \t]*([(A-Za-z0-9][A-Za-z0-9.+() -]*[A-Za-z0-9)+]|[A-Za-z0-9])"
#: File names, in lower case, that license their directory.
LICENCE_FILES = r"^(licen[sc]e|copying|unlicense)([-._].*)?$"
BETWEEN_TERMS = r"[^a-z0-9]+"


def _terms(text: F.Column) -> F.Column:
    return F.filter(F.split(F.lower(text), BETWEEN_TERMS), lambda t: t != "")


def _telling(weights: dict[str, float], least: float) -> set[str]:
    """Terms of which a text with a cosine of ``least`` or more to these weights must have one."""
    rest, total = sum(w * w for w in weights.values()), sum(w * w for w in weights.values())
    chosen = set()
    for term in sorted(weights, key=lambda t: (-weights[t], t)):
        if rest < least * least * total:
            break
        chosen.add(term)
        rest -= weights[term] ** 2
    return chosen


def full_texts() -> list[tuple[str, str]]:
    """The licences with their full texts, without lines on the copyright's holder."""
    return [(f.stem, re.sub(HOLDER, "", f.read_text("utf-8"))) for f in sorted(TEXTS.glob("*.txt"))]


def notices(files: DataFrame, templates: dict[str, str] = NOTICES, least: float = 0.8, path: str = "path", text: str = "text") -> DataFrame:
    """``path``, ``license`` and ``score`` of each file's part that is closest to a template, if its cosine is ``least`` or more.

    Parts are lines, paragraphs, the comment at the top and, of licence files, the whole text. They are compared with
    ``templates``, standard headers and full licence texts. An SPDX tag counts as a perfect match of what it names.
    Terms are runs of a-z and 0-9, weighted by how few of all files have them. Ties go to the first licence by name.
    """
    spark = files.sparkSession
    texts = full_texts()
    short = [*templates.items(), *HEADERS, *((name, t) for name, t in texts if len(t) < SHORT_TEXT)]
    wordings = [*short, *((name, t) for name, t in texts if len(t) >= SHORT_TEXT)]
    counted = [Counter(t for t in re.split(BETWEEN_TERMS, wording.lower()) if t) for _, wording in wordings]
    known = spark.createDataFrame([(t,) for t in sorted({"", *(t for terms in counted for t in terms)})], "term string")
    has = F.concat(F.array_distinct(_terms(F.col(text))), F.array(F.lit("")))  # "" for all files
    found = files.select(F.explode(F.when(F.col(text).isNull(), F.array(F.lit(""))).otherwise(has)).alias("term")).join(F.broadcast(known), "term").groupBy("term").count()
    in_files = {r.term: r["count"] for r in found.collect()}
    rarity = lambda term: log((1 + in_files.get("", 0)) / (1 + in_files.get(term, 0))) + 1
    weights = [{t: n * rarity(t) for t, n in terms.items()} for terms in counted]
    telling = sorted(set().union(*(_telling(w, least) for w in weights[: len(short)])))
    pattern = rf"(^|[^a-z0-9])({'|'.join(telling)})([^a-z0-9]|$)"

    tells = lambda part: F.lower(part).rlike(pattern)
    is_licence = _is_licence(path)
    likely = files.where(tells(F.col(text)) | is_licence)
    plain = F.regexp_replace(text, HOLDER, "")
    whole = F.when(is_licence, F.array(plain)).otherwise(F.array().cast("array<string>"))
    parts = F.concat(F.split(text, "\n"), F.split(plain, BETWEEN_PARAGRAPHS), F.array(F.regexp_extract(plain, TOP_COMMENT, 1)))
    parts = likely.select(path, F.explode(F.array_distinct(F.concat(F.filter(parts, tells), whole))).alias("part"))
    # Equal parts of a file are one; counts that are all doubled leave the cosine as it is.
    terms = parts.select(path, F.xxhash64("part").alias("part"), F.explode(_terms(F.col("part"))).alias("term")).groupBy(path, "part", "term").count()
    rare = spark.createDataFrame([(r.term, rarity(r.term), [(i, w[r.term] / sum(x * x for x in w.values()) ** 0.5) for i, w in enumerate(weights) if r.term in w]) for r in known.collect()], "term string, rarity double, uses array<struct<wording: int, weight: double>>")
    terms = terms.join(F.broadcast(rare), "term", "left").withColumn("weight", F.col("count") * F.coalesce("rarity", F.lit(rarity("\n"))))
    # The row without a wording has the square of the part's length.
    uses = F.concat(F.array(F.struct(F.lit(-1).alias("wording"), F.col("weight").alias("weight"))), F.coalesce("uses", F.array().cast("array<struct<wording: int, weight: double>>")))
    sums = terms.select(path, "part", "weight", F.explode(uses).alias("use")).groupBy(path, "part", "use.wording").agg(F.sum(F.col("weight") * F.col("use.weight")).alias("total"))
    names = F.array(*(F.lit(name) for name, _ in wordings))
    sums = sums.groupBy(path, "part").agg(F.max(F.when(F.col("wording") < 0, F.col("total"))).alias("square"), F.collect_list(F.when(F.col("wording") >= 0, F.struct("wording", "total"))).alias("dots"))
    scored = sums.select(path, "square", F.explode("dots").alias("dot")).select(path, F.round(F.col("dot.total") / F.sqrt("square"), 9).alias("score"), F.get(names, F.col("dot.wording")).alias("license"))
    tag = F.regexp_replace(F.regexp_extract("tag", TAG, 1), r"-only|-or-later|\+", "")
    tagged = files.where(F.col(text).contains("SPDX-License-Identifier:")).select(path, F.explode(F.split(text, "\n")).alias("tag"))
    scored = scored.unionByName(tagged.select(path, F.lit(1.0).alias("score"), tag.alias("license")).where("license != ''"))
    best = F.struct(F.max("score").alias("score"), F.min_by("license", F.struct(-F.col("score"), F.col("license"))).alias("license"))
    return scored.where(F.col("score") >= least).groupBy(path).agg(best.alias("b")).select(path, "b.license", "b.score")


def _is_licence(path: str) -> F.Column:
    return F.lower(F.substring_index(path, "/", -1)).rlike(LICENCE_FILES)


def scan(files: DataFrame, templates: dict[str, str] = NOTICES, least: float = 0.8, path: str = "path", text: str = "text") -> DataFrame:
    """``files`` without their text, with ``license``, ``score`` and ``found_in``.

    ``found_in`` is the file's own path if a part of it is a notice, else the nearest
    directory above it that holds a licence file (LICENSE, COPYING, ...) with one; a directory with several
    takes the closest match. Otherwise all three are null, as for files with a null path or text. Rows with
    the same path count as one file. Columns of the new names are replaced.
    """
    new = {"license", "score", "found_in", text.lower(), "folder__"}
    rest = [c for c in files.columns if c.lower() not in new]
    own = notices(files.select(path, text).where(F.col(path).isNotNull()), templates, least, path, text)
    folder = lambda p: F.regexp_replace(p, r"/?[^/]*$", "")
    best = F.max(F.struct("score", "license")).alias("b")
    licensed = own.where(_is_licence(path)).groupBy(folder(F.col(path)).alias("above")).agg(best)
    folders = files.where(F.col(path).isNotNull()).select(folder(F.col(path)).alias("folder__")).distinct()
    parts = F.split("folder__", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = folders.select("folder__", F.explode(F.array_distinct(above)).alias("above")).join(licensed, "above")
    nearest = nearest.groupBy("folder__").agg(F.max_by(F.struct("b.license", "b.score", F.col("above").alias("found_in")), F.length("above")).alias("inherited"))
    own = own.select(path, F.struct("license", "score", F.col(path).alias("found_in")).alias("own"))
    joined = files.select(*rest).withColumn("folder__", folder(F.col(path))).join(own, path, "left").join(nearest, "folder__", "left")
    result = F.coalesce("own", "inherited")
    return joined.select(*rest, *(result[c].alias(c) for c in ("license", "score", "found_in")))
