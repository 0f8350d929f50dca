"""Licences of the files in a source tree, from their own notices or from their folders.

Texts are compared with templates by the cosine of their TF-IDF vectors: lines
and paragraphs with the short notices that projects write, the comment at a
file's top and whole licence files with full licence texts and standard file
headers. A text can reach the limit only if it holds words that make up most of
a template's weight, so only lines and paragraphs that do are weighed at all. Files without a notice of their own take the licence of the nearest folder
above them that holds a licence file.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.llm.storage import stored

#: Notices as projects write them, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("LicenseRef-Proprietary", "All rights reserved. Proprietary and confidential."),
]
#: How files under the GNU licences begin, with the program's kind, the licence's name and its version.
GNU_HEADER = """This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} License
as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version.
This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} License for more details.
You should have received a copy of the GNU {1} License along with this {0}."""
#: Standard file headers, by SPDX identifier.
HEADERS = [
    ("GPL-2.0", GNU_HEADER.format("program", "General Public", "2")),
    ("GPL-3.0", GNU_HEADER.format("program", "General Public", "3")),
    ("AGPL-3.0", GNU_HEADER.format("program", "Affero General Public", "3")),
    ("LGPL-2.1", GNU_HEADER.format("library", "Lesser General Public", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("library", "Lesser General Public", "3")),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
]
#: Full licence texts, in files named by SPDX identifier.
TEXTS = Path(__file__).with_name("licence_texts")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
WORD = r"[\p{L}\p{N}]+"
#: Lines without a letter or digit part paragraphs, inside comments too.
PARAGRAPH_END = r"(?>\r\n|\r|\n)[^\p{L}\p{N}]*(?>\r\n|\r|\n)"
#: The comments a file begins with, in the usual languages.
TOP_COMMENT = (
    r"^(?:\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|\"{3}(?s:.*?)\"{3}|'{3}(?s:.*?)'{3}|\(\*(?s:.*?)\*\)"
    r"|(?:#|//|--|;|%|<\?)[^\r\n]*+))++"
)


def full_texts() -> list[tuple[str, str]]:
    """(licence, text) of the full licence texts and the standard file headers."""
    return [(f.stem, f.read_text(encoding="utf-8")) for f in sorted(TEXTS.glob("*.txt"))] + HEADERS


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def template_vectors(spark: SparkSession, templates: list[tuple[str, str]]) -> tuple[DataFrame, float]:
    """(template, licence, word, weight) with vectors of length 1, and the weight of a word in none of them."""
    rows = [
        F.struct(F.lit(i).alias("template"), F.lit(licence).alias("licence"), F.lit(text).alias("text"))
        for i, (licence, text) in enumerate(templates)
    ]
    words = spark.range(1).select(F.inline(F.array(*rows))).withColumn("word", F.explode(_words(F.col("text"))))
    counts = words.groupBy("template", "licence", "word").agg(F.count(F.lit(1)).alias("n"))
    held = words.groupBy("word").agg(F.count_distinct("template").alias("held"))
    idf = F.log((1 + F.lit(len(templates))) / (1 + F.col("held"))) + 1
    raw = counts.join(held, "word").select("template", "licence", "word", idf.alias("idf"), (F.col("n") * idf).alias("w"))
    norms = raw.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    unknown = float(spark.range(1).select(F.log(F.lit(1.0 + len(templates))) + 1).first()[0])
    vectors = raw.join(norms, "template").select("template", "licence", "word", "idf", (F.col("w") / F.col("norm")).alias("weight"))
    return stored(vectors.coalesce(1), "templates"), unknown


def _within_reach(part: Column, vectors: DataFrame, limit: float) -> tuple[str, Column]:
    """A pattern that every text within ``limit`` of a template matches, and a finer condition on ``part``.

    A text's cosine with a template is at most the length of the template's vector over the words
    that the text holds.
    """
    listed: dict[int, list[tuple[float, str]]] = {}
    for row in vectors.collect():
        listed.setdefault(row["template"], []).append((row["weight"], row["word"]))
    least = limit * limit - 1e-5
    heavy = set()
    for weights in listed.values():
        rest = 1.0
        # Long words are the rarest in other texts.
        for weight, word in sorted(weights, key=lambda w: (len(w[1]), w), reverse=True):
            if rest < least:
                break
            heavy.add(word)
            rest -= weight * weight
    known = sorted({word for weights in listed.values() for _, word in weights})
    held = F.array_intersect(_words(part), F.array(*map(F.lit, known)))
    shares = F.array(*[
        F.array(*[F.struct(F.lit(word).alias("word"), F.lit(weight * weight).alias("share")) for weight, word in weights])
        for weights in listed.values()
    ])

    def reached(words: Column, template: Column) -> Column:
        return F.aggregate(
            template, F.lit(0.0), lambda total, w: total + F.when(F.array_contains(words, w["word"]), w["share"]).otherwise(0.0)
        )

    close = F.exists(F.array(held), lambda words: F.exists(shares, lambda t: reached(words, t) >= least))
    return r"(?iu)(?<![\p{L}\p{N}])(" + "|".join(sorted(heavy)) + r")(?![\p{L}\p{N}])", close


def _closest(parts: DataFrame, vectors: DataFrame, unknown: float, limit: float) -> DataFrame:
    """(path, best) for ``parts`` (path, part) that reach the limit; best is (less, licence), the score negated."""
    keyed = parts.select("path", "part", F.unhex(F.sha2("part", 256)).alias("key"))
    # Equal parts are counted together: that makes their vector longer and leaves its direction as it is.
    words = keyed.select("key", F.explode(_words(F.col("part"))).alias("word"))
    counts = words.groupBy("key", "word").agg(F.count(F.lit(1)).alias("n"))
    held = vectors.groupBy("word", "idf").agg(F.collect_list(F.struct("template", "licence", "weight")).alias("held"))
    weighed = counts.join(F.broadcast(held), "word", "left").withColumn("w", F.col("n") * F.coalesce("idf", F.lit(unknown)))
    products = F.transform(F.coalesce("held", F.array().cast(held.schema["held"].dataType)), lambda t: F.struct(t["template"], t["licence"], (F.col("w") * t["weight"]).alias("x")))
    # The row without a template adds up to the squared length.
    square = F.struct(F.lit(-1).alias("template"), F.lit(None).cast("string").alias("licence"), (F.col("w") * F.col("w")).alias("x"))
    terms = weighed.select("key", F.inline(F.concat(F.array(square), products)))
    sums = terms.groupBy("key", "template", "licence").agg(F.sum("x").alias("x"))
    of_key = sums.groupBy("key").agg(
        F.sqrt(F.sum(F.when(F.col("template") < 0, F.col("x")))).alias("norm"),
        F.collect_list(F.when(F.col("template") >= 0, F.struct("x", "licence"))).alias("products"),
    )
    scores = F.transform("products", lambda p: F.struct((-F.round(p["x"] / F.col("norm"), 6)).alias("less"), p["licence"].alias("licence")))
    best = of_key.select("key", F.array_min(scores).alias("best")).where(F.col("best.less") <= -limit)
    return keyed.select("path", "key").join(best, "key").select("path", "best")


def scan_notices(texts: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, limit: float = 0.8) -> DataFrame:
    """(path, licence, score): for each path of ``texts`` (path, text) the licence it comes closest to, if any.

    Every line and every paragraph is compared with ``templates``; the comment at the top, and a
    licence file as a whole, with those of ``full_texts``, too. Of equal scores the first licence in
    order of name counts.
    """
    spark = texts.sparkSession
    vectors, unknown = template_vectors(spark, templates)
    part_with, close = _within_reach(F.col("part"), vectors, limit)
    whole = F.when(F.col("path").rlike(LICENCE_FILE), F.col("text")).otherwise(F.lit(""))
    top = F.regexp_extract("text", TOP_COMMENT, 0)
    notices = F.array_distinct(F.concat(F.split("text", r"[\r\n]+"), F.split("text", PARAGRAPH_END), F.array(top, whole)))
    short = texts.where(F.col("text").rlike(part_with)).select("path", F.explode(notices).alias("part"))
    long = texts.select("path", F.explode(F.array_distinct(F.array(top, whole))).alias("part"))
    short = stored(short.where(F.col("part").rlike(part_with)).where(close), "notices")
    found = _closest(short, vectors, unknown, limit)
    found = found.union(_closest(long.where("part != ''"), *template_vectors(spark, full_texts()), limit))
    best = found.groupBy("path").agg(F.min("best").alias("best"))
    return best.select("path", "best.licence", (-F.col("best.less")).alias("score"))


def _parent(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def license_files(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``files`` with ``licence``, ``score`` and ``inherited_from`` for each row.

    A file's own notice counts first; then inherited_from is null. Otherwise the licence is that of
    the nearest folder at or above the file's that has a licence file with a known licence, and score
    is that file's. A folder's best-scoring licence file speaks for it. Without either, all three are
    null. Null texts say nothing, a null path has no folder but the root (""). Rows with one path
    share its result. Input columns with the names of result columns are replaced.
    """
    results = ["licence", "score", "inherited_from"]
    others = [c for c in files.columns if c not in results or c in (path, text)]
    place = F.coalesce(F.col(path).cast("string"), F.lit(""))
    rows = files.select(*others, place.alias("_path"))
    texts = files.select(place.alias("path"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    own = stored(scan_notices(texts), "licences")
    speaks = own.where(F.col("path").rlike(LICENCE_FILE))
    best = F.min(F.struct((-F.col("score")).alias("less"), "licence")).alias("of_folder")
    folders = speaks.groupBy(_parent(F.col("path")).alias("above")).agg(best)
    below = texts.select(_parent(F.col("path")).alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = F.max(F.struct(F.length("above").alias("depth"), "above", "of_folder")).alias("near")
    inherited = below.withColumn("above", F.explode(F.array_distinct(above))).join(folders, "above")
    inherited = inherited.groupBy("folder").agg(nearest)
    named = own.select(F.col("path").alias("_path"), F.col("licence").alias("_own"), F.col("score").alias("_score"))
    joined = rows.join(named, "_path", "left").join(inherited, _parent(F.col("_path")) == F.col("folder"), "left")
    return joined.select(
        *others,
        F.coalesce("_own", "near.of_folder.licence").alias("licence"),
        F.coalesce("_score", -F.col("near.of_folder.less")).alias("score"),
        F.when(F.col("_own").isNull(), F.col("near.above")).alias("inherited_from"),
    )
