"""The licence of every file, from its own words or the nearest folder that has one.

Statements about licences (lines and paragraphs that speak of one, and the
comment at the top of a file) and whole licence files are compared with known
texts by the cosine of their TF-IDF vectors. A file
that states nothing takes the licence of the nearest folder above it that
holds a licence file.
"""

from __future__ import annotations

import math
import re
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Usual notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]
#: The header of the GNU licences: identifier, name, and version.
GNU = "This {0} is free software: you can redistribute it and/or modify it under the terms of the {1} as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
GNU_REST = " This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {1} for more details. You should have received a copy of the {1} along with this {0}. If not, see <https://www.gnu.org/licenses/>."
GNU_NAMES = [
    ("GPL-2.0", "program", "GNU General Public License", "2"), ("GPL-3.0", "program", "GNU General Public License", "3"),
    ("LGPL-2.1", "library", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "library", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "program", "GNU Affero General Public License", "3"),
]
#: Identifiers known by themselves; those of the GNU licences also end in -only or -or-later.
IDENTIFIERS = [
    "0BSD", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0",
    "EPL-1.0", "EPL-2.0", "EUPL-1.2", "ISC", "MIT", "MIT-0", "MPL-1.1", "MPL-2.0", "Unlicense", "Zlib", *(name for name, *_ in GNU_NAMES),
]
ENDINGS = {name: ("", "-only", "-or-later") for name, *_ in GNU_NAMES}
TEXTS = {text.name.removesuffix(".txt"): text.read_text("utf-8") for text in resources(__package__).joinpath("license_texts").iterdir()}
TEMPLATES = [
    *NOTICES,
    *((name, header.format(*rest)) for name, *rest in GNU_NAMES for header in (GNU, GNU + GNU_REST)),
    *((name, f"SPDX-License-Identifier: {name}{ending}") for name in IDENTIFIERS for ending in ENDINGS.get(name, ("",))),
    *TEXTS.items(),
    # The Affero licence is the GPL under its own name, but for one section.
    ("AGPL-3.0", re.sub("(?i)(gnu)(\\s+general)", r"\1 Affero\2", TEXTS["GPL-3.0"])),
]
#: What makes a text a statement about licences, and a file a licence file.
STATEMENT = r"(?i)\b(licen[cs]ed?|spdx|permission is hereby granted|permission to use, copy|redistribution and use in source)\b"
LICENSE_FILE = r"(?i)^((licen[cs]e|copying)(\.[a-z]+|[-_][a-z0-9_-]+(\.[0-9]+)*(\.(txt|md|rst))?)?|[a-z0-9.]+-licen[cs]e(\.(txt|md|rst))?)$"
#: The lines at the top that begin with a comment mark or are empty, and what parts paragraphs: lines without letters and digits.
HEADER = r"^((?:[^\p{L}\p{N}\n]++[^\n]*+(?:\n|$)|\n)*+)"
BETWEEN = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"


def words(text: Column) -> Column:
    """Lower-case words, with the dots and hyphens inside them; single trailing marks fall off."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?=[^\p{L}\p{N}]|$)"), lambda word: word != "")


def vectors(texts: DataFrame, weights: DataFrame, rare: float, *keys: str) -> DataFrame:
    """``word`` and its share in the unit TF-IDF vector of each text; a word without a weight weighs ``rare``."""
    counts = texts.select(*keys, F.explode(words(F.col("text"))).alias("word")).groupBy(*keys, "word").agg(F.count("*").alias("n"))
    weighed = counts.join(F.broadcast(weights), "word", "left").withColumn("weight", F.col("n") * F.coalesce("idf", F.lit(rare)))
    norms = weighed.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighed.join(norms, list(keys)).select(*keys, "word", (F.col("weight") / F.col("norm")).alias("share"))


def closest_licenses(texts: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``key``, and ``best``: ``similarity`` and ``license`` of the closest template, for texts with any word in common with one."""
    spark, rare = texts.sparkSession, math.log(len(templates) + 1) + 1
    known = spark.createDataFrame([(i, *template) for i, template in enumerate(templates)], "template int, license string, text string")
    once = known.select(F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    weights = once.groupBy("word").agg((F.lit(rare) - F.log(F.count("*") + 1.0)).alias("idf"))
    targets = vectors(known, weights, rare, "template", "license").withColumnRenamed("share", "target_share")
    shared = vectors(texts, weights, rare, "key").join(F.broadcast(targets), "word")
    scores = shared.groupBy("key", "template", "license").agg(F.round(F.sum(F.col("share") * F.col("target_share")), 6).alias("similarity"))
    return scores.groupBy("key").agg(F.max(F.struct("similarity", "license")).alias("best"))


def scan_licenses(files: DataFrame, least: float = 0.6, path: str = "path", text: str = "text") -> DataFrame:
    """``path``, ``license``, ``similarity`` and ``inherited_from`` for every path.

    ``license`` is that of the file's statement closest to a template, if their
    cosine is at least ``least``; else that of the licence file in the nearest
    folder at or above the file's, named in ``inherited_from`` (empty for the
    top); else null. Of equally close templates the last by name counts.
    Files are compared by line, by paragraph and by the comment at their top,
    licence files also as a whole. Null and
    empty texts state nothing. Rows with the same path are one file; a null
    path is a file without a folder.
    """
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    folder = F.regexp_replace(path, r"/?[^/]*$", "")
    parts = F.concat(F.split(text, "\n"), F.split(text, BETWEEN), F.array(F.regexp_extract(text, HEADER, 1)))
    lines = F.when(F.col(text).rlike(STATEMENT), F.filter(parts, lambda part: part.rlike(STATEMENT)))
    whole = F.when(name.rlike(LICENSE_FILE), F.array(text))
    said = F.concat(F.coalesce(lines, F.array()), F.coalesce(whole, F.array()))
    stated = files.select(F.col(path).alias("path"), folder.alias("folder"), name.rlike(LICENSE_FILE).alias("governs"), F.explode(F.array_distinct(said)).alias("text"))
    stated = materialize(files.sparkSession, stated.where("text is not null").withColumn("key", F.sha2("text", 256)), "license-statements")
    closest = closest_licenses(stated.select("key", "text").dropDuplicates(["key"])).where(F.col("best.similarity") >= least)
    judged = materialize(files.sparkSession, stated.select("path", "folder", "governs", "key").join(closest, "key"), "license-matches")
    own = judged.groupBy(F.col("path").alias("own_path")).agg(F.max("best").alias("own"))
    governed = judged.where("governs").groupBy(F.col("folder").alias("above")).agg(F.max("best").alias("best"))
    every = files.select(F.col(path).alias("path"), folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    chains = every.select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = chains.join(governed, "above").groupBy(F.col("folder").alias("in_folder")).agg(F.max(F.struct(F.length("above"), "above", "best")).alias("nearest"))
    nearest = materialize(files.sparkSession, nearest, "folder-licenses")  # small as a rule, and then sent to all tasks
    found = every.join(own, F.col("path").eqNullSafe(F.col("own_path")), "left").join(nearest, F.col("folder") == F.col("in_folder"), "left")
    best = F.coalesce("own", "nearest.best")
    return found.select("path", best["license"].alias("license"), best["similarity"].alias("similarity"), F.when(F.col("own").isNull(), F.col("nearest.above")).alias("inherited_from"))
