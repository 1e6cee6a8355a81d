"""Which licence applies to each file of a source tree.

A file's own licence comes from its header lines, paragraphs and comments, and its whole
text if it is a licence file, by TF-IDF cosine to known wordings: usual notices and the
full texts in `license_texts`. Other files inherit from the licence file in the
nearest directory above them. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtrail.llm.tables import stored


def _gnu_notices(license: str, work: str, name: str, version: str) -> list[tuple[str, str]]:
    """The usual notice of a GNU licence: its first paragraph, and all of it."""
    first = (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )
    rest = (
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a copy of "
        f"the GNU {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>."
    )
    return [(license, first), (license, f"{first} {rest}")]


#: Usual wordings by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.'),
    ("Apache-2.0", 'Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    *_gnu_notices("GPL-2.0", "program", "General Public License", "2"),
    *_gnu_notices("GPL-3.0", "program", "General Public License", "3"),
    *_gnu_notices("AGPL-3.0", "program", "Affero General Public License", "3"),
    *_gnu_notices("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
    *_gnu_notices("LGPL-3.0", "library", "Lesser General Public License", "3"),
    # The texts of these two differ in little else than how they begin.
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software."),
    *((path.stem, path.read_text(encoding="utf-8")) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))),
]
#: What can be a licence header, and names of licence files.
HEADER = r"(?i)licen[cs]e|copyright|permission is hereby|permission to use|redistribution and use|free and unencumbered|creative commons"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.[a-z]+)?$"
#: Least cosine between a text and a wording.
LEAST_COSINE = 0.7


#: Where paragraphs end, where comments begin or end, and lines that are no comment.
PARAGRAPH_END = r"[\r\n][^\p{L}\p{N}]*[\r\n]"
COMMENT_MARK = r"/\*|\*/|<!--|-->|\"\"\"|'''"
NO_COMMENT = r"(?m)^(?![ \t]*(?:#|//|--|;|%)).*$"


def _wordings(text: Column) -> Column:
    """Lines, paragraphs and whole comments of a text that can be a licence header."""
    comments = F.filter(F.split(text, COMMENT_MARK), lambda part, i: i > 0)
    parts = F.concat(F.split(text, r"[\r\n]+"), F.split(text, PARAGRAPH_END), comments, F.split(text, NO_COMMENT))
    return F.array_distinct(F.filter(parts, lambda part: F.regexp_like(part, F.lit(HEADER))))


def _terms(texts: DataFrame) -> DataFrame:
    """(wording, term, tf), where the wording's MD5 stands for it: texts can be long."""
    words = F.filter(F.split(F.lower("wording"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return texts.select(F.md5("wording").alias("wording"), words.alias("words")).select("wording", F.explode("words").alias("term")).groupBy("wording", "term").agg(F.count("*").alias("tf"))


def match_wordings(texts: DataFrame) -> DataFrame:
    """(wording, license, cosine) for each distinct texts(wording) that is close to a template; its MD5 stands for it."""
    templates = texts.sparkSession.createDataFrame(TEMPLATES, "license string, template string")
    terms = stored(_terms(texts.distinct()), "license_terms")
    known = _terms(templates.select(F.col("template").alias("wording")))
    frequency = terms.unionByName(known).groupBy("term").agg(F.count("*").alias("df"))
    total = terms.agg(F.count_distinct("wording").alias("total"))
    idf = frequency.crossJoin(F.broadcast(total)).select("term", (1 + F.log1p(F.col("total") / F.col("df"))).alias("idf"))  # total: one row

    def weighted(x: DataFrame) -> tuple[DataFrame, DataFrame]:
        weights = x.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
        return weights.select("wording", "term", "weight"), weights.groupBy("wording").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))

    own, own_norm = weighted(terms)
    other, other_norm = weighted(known)
    other = other.join(other_norm, "wording").select(F.col("wording").alias("template"), "term", (F.col("weight") / F.col("norm")).alias("unit"))
    dots = own.join(F.broadcast(other), "term").groupBy("wording", "template").agg(F.sum(F.col("weight") * F.col("unit")).alias("dot"))
    scored = dots.join(own_norm, "wording").withColumn("cosine", F.col("dot") / F.col("norm")).where(F.col("cosine") >= LEAST_COSINE)
    best = scored.join(F.broadcast(templates.withColumn("template", F.md5("template"))), "template").groupBy("wording").agg(F.max(F.struct("cosine", "license")).alias("best"))
    return best.select("wording", "best.license", "best.cosine")


def scan(files: DataFrame) -> DataFrame:
    """files(path, text) without its text, with `license`, `cosine` and `license_path`.

    license_path is the file that says it: the file itself, or the licence file in the
    nearest directory at or above its own. Without either, all three are NULL. Between
    several licences the closest wording wins, then the later name in the alphabet. NULL,
    empty and blank texts say nothing; very long ones are read whole; repeated rows stay;
    other columns pass through, those with the three new names are replaced.
    """
    files = files.drop("license", "cosine", "license_path")
    headers = _wordings(F.col("text"))
    lines = F.when(F.regexp_like("path", F.lit(LICENSE_FILE)), F.array_append(headers, F.col("text"))).otherwise(headers)
    said = stored(files.where(F.regexp_like("text", F.lit(HEADER))).select("path", F.explode(lines).alias("wording")), "license_lines")
    own = said.withColumn("wording", F.md5("wording")).join(match_wordings(said.select("wording")), "wording").groupBy("path").agg(F.max(F.struct("cosine", "license")).alias("own"))
    own = stored(own, "own_licenses")

    # A licence file speaks for its directory and all below, up to the next licence file.
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    speakers = own.where(F.regexp_like("path", F.lit(LICENSE_FILE))).groupBy(folder.alias("folder")).agg(F.max(F.struct("own.cosine", "own.license", "path")).alias("given"))
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    # Files that share a folder share its nearest licence, so that is looked up once for each folder.
    folders = files.select(folder.alias("below"), above.alias("above")).distinct()
    nearest = folders.select("below", F.posexplode("above").alias("depth", "folder")).join(speakers, "folder").groupBy("below").agg(F.max(F.struct("depth", "given")).alias("x"))
    silent = files.select("path").distinct().join(own, "path", "left_anti")
    inherited = silent.withColumn("below", folder).join(nearest, "below")
    found = own.select("path", "own.license", "own.cosine", F.col("path").alias("license_path")).unionByName(
        inherited.select("path", "x.given.license", "x.given.cosine", F.col("x.given.path").alias("license_path"))
    )
    return files.drop("text").join(found, "path", "left")
