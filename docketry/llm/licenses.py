"""Find the licence of each file: from its own notice, else from the nearest licence file above it.

The comment at the start of each file, the whole of each licence file, and any single paragraphs and
lines that speak of licences are compared with standard headers, licence texts and notices by the cosine
of their sparse TF-IDF vectors.  Files without a notice inherit from the nearest ancestor directory whose licence file was
recognized.  Everything is DataFrame joins; directories are resolved once each, not once per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.storage import stored

#: Usual wordings of licence notices.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
#: Paragraphs of standard file headers, and the titles of long licence texts.
PASSAGES = [
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
    ),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    (
        "LGPL-3.0",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
]
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. """
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. """
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
#: Whole texts of the short licences.
TEXTS = [
    ("BSD-2-Clause", _BSD_START + _BSD_END),
    ("BSD-3-Clause", _BSD_START + _BSD_NAMES + _BSD_END),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
        PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
        OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
        OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
        THIS SOFTWARE.""",
    ),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of the Software. THE
        SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
        COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
]
ABOUT_LICENSES = r"(?i)licen[sc]e|hereby\s+granted|redistribution\s+and\s+use|free\s+software"
#: What marks a line as a comment, and the comment that a file starts with.
COMMENT_MARKS = r"(?m)^[ \t]*(?:<!--|--+|//+|/?\*+/?|#+|;+|%+)?[ \t]*"
HEADER = r"^(?:[ \t]*+(?:(?:<!--|--|//|/?\*|#|;|%)[^\n]*+)?+(?:\n|$))*+"
LICENSE_FILES = r"(?i)^(licen[sc]e|copying)([.-].*)?$"
LEAST_SIMILARITY = 0.7


def _terms(line: Column) -> Column:
    return F.filter(F.split(F.lower(line), r"[^\p{L}\p{N}.]+|\.(?!\p{N})"), lambda word: word != "")


def passages(path: Column, text: Column) -> Column:
    """What of a file may state its licence: its header, its paragraphs and lines, and a licence file as a whole."""
    plain = F.regexp_replace(text, COMMENT_MARKS, "")
    header = F.regexp_replace(F.regexp_extract(text, HEADER, 0), COMMENT_MARKS, "")
    whole = F.when(F.regexp_extract(path, r"[^/]*$", 0).rlike(LICENSE_FILES), F.array(plain)).otherwise(F.array(header))
    parts = F.concat(whole, F.split(plain, r"\n\s*\n"), F.split(plain, "\n"))
    return F.array_distinct(F.filter(parts, lambda part: part.rlike(ABOUT_LICENSES)))


def _vectors(lines: DataFrame, idf: DataFrame) -> DataFrame:
    """``id``, ``term`` and ``weight`` of unit-length TF-IDF vectors from ``lines(id, line)``."""
    counts = lines.select("id", F.explode(_terms(F.col("line"))).alias("term")).groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf"))
    raw = counts.join(idf, "term").select("id", "term", (F.col("tf") * F.col("idf")).alias("raw"))
    length = raw.groupBy("id").agg(F.sqrt(F.sum(F.col("raw") ** 2)).alias("length"))
    return raw.join(length, "id").select("id", "term", (F.col("raw") / F.col("length")).alias("weight"))


def recognize_notices(lines: DataFrame) -> DataFrame:
    """``passage``, ``license`` and ``similarity`` of the passages that match a known one.

    ``lines`` has ``passage`` (a short key), its text ``line`` and ``n`` (in how many files it occurs).  Of equally similar notices the
    first licence by name wins.
    """
    known = lines.sparkSession.createDataFrame([*NOTICES, *PASSAGES, *TEXTS], "license string, line string")
    corpus = lines.select("line", "n").union(known.select("line", F.lit(1).cast("long")))
    total = corpus.agg(F.sum("n")).first()[0]
    df = corpus.select(F.explode(F.array_distinct(_terms(F.col("line")))).alias("term"), "n").groupBy("term").agg(F.sum("n").alias("df"))
    idf = df.select("term", (F.log((1 + total) / (1 + F.col("df"))) + 1).alias("idf"))
    found = _vectors(lines.select(F.col("passage").alias("id"), "line"), idf)
    templates = _vectors(known.select(F.struct("license", "line").alias("id"), "line"), idf)
    named = templates.select(F.col("id").alias("notice"), "term", F.col("weight").alias("known_weight"))
    cosine = found.join(named, "term").groupBy("id", "notice").agg(F.sum(F.col("weight") * F.col("known_weight")).alias("similarity"))
    best = cosine.groupBy("id").agg(F.min(F.struct(-F.round("similarity", 9), "notice.license")).alias("best"))
    similarity = -F.col("best.col1")
    return best.select(F.col("id").alias("passage"), F.col("best.license").alias("license"), similarity.alias("similarity")).where(similarity >= LEAST_SIMILARITY)


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Every file with ``license``, ``similarity`` of its own notice and ``inherited_from``.

    A file's own notice counts first: the most similar of all its passages.  Else the recognized licence
    file (``LICENSE``, ``COPYING``) in its directory or the nearest one above gives the licence, and
    ``inherited_from`` names that directory ("" for the top).  Files with neither, and those without
    a path or text of their own, have nulls where nothing is known.  Rows that repeat a path share
    the best notice found under it.  ``carry`` names the columns to keep (all but the text by
    default); columns named like a new one are replaced.
    """
    new = ("license", "similarity", "inherited_from")
    keep = [c for c in (carry if carry is not None else files.columns) if c.lower() not in new and (carry is not None or c != text)]
    speaking = files.select(F.col(path).alias("_at"), F.col(text).alias("_text")).where(F.col("_text").rlike(ABOUT_LICENSES))
    spoken = speaking.select("_at", F.explode_outer(passages(F.coalesce("_at", F.lit("")), F.col("_text"))).alias("line"))
    # Terms travel with a short key of their passage, not with its text.
    spoken = spoken.where("line is not null").withColumn("passage", F.md5("line"))
    spoken = stored(spoken.dropDuplicates(["_at", "passage"]), "license-passages")
    recognized = recognize_notices(spoken.groupBy("passage").agg(F.first("line").alias("line"), F.count(F.lit(1)).alias("n")))
    best = F.max_by(F.struct("license", "similarity"), F.struct("similarity", "license"))
    own = spoken.select("_at", "passage").join(recognized, "passage").groupBy("_at").agg(best.alias("_own"))
    own = stored(own, "own-licenses")

    directory = F.regexp_replace(F.col("_at"), r"/?[^/]*$", "")
    holders = own.where(F.regexp_extract("_at", r"[^/]*$", 0).rlike(LICENSE_FILES))
    granted = holders.groupBy(directory.alias("_granting")).agg(F.min("_own.license").alias("_granted"))
    parts = F.split("_dir", "/")
    above = F.when(F.col("_dir") == "", F.array(F.lit(""))).otherwise(
        F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    )
    directories = files.select(F.col(path).alias("_at")).where("_at is not null").select(directory.alias("_dir")).distinct()
    nearest = (
        directories.select("_dir", F.explode(above).alias("_granting"))
        .join(granted, "_granting")
        .groupBy("_dir")
        .agg(F.max_by(F.struct("_granted", "_granting"), F.length("_granting")).alias("_near"))
    )
    placed = files.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_row"), F.col(path).alias("_at")).withColumn("_in", directory)
    return (
        placed.join(own, "_at", "left")
        .join(nearest, F.col("_in") == F.col("_dir"), "left")
        .select(
            "_row.*",
            F.coalesce("_own.license", "_near._granted").alias("license"),
            F.col("_own.similarity").alias("similarity"),
            F.when(F.col("_own").isNull(), F.col("_near._granting")).alias("inherited_from"),
        )
    )
