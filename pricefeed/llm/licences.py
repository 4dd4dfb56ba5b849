"""Licences of files, from their own notices or the nearest directory above that has one.

A line of a file is compared with templates of licence notices by the cosine of
their TF-IDF vectors, with frequencies counted over the lines of all files. A line can only be
close enough to a template if it holds one of the template's heaviest terms: those
without which the rest can't reach the threshold. Only such lines are split into
terms and joined with the template weights. Longer notices and full licence texts
are compared in the same way with a file's opening comment and with a licence file as a
whole, long licences with the title in its first lines. A licence file speaks for its
directory, and files without a notice of their own take the licence of the
nearest ancestor. All work is done by built-in functions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.scratch import settled

#: Usual notices of licences in files and file headers.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
]
_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT "
    "HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
    "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission. "
)
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License as published by the "
    "Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed in the hope that "
    "it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
    "GNU {0}General Public License for more details. You should have received a copy of the GNU {0}General Public License along with this program. "
    "If not, see <https://www.gnu.org/licenses/>."
)
#: Full texts of short licences, usual headers of several lines, and titles of long licences.
TEXTS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
     "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
     "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
     "following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
     "Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
     "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
     "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE "
     "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
     "above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES "
     "WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY "
     "SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION "
     "OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("BSD-2-Clause", _TWO_CLAUSES + _DISCLAIMER),
    ("BSD-3-Clause", _TWO_CLAUSES + _THIRD_CLAUSE + _DISCLAIMER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You "
     "may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
     "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the "
     "License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
     "file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("GPL-3.0", _GNU.format("", 3)),
    ("GPL-2.0", _GNU.format("", 2)),
    ("LGPL-3.0", _GNU.format("Lesser ", 3)),
    ("AGPL-3.0", _GNU.format("Affero ", 3)),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation, Inc."),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
]
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"
_GAP = r"[^a-z0-9]+"
#: A comment that opens a file, and the first line after comments of single lines.
_COMMENT = r"(?s)^\s*(?:#![^\n]*\s+)?(/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3})"
_CODE = r"\n(?![ \t]*(?:#|//|--|;|%|\r?\n|\r?$))"


def _terms(text: str) -> list[str]:
    return [term for term in re.split(_GAP, text.lower()) if term]


def _split(line: Column) -> Column:
    return F.filter(F.split(F.lower(line), _GAP), lambda term: term != "")


def _blocks(path: Column, text: Column) -> Column:
    """The opening comment of a file; of a licence file its first lines and all of it."""
    comment = F.regexp_extract(text, _COMMENT, 1)
    opening = F.when(comment != "", comment).otherwise(F.split(F.concat(F.lit("\n"), text), _CODE, 2)[0])
    first = F.array_join(F.slice(F.filter(F.split(text, "\n"), lambda line: F.trim(line).rlike("[A-Za-z0-9]")), 1, 3), " ")
    return F.filter(F.when(path.rlike(LICENCE_FILE), F.array(first, text)).otherwise(F.array(opening)), lambda block: F.trim(block) != "")


def _notices(lines: DataFrame, templates: list[tuple[str, str]], idf: dict[str, float], unknown: float, close: float) -> DataFrame:
    """``file_id, path, best`` for each of ``lines`` that is close to a template."""
    spark = lines.sparkSession
    known = [(n, name, _terms(text)) for n, (name, text) in enumerate(templates)]
    weights, needed = [], set()
    for n, name, terms in known:
        vector = {term: terms.count(term) * idf[term] for term in terms}
        norm = math.sqrt(sum(w * w for w in vector.values())) or 1.0
        weights += [(n, name, term, w / norm, idf[term]) for term, w in vector.items()]
        rest = norm * norm
        for term, w in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
            if math.sqrt(max(rest, 0)) < close * norm:
                break
            needed.add(term)
            rest -= w * w
    table = F.broadcast(spark.createDataFrame(weights, "template int, licence string, term string, weight double, idf double"))
    idfs = F.create_map(*(F.lit(x) for term, value in idf.items() for x in (term, value)))

    gate = r"(?i)(?<![a-z0-9])(" + "|".join(sorted(needed)) + r")(?![a-z0-9])"
    key = ["hash", "check"]
    found = lines.where(F.col("line").rlike(gate)).withColumn("line", F.lower("line"))
    found = settled(found.select("file_id", "path", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("check"), _split(F.col("line")).alias("terms")))
    parts = found.dropDuplicates(key).select(*key, F.explode("terms").alias("term")).groupBy(*key, "term").count()
    parts = parts.withColumn("value", F.col("count") * F.coalesce(idfs[F.col("term")], F.lit(unknown)))
    norms = parts.groupBy(*key).agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    scores = parts.join(table, "term").groupBy(*key, "template", "licence").agg(F.sum(F.col("value") * F.col("weight")).alias("dot"))
    scores = scores.join(norms, key).select(*key, "licence", F.round(F.col("dot") / F.col("norm"), 9).alias("similarity")).where(f"similarity >= {close}")
    best = scores.groupBy(*key).agg(F.min(F.struct((-F.col("similarity")).alias("minus"), "licence")).alias("best"))
    return found.join(best, key).select("file_id", "path", "best")


def file_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, texts: list[tuple[str, str]] = TEXTS, close: float = 0.7) -> DataFrame:
    """``file_id, path, licence, similarity, licensed_by``: one row for each row of ``files``.

    ``files`` has ``file_id``, ``path`` with ``/`` between directories, and ``text``.
    ``similarity`` is the cosine of the best line or block, ``close`` or more; ties go to the
    first licence by name. ``licensed_by`` is the path of the file that holds the
    notice: the file itself or the licence file that it inherits from. Files
    without either have nulls; so do those with a null path and no notice.
    """
    vocabulary = sorted({term for _, text in [*templates, *texts] for term in _terms(text)})
    lines = files.select("file_id", "path", F.explode(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")).alias("line"))
    wanted = F.array(*map(F.lit, vocabulary))
    counts = lines.select(F.explode(F.array_append(F.array_intersect(_split(F.col("line")), wanted), F.lit(""))).alias("term")).groupBy("term").count()
    seen = {row["term"]: row["count"] for row in counts.collect()}
    idf = {term: math.log((2 + seen.get("", 0)) / (1 + seen.get(term, 0))) for term in vocabulary}
    unknown = math.log(2 + seen.get("", 0))

    blocks = files.select("file_id", "path", F.explode(_blocks(F.coalesce("path", F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit("")))).alias("line"))
    notices = _notices(lines, templates, idf, unknown, close).union(_notices(blocks, texts, idf, unknown, close))
    own = settled(notices.groupBy("file_id", "path").agg(F.min("best").alias("best")))

    folder = F.regexp_replace("path", r"[^/]*$", "")
    spoken = own.where(F.col("path").rlike(LICENCE_FILE)).select(folder.alias("above"), "path", "best")
    spoken = spoken.groupBy("above").agg(F.min(F.struct("best.minus", "best.licence", "path")).alias("from"))
    folders = files.select(folder.alias("folder")).where("folder is not null").distinct()
    steps = F.split("folder", "/")
    above = folders.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(steps) - 1))).withColumn(
        "above", F.when(F.col("depth") == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/"), F.lit("/")))
    )
    inherited = above.join(spoken, "above").groupBy("folder").agg(F.max_by("from", "depth").alias("from"))
    rows = files.select("file_id", "path", folder.alias("folder"))
    same = rows.file_id.eqNullSafe(own.file_id) & rows.path.eqNullSafe(own.path)
    return rows.join(own, same, "left").select(rows.file_id, rows.path, "folder", "best").join(inherited, "folder", "left").select(
        "file_id", "path", F.coalesce("best.licence", "from.licence").alias("licence"),
        (-F.coalesce("best.minus", "from.minus")).alias("similarity"),
        F.when(F.col("best").isNotNull(), F.col("path")).otherwise(F.col("from.path")).alias("licensed_by"),
    )
