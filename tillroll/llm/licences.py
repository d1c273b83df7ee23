"""Find known licences by the digest of a whole text.

Texts are brought to one form first: lower case, without copyright lines, punctuation
and line breaks, and with one spelling for words that licences spell differently. Their
digests are then joined with those of the known licences. Every run of whole lines that begins
like a known text and is as long as one is looked up, so a licence inside a longer text is found
too, however its lines are broken. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal, as in the licence matching guidelines of the SPDX project.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization",
    "authorised": "authorized", "merchantibility": "merchantability", "noninfringement": "non infringement",
    "percent": "per cent", "holder": "owner", "holders": "owners",
    "https": "http", "favour": "favor", "v2": "version 2", "v3": "version 3",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution. """
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. """
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""


def _gnu_header(program: str, name: str, version: str) -> str:
    """The first paragraph of the notice that the GNU licences ask for."""
    return f"""This {program} is free software; you can redistribute it and/or modify it under the terms of the GNU {name}
    as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later
    version."""


def _full_texts() -> list[tuple[str, str]]:
    """Licences from the files beside this module, each with and without what follows its terms."""
    found = []
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        found += [(path.stem, text), *([(path.stem, terms + end), (path.stem, terms)] if end else [])]
    return found


#: Texts and notices by licence id. More can be passed to ``find_licences``.
KNOWN = [
    ("MIT", _MIT),
    ("MIT", "MIT License " + _MIT),
    ("MIT", "The MIT License (MIT) " + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC),
    ("ISC", "ISC License " + _ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("BSD-2-Clause", _BSD_TERMS + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_NAMES + _BSD_WARRANTY),
    ("Apache-2.0", _APACHE_HEADER),
    ("MPL-2.0", _MPL_HEADER),
    ("GPL-2.0-or-later", _gnu_header("program", "General Public License", "2")),
    ("GPL-3.0-or-later", _gnu_header("program", "General Public License", "3")),
    ("LGPL-2.1-or-later", _gnu_header("library", "Lesser General Public License", "2.1")),
    *_full_texts(),
]

#: Every known text has one of these words, so texts without them need no digest.
MARKS = r"(?i)licen[cs]e|permission|permitted"
#: Words at the start of a known text by which its possible places are found.
FIRST_WORDS = 4


def _lines(text: Column) -> Column:
    """The words that are compared, with a line break or a space between two of them."""
    no_owner = F.regexp_replace(text, r"(?im)^[^\p{L}\p{N}(©\n]*(?:copyright\s*(?:\(c\)|©|[0-9])|\(c\)|©).*$", "")
    words = F.regexp_replace(F.lower(no_owner), r"[^\p{L}\p{N}\n]+", " ")
    words = F.btrim(F.regexp_replace(words, r" ?\n[ \n]*", "\n"), F.lit(" \n"))
    for spelling, usual in SPELLINGS.items():
        words = F.regexp_replace(words, rf"(?<![^ \n]){spelling}(?![^ \n])", usual)
    return words


def canonical(text: Column) -> Column:
    """The form in which licence texts are compared."""
    return F.translate(_lines(text), "\n", " ")


def find_licences(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``licence_of_whole`` and ``licences`` (ids, ascending).

    ``licence_of_whole`` is set if the document is nothing but a licence text; notices that this text
    quotes are then left out. ``known`` has ``licence`` and ``text``, by default KNOWN; each of its texts
    must hold one of MARKS. A null text has no licence. Repeated rows of one id all get what any of them holds.
    """
    spark = documents.sparkSession
    known = known if known is not None else spark.createDataFrame(KNOWN, "licence string, text string")
    forms = [(r["licence"], r["form"]) for r in known.select("licence", canonical(F.col("text")).alias("form")).distinct().collect()
             if r["form"]]
    texts = documents.select("doc_id", "text")
    digests = spark.createDataFrame(forms, "licence string, form string").select("licence", F.sha2("form", 256).alias("digest"))
    lengths = F.array(*map(F.lit, sorted({len(form) for _, form in forms}))).cast("array<int>")
    longest = {}
    for _, form in forms:
        start = "[ \\n]".join(form.split(" ")[:FIRST_WORDS])
        longest[start] = max(longest.get(start, 0), len(form))
    begun = "|".join(rf"{start}(?![^ \n])(?s:.{{0,{longest[start]}}})" for start in sorted(longest, key=longest.get, reverse=True))
    place = rf"(?<![^\n])(?=({begun}))"
    marked = texts.filter(F.col("text").rlike(MARKS)).select("doc_id", _lines(F.col("text")).alias("lines"))
    rests = marked.select("doc_id", F.length("lines").alias("size"), F.explode(F.array_distinct(
        F.regexp_extract_all("lines", F.lit(place), F.lit(1)))).alias("rest"))
    pieces = (rests.select("doc_id", "size", "rest", F.explode(lengths).alias("length"))
              .filter((F.length("rest") == F.col("length")) | (F.expr("substring(rest, length + 1, 1)") == "\n"))
              .select("doc_id", (F.col("size") == F.col("length")).alias("whole"),
                      F.sha2(F.translate(F.expr("substring(rest, 1, length)"), "\n", " "), 256).alias("digest")))
    found = pieces.join(F.broadcast(digests), "digest").groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence_of_whole"),
        F.array_sort(F.collect_set(F.when(F.col("whole"), F.col("licence")))).alias("of_whole"),
        F.array_sort(F.collect_set("licence")).alias("licences"))
    found = found.select("doc_id", "licence_of_whole",
                         F.when(F.size("of_whole") > 0, F.col("of_whole")).otherwise(F.col("licences")).alias("licences"))
    return (texts.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", "licence_of_whole", F.coalesce("licences", F.array().cast("array<string>")).alias("licences")))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each text of ``documents``."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
