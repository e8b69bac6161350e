"""Find licence texts and notices in documents.

A document's lines, its passages between blank lines and its whole text are compared with
licence templates by the Dice coefficient of their sets of word bigrams.  Texts can only reach
a given coefficient if they have about equally many bigrams, so a unit meets just the templates
whose admissible numbers of bigrams include its own: an equality join with the small template table.

Notices inside longer lines, or wrapped and followed by other text, are compared too: as stretches of a
template's length, placed where one of its rarer bigrams occurs.  Enough of them are looked for that
a stretch without any can't reach the coefficient.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_NOTICE = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: Licence and text.  A licence can have several templates: its full text and the notices that refer to it.
TEMPLATES = [
    ("MIT", f"{_GRANT} {_NOTICE} {_WARRANTY}"),
    ("MIT", _GRANT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_NAMES} {_BSD_WARRANTY}"),
    ("BSD-2-Clause", f"{_BSD_GRANT} {_BSD_WARRANTY}"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    # The headings of long licences stand for their full texts.
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, "
        "AND DISTRIBUTION",
    ),
]


def words(text: Column) -> Column:
    """The text's words in lower case, without punctuation."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once for an expression that uses it several times."""
    return F.transform(F.array(value), use)[0]


def _pairs(w: Column) -> Column:
    return F.transform(F.slice(w, 2, F.size(w)), lambda b, i: F.xxhash64(F.get(w, i), b))


def bigrams(words: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words."""
    return F.array_distinct(_let(words, _pairs))


def template_sizes(spark: SparkSession, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """One row per template and number of bigrams that a text may have to reach the coefficient ``least`` with it."""
    table = spark.createDataFrame([(i, *x) for i, x in enumerate(templates)], "template int, license string, wording string")
    table = table.select("template", "license", bigrams(words(F.col("wording"))).alias("known"))
    n, most = F.size("known"), (2 - least) / least
    low, high = F.ceil(n / most - 1e-6).cast("int"), F.floor(n * most + 1e-6).cast("int")  # rounding must not exclude a bound
    return table.where(n > 0).select("*", F.explode(F.sequence(low, high)).alias("n_bigrams"))


def anchors(spark: SparkSession, templates: list[tuple[str, str]], least: float) -> list[tuple[int, int, int]]:
    """The bigrams to look for: hash, position in the template, and the template's number of words.

    A text that reaches the coefficient ``least`` lacks fewer of a template's bigrams than are taken
    from each.  Those with the most letters are taken, as long words are rare.
    """
    table = spark.createDataFrame([(i, x[1]) for i, x in enumerate(templates)], "template int, wording string")
    found = table.select("template", words(F.col("wording")).alias("w")).select("template", F.size("w").alias("n"), "w", F.posexplode(_pairs(F.col("w"))))
    letters = F.length(F.get("w", F.col("pos"))) + F.length(F.get("w", F.col("pos") + 1))
    first = found.groupBy("template", "n", F.col("col").alias("hash")).agg(F.min("pos").alias("pos"), F.max(letters).alias("letters"))
    each = Window.partitionBy("template")
    ranked = first.withColumns({"rank": F.row_number().over(each.orderBy(F.desc("letters"), "pos")), "known": F.count("*").over(each)})
    lacking = F.floor(F.col("known") * (1 - least / (2 - least)) + 1e-6)
    return [(r.hash, r.pos, r.n) for r in ranked.where(F.col("rank") <= lacking + 1).orderBy("template", "rank").collect()]


def _stretches(text: Column, found: list[tuple[int, int, int]]) -> Column:
    """Stretches of words around anchors, as parts with the position of their first word and their line, if it is one."""
    places: dict[int, set[tuple[int, int]]] = {}
    for name, position, n in found:
        places.setdefault(name, set()).add((position, n))
    names = F.array(*(F.lit(x).cast("long") for x in places))
    sizes = F.array(*(F.array(*(F.struct(F.lit(at).alias("at"), F.lit(n).alias("n")) for at, n in sorted(x))) for x in places.values()))

    def starts(pairs: Column) -> Column:
        hits = F.filter(F.transform(pairs, lambda x, i: F.struct(F.array_position(names, x).alias("name"), i.alias("i"))), lambda x: x["name"] > 0)
        around = lambda x: F.transform(
            F.get(sizes, (x["name"] - 1).cast("int")), lambda a: F.struct(F.greatest(x["i"] - a["at"], F.lit(0)).alias("start"), a["n"].alias("n"))
        )
        return F.when(F.arrays_overlap(pairs, names), F.array_distinct(F.flatten(F.transform(hits, around))))

    def part(w: Column, lines: Column, x: Column) -> Column:
        first, last = F.get(lines, x["start"]), F.get(lines, F.least(x["start"] + x["n"], F.size(w)) - 1)
        found = bigrams(F.slice(w, x["start"] + 1, x["n"]))
        return F.struct(F.lit("notice").alias("unit"), (x["start"] + 1).alias("position"), F.when(first == last, first).alias("line"), found.alias("found"))

    # The line of each word, only for texts with anchors.
    lines = F.flatten(F.transform(F.split(text, r"\n"), lambda x, i: F.transform(F.filter(words(x), lambda y: y != ""), lambda _: i + 1)))
    parts = lambda w, found: F.when(found.isNotNull(), _let(lines, lambda y: F.transform(found, lambda x: part(w, y, x))))
    none = F.array().cast("array<struct<unit:string,position:int,line:int,found:array<bigint>>>")
    return F.coalesce(_let(words(text), lambda w: _let(_let(_pairs(w), starts), lambda found: parts(w, found))), none)


def _parts(unit: str, found: Column) -> Column:
    """Bigrams of a text's parts with their kind and position, in one array so that the text is split once."""
    line = lambda i: (i + 1 if unit == "line" else F.lit(None).cast("int")).alias("line")
    part = lambda x, i: F.struct(F.lit(unit).alias("unit"), (i + 1).alias("position"), line(i), bigrams(words(x)).alias("found"))
    return F.transform(found, part)


def _if(condition: Column, parts: Column) -> Column:
    return F.when(condition, parts).otherwise(F.slice(parts, 1, 0))


def scan(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    least: float = 0.9,
    templates: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """Every line, passage and text that matches a licence, and every notice anywhere in a text, with its best template.

    Columns: the key, ``unit`` (line, passage, text or notice), ``position`` (from 1; of a notice, that
    of its first word), ``license``, ``template`` (its index in ``templates``) and ``dice``.  A notice
    in a line that matches as a whole is not repeated; a wrapped one can be a passage, too.  Of overlapping
    notices the best is kept.  Ties go to the earlier template, then to the earlier position.  Null and empty texts and units of a single word match
    nothing; rows with equal keys give one match for each unit and position.
    """
    whole, templates = F.coalesce(F.col(text), F.lit("")), templates or TEMPLATES
    units = docs.select(
        F.col(key),
        F.xxhash64(whole).alias("of"),
        F.explode(
            F.concat(
                _parts("line", F.split(whole, r"\n")),
                _if(whole.rlike(r"\n[ \t\r]*\n"), _parts("passage", F.split(whole, r"\n[ \t\r]*\n"))),
                _if(whole.contains("\n"), _parts("text", F.array(whole))),
                _stretches(whole, anchors(docs.sparkSession, templates, least)),
            )
        ).alias("part"),
    ).select(key, "of", "part.*", F.size("part.found").alias("n_bigrams"))
    sizes = template_sizes(docs.sparkSession, templates, least)
    dice = 2 * F.size(F.array_intersect("found", "known")) / (F.size("found") + F.size("known"))
    matches = units.join(F.broadcast(sizes), "n_bigrams").withColumn("dice", dice).where(F.col("dice") >= least)
    # Notices that overlap form a group; every other unit is a group of its own.
    order = Window.partitionBy(key, "of", "unit").orderBy("position")
    end = F.max(F.col("position") + F.col("n_bigrams")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when((F.col("unit") != "notice") | end.isNull() | (F.col("position") > end), F.col("position"))
    group = F.when(F.col("unit") == "notice", F.max("begins").over(order)).otherwise(F.col("position"))
    grouped = matches.withColumn("begins", begins).withColumn("group", group)
    best = F.max_by(F.struct("position", "line", "license", "template", "dice"), F.struct("dice", -F.col("template"), -F.col("position")))
    found = grouped.groupBy(key, "of", "unit", "group").agg(best.alias("best")).select(key, "of", "unit", "best.*")
    whole_line = F.max(F.col("unit") == "line").over(Window.partitionBy(key, "of", "line"))
    found = found.withColumn("whole_line", whole_line).where((F.col("unit") != "notice") | F.col("line").isNull() | ~F.col("whole_line"))
    return found.dropDuplicates([key, "unit", "position"]).select(key, "unit", "position", "license", "template", "dice")


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in all documents, at a Dice coefficient of 0.9 or more."""
    return scan(spark.read.parquet(f"{folder}/documents.parquet"))
