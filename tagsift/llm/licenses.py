"""Finding licence notices in texts by comparing them with templates.

Texts and templates are reduced to lower-case words, and runs of words, wherever
lines break, are compared with templates by the Dice coefficient of their word pairs.
The coefficient can only reach the limit if most pairs of the template occur, so texts
without any of a few words per template are ruled out first, and runs are only tried
where enough of a template's pairs lie close together.  Long licences are also known by
their full texts: a text is compared with those of about its size as a whole.  Everything
here is a column expression.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsift.llm.tables import let

SIMILARITY = 0.8

# What a run of words that matches a template is described by.
RUNS = "array<struct<unlike:double,shortness:int,license:string,first:int,last:int>>"

_VERBATIM = ("Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it "
             "is not allowed.")
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,"
    " this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution. "
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
    "POSSIBILITY OF SUCH DAMAGE."
)

# Full texts of long licences, in files named by SPDX identifier.
FULL_TEXTS = Path(__file__).with_name("license_texts")

# What the AGPL 3 says where the GPL 3 has its section 13; apart from titles and preamble they are alike.
_AGPL_SECTION_13 = (
    "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of "
    "this License, if you modify the Program, your modified version must prominently offer all users interacting with "
    "it remotely through a computer network (if your version supports such interaction) an opportunity to receive the "
    "Corresponding Source of your version by providing access to the Corresponding Source from a network server at no "
    "charge, through some standard or customary means of facilitating copying of software. This Corresponding Source "
    "shall include the Corresponding Source for any work covered by version 3 of the GNU General Public License that "
    "is incorporated pursuant to the following paragraph. "
)

# Usual notices by SPDX identifier.  Short licences are given in full where no single paragraph tells
# them apart; long ones by the words that their full text opens with.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ "
        "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. "
        "<https://fsf.org/> " + _VERBATIM,
    ],
    "GPL-2.0-only": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc., "
        "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA " + _VERBATIM,
    ],
    "LGPL-3.0-only": [
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. "
        "<https://fsf.org/> " + _VERBATIM,
    ],
    "LGPL-2.1-only": [
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software "
        "Foundation, Inc. 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA " + _VERBATIM,
    ],
    "AGPL-3.0-only": [
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, "
        "Inc. <https://fsf.org/> " + _VERBATIM,
    ],
    "GPL-3.0-or-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-2.0-or-later": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        _BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission. "
        + _BSD_DISCLAIMER,
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that "
        "creates, contributes to the creation of, or owns Covered Software.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
}


def full_texts(folder: Path = FULL_TEXTS) -> dict[str, str]:
    """The full text of each long licence by SPDX identifier."""
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in sorted(folder.glob("*.txt"))}
    if gpl := texts.get("GPL-3.0-only"):
        before, _, rest = gpl.partition("  13. Use with the GNU Affero")
        after = rest.partition("  14. Revised Versions")[2]
        texts["AGPL-3.0-only"] = (f"{before}{_AGPL_SECTION_13}14. Revised Versions{after}"
                                  .replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC").replace("the GNU General", "the GNU Affero General"))
    return texts


def _plain(text: Column) -> Column:
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _pairs(template: str) -> list[str]:
    """Word pairs of ``template`` in order, with repeats."""
    words = "".join(c if c.isalnum() else " " for c in template.lower()).split()
    return [" ".join(p) for p in pairwise(words)]


def _telling_words(pairs: set[str], least: int) -> set[str]:
    """Words of which any text with ``least`` of ``pairs`` has one: fewer pairs than that do without them."""
    left, chosen = set(pairs), set()
    while len(left) >= least:
        # Longer words are rarer in other texts.
        count = Counter(w for p in left for w in set(p.split()))
        word = max(count, key=lambda w: (count[w] * max(len(w) - 3, 0.1) ** 2, w))
        chosen.add(word)
        left = {p for p in left if word not in p.split()}
    return chosen


def _runs(pairs: Column, hits: Column, name: str, template: list[str], similarity: float) -> Column:
    """Runs of ``pairs`` that match ``template``: the best one from each start, where its neighbours' aren't better.

    ``hits`` has the pairs that occur in any template, with their places.
    """
    size, known = len(template), sorted(set(template))
    ratio = (2 - similarity) / similarity
    least = max(1, math.ceil(len(known) / ratio - 1e-9))

    def longest_from(at: Column, start: Column, k: Column) -> Column:
        ends = F.transform(F.sequence(F.lit(least), F.lit(size)), lambda m: let(F.get(at, k + m - 1), lambda end: F.struct(
            (2.0 * m / (end - start + 1 + size)).alias("score"), end.alias("last"))))
        return F.when(F.get(at, k + least - 1) - start < ratio * size, let(F.array_max(ends), lambda e: F.struct(
            e.score.alias("score"), start.alias("first"), e["last"].alias("last"))))

    def peaks(best: Column) -> Column:
        return F.filter(best, lambda b, k: b.isNotNull() & (b.score >= F.coalesce(F.get(best, k - 1).score, F.lit(0.0)))
                        & (b.score >= F.coalesce(F.get(best, k + 1).score, F.lit(0.0))))

    def compared(b: Column) -> Column:
        run = F.array_distinct(F.slice(pairs, b.first + 1, b["last"] - b.first + 1))
        dice = let(run, lambda x: 2.0 * F.size(F.array_intersect(x, F.split(F.lit("\n".join(known)), "\n"))) / (F.size(x) + len(known)))
        return F.struct((-dice).alias("unlike"), (b.first - b["last"]).alias("shortness"), F.lit(name).alias("license"),
                        b.first.alias("first"), b["last"].alias("last"))

    places = F.transform(F.filter(hits, lambda h: h.pair.isin(known)), lambda h: h.at)
    best = let(places, lambda at: F.when(F.size(at) >= least, F.transform(at, lambda x, k: longest_from(at, x, k)))
               .otherwise(F.array()))
    return F.filter(F.transform(let(best, peaks), compared), lambda m: m.unlike <= -similarity)


def _full_copy(pairs: Column, licences: dict[str, str], similarity: float) -> Column:
    """The licence of ``licences`` that a text with these ``pairs`` is a copy of as a whole; null if none."""
    def compared(own: Column, name: str, known: list[str]) -> Column:
        # Sets that differ more in size can't be similar enough.
        alike = F.size(own).between(len(known) * similarity / (2 - similarity), len(known) * (2 - similarity) / similarity)
        shared = F.size(F.array_intersect(own, F.split(F.lit("\n".join(known)), "\n")))
        return F.when(alike, F.struct((2.0 * shared / (F.size(own) + len(known))).alias("similarity"), F.lit(name).alias("license")))

    known = {name: sorted(set(_pairs(text))) for name, text in licences.items()}
    best = let(F.array_distinct(pairs), lambda own: F.array_max(F.array(*[compared(own, name, p) for name, p in known.items() if p])))
    return let(best, lambda b: F.when(b.similarity >= similarity, b))


def _apart(matches: Column) -> Column:
    """The best of ``matches`` and all others that don't overlap a better one."""
    return F.aggregate(F.array_sort(matches), F.filter(matches, lambda m: F.lit(False)), lambda taken, m: F.when(
        F.exists(taken, lambda t: (t.first <= m["last"]) & (m.first <= t["last"])), taken).otherwise(F.array_append(taken, m)))


def _line_of(text: Column, word: Column) -> Column:
    """The line of ``text``, from 0, that holds its ``word``-th word."""
    sizes = F.transform(F.split(text, "\n"), lambda x: let(_plain(x), lambda p: F.when(p == "", 0).otherwise(F.size(F.split(p, " ")))))
    start = F.struct(F.lit(0).alias("line"), F.lit(0).alias("words"))
    return F.aggregate(sizes, start, lambda s, n: F.struct(
        (s.line + F.when(s.words + n <= word, 1).otherwise(0)).alias("line"), (s.words + n).alias("words"))).line


def license_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                    templates: dict[str, list[str]] | None = None, licences: dict[str, str] | None = None) -> DataFrame:
    """One row per licence notice in a text: ``doc_id``, ``line`` from 0, ``license``, ``similarity``.

    A notice may be part of a line or wrapped over several, with comment signs between;
    ``line`` is where it starts, or -1 if it is the whole of a text of several lines.  Of
    matches that overlap the most similar counts, then the longest, then the first
    by name.  A text that as a whole is a copy of one of ``licences`` (by default :func:`full_texts`)
    gives that one row, with line -1, whatever notices it holds; it must have the word "license".
    Null and empty texts, and texts of one word, match nothing.  Rows are handled one by one, so
    repeated rows give repeated notices; other columns are ignored.
    """
    licences = full_texts() if licences is None else licences
    known = [(name, _pairs(t)) for name, ts in (templates or TEMPLATES).items() for t in ts]
    known = [(name, p) for name, p in known if p]
    # Dice is at most 2 shared / (shared + template), which bounds what a match must share.
    telling = sorted(set().union(*[_telling_words(set(p), max(1, math.ceil(len(set(p)) * similarity / (2 - similarity) - 1e-9)))
                                   for _, p in known]))
    every = sorted({x for _, p in known for x in p})

    def may_match(plain: Column) -> Column:
        return F.exists(F.array(*[F.lit(f" {w} ") for w in [*telling, "license"]]), lambda w: F.contains(plain, w))

    def matches(pairs: Column) -> Column:
        hits = F.filter(F.transform(pairs, lambda x, i: F.when(x.isin(every), F.struct(x.alias("pair"), i.alias("at")))),
                        lambda h: h.isNotNull())
        found = let(hits, lambda h: F.flatten(F.array(*[_runs(pairs, h, name, p, similarity) for name, p in known])))
        return F.struct(let(found, _apart).alias("runs"), F.size(pairs).alias("n"))

    whole = docs.select(docs[f"`{doc_id}`"].alias("doc_id"), docs[f"`{text}`"].alias("text"))
    near = whole.where(let(F.concat(F.lit(" "), _plain(F.col("text")), F.lit(" ")), may_match))
    pairs = let(F.split(_plain(F.col("text")), " "), lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.concat_ws(" ", x, F.get(w, i + 1))))
    by_pairs = near.select("doc_id", "text", pairs.alias("pairs"))
    copies = _full_copy(F.col("pairs"), licences, similarity) if licences else F.lit(None).cast("struct<similarity:double,license:string>")
    compared = by_pairs.withColumn("copy", copies)
    none = F.struct(F.array().cast(RUNS).alias("runs"), F.size("pairs").alias("n"))
    found = compared.select("doc_id", "text", "copy", F.when(F.col("copy").isNull(), matches(F.col("pairs"))).otherwise(none).alias("found"))
    runs = found.select("doc_id", "text", "copy", "found.n", F.explode_outer("found.runs").alias("run")).where("copy is not null or run is not null")
    fills = F.contains("text", F.lit("\n")) & (F.col("run.first") == 0) & (F.col("run.last") == F.col("n") - 1)
    line = F.when(F.col("copy").isNotNull() | fills, -1).otherwise(_line_of(F.col("text"), F.col("run.first")))
    return runs.select("doc_id", line.alias("line"), F.coalesce("copy.license", "run.license").alias("license"),
                       F.coalesce("copy.similarity", -F.col("run.unlike")).alias("similarity"))
