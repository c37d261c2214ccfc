"""License notices in documents, found by patience alignment with known texts.

A notice is aligned with a stretch of text in three steps: anchor on the words that are
unique in both, keep the longest run of anchors in rising order, and align the gaps
between them in the same way. The share of the notice's words that are matched is its
coverage. Reflowed, shortened or interrupted notices are found as well as exact ones.

Coverage alone doesn't tell one license from another whose notice differs in a word. So
the words that name a license and its version must all be matched, and no word that
names another one may stand beside or between them, unless "or" or "and" lists both.

Words are runs of letters and digits, in lower case; "v3" is read as "3". A text without enough of a
notice's words can't reach the coverage asked for and isn't aligned, which loses
nothing. Null and empty texts hold no notice, repeated rows are scanned each, and an empty
table gives no rows. Each occurrence is a row; where notices overlap, the one that matches
more words stays, then the one named first.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices to look for: the short lines that files carry, and the opening terms of common licenses.
#: Square brackets mark the words that name the license and its version.
NOTICES = {
    "Apache-2.0": "Licensed under the [Apache] License, Version [2.0].",
    "Apache-2.0-header": (
        'Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License."
    ),
    "Apache-2.0-short": "Licensed under [Apache 2.0].",
    "GPL-2.0-short": "Licensed under [GPLv2].",
    "GPL-3.0-short": "Licensed under [GPLv3].",
    "MIT-short": "Licensed under [MIT].",
    "MIT-0": "Released under the [MIT No Attribution] License.",
    "MIT-0-short": "Licensed under [MIT-0].",
    "MIT": "Released under the [MIT] License.",
    "MIT-text": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0].",
}

#: The conditions of the BSD licenses. All begin alike; a longer list holds all of a shorter one. The one with four
#: clauses is named by its own clause alone, since clause numbers stand between that and the last one.
_BSD_HEAD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer."
)
_BSD_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in "
    "the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All [advertising] materials mentioning features or use of this software must display the following acknowledgement: This product "
    "includes software developed by"
)
_BSD_ENDORSEMENT = (
    "the names of its contributors may be used to [endorse or promote] products derived from this software without specific prior written "
    "permission."
)
NOTICES |= {
    "BSD": _BSD_HEAD,
    "BSD-2-Clause": f"{_BSD_HEAD} {_BSD_BINARY}",
    "BSD-3-Clause": f"{_BSD_HEAD} {_BSD_BINARY} {_BSD_ENDORSEMENT}",
    "BSD-4-Clause": f"{_BSD_HEAD} {_BSD_BINARY} {_BSD_ADVERTISING} {_BSD_ENDORSEMENT}".replace("[endorse or promote]", "endorse or promote"),
}

#: What the parts of a Creative Commons license are called in full.
_TERMS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
for _parts in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
    _terms = "-".join(_TERMS[part] for part in _parts.split("-"))
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NOTICES[f"CC-{_parts}-{_version}"] = f"Licensed under [CC {_parts} {_version}]."
        NOTICES[f"CC-{_parts}-{_version}-name"] = f"[Creative Commons {_terms} {_version}]"
NOTICES["CC0-1.0"] = "[CC0 1.0] Universal"

#: Identifiers that files name their license by in an SPDX tag.
TAGS = (
    "0BSD", "AGPL-3.0", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0",
    "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MIT-0", "MPL-2.0", "Unlicense", "Zlib",
)
NOTICES |= {f"{name}-tag": f"[SPDX-License-Identifier: {name}]" for name in TAGS}


def _gnu_header(work: str, name: str, version: str) -> str:
    """The notice that files under a license of the GPL family carry."""
    return (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the [{name}] License as published by "
        f"the Free Software Foundation, either version [{version}] of the License, or (at your option) any later version. This {work} is "
        "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or "
        f"FITNESS FOR A PARTICULAR PURPOSE. See the {name} License for more details."
    )


def _gnu_grant(work: str, name: str, version: str) -> str:
    """The first sentence of that notice, which often stands alone."""
    return _gnu_header(work, name, version).partition(", or (at")[0]


def _gnu_text(name: str, version: str, date: str, opening: str) -> str:
    """The head of a full text of the GPL family, up to the first words that only this text has."""
    return (
        f"[{name}] LICENSE Version [{version}], {date} Free Software Foundation, Inc. Everyone is permitted to copy and distribute "
        f"verbatim copies of this license document, but changing it is not allowed. {opening}"
    )


_GNU = {
    "GPL-1.0": ("program", "GNU General Public", "1"),
    "GPL-2.0": ("program", "GNU General Public", "2"),
    "GPL-3.0": ("program", "GNU General Public", "3"),
    "LGPL-2.0": ("library", "GNU Library General Public", "2"),
    "LGPL-2.1": ("library", "GNU Lesser General Public", "2.1"),
    "LGPL-3.0": ("program", "GNU Lesser General Public", "3"),
    "AGPL-3.0": ("program", "GNU Affero General Public", "3"),
}
NOTICES |= {name: f"This work is licensed under the [{title}] License, version [{version}]." for name, (_, title, version) in _GNU.items()}
NOTICES |= {f"{name}-header": _gnu_header(*parts) for name, parts in _GNU.items()}
NOTICES |= {f"{name}-grant": _gnu_grant(*parts) for name, parts in _GNU.items()}
NOTICES |= {
    "GPL-1.0-text": _gnu_text("GNU General Public", "1", "February 1989", "Preamble The license agreements of most software companies"),
    "GPL-2.0-text": _gnu_text("GNU General Public", "2", "June 1991", "Preamble The licenses for most software are designed"),
    "GPL-3.0-text": _gnu_text("GNU General Public", "3", "29 June 2007", "Preamble The GNU General Public License is a free, copyleft license"),
    "LGPL-2.0-text": _gnu_text("GNU Library General Public", "2", "June 1991", "This is the first released version of the library GPL."),
    "LGPL-2.1-text": _gnu_text("GNU Lesser General Public", "2.1", "February 1999", "This is the first released version of the Lesser GPL."),
    "LGPL-3.0-text": _gnu_text("GNU Lesser General Public", "3", "29 June 2007", "This version of the GNU Lesser General Public License incorporates"),
    "AGPL-3.0-text": _gnu_text("GNU Affero General Public", "3", "19 November 2007", "Preamble The GNU Affero General Public License is a free, copyleft license"),
    "ISC-text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies."
    ),
}
#: Share of a notice's words that must be matched.
COVERAGE = 0.8

#: Words that name a license. Between the naming words of a notice they make it another license's, as does a version number.
NAMES = frozenset(
    "affero apache apsl artistic boost bsd cc0 cddl eclipse epl eupl gnu gpl agpl lgpl isc lesser library mit mozilla mpl nc nd sa zlib "
    "alike commercial derivatives noderivatives noderivs noncommercial sharealike".split()
)

_WORD = re.compile(r"(?:\bv(?=\d))?([^\W_]+)")


def naming_words(notice: str) -> list[int]:
    """Places of a notice's words that stand in square brackets."""
    starts = [m.start(1) for m in _WORD.finditer(notice)]
    return [k for k, at in enumerate(starts) if notice.rfind("[", 0, at) > notice.rfind("]", 0, at)]


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, given by rising first place, whose second places rise too."""
    tops: list[int] = []
    piles: list[int] = []
    back = [-1] * len(pairs)
    for k, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        back[k] = piles[pile - 1] if pile else -1
        tops[pile : pile + 1], piles[pile : pile + 1] = [place], [k]
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def align(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Matched word places ``(in text, in notice)``, both rising."""
    found: list[tuple[int, int]] = []
    work = [(0, len(text), 0, len(notice))]
    while work:
        low, high, first, last = work.pop()
        while low < high and first < last and text[low] == notice[first]:
            found.append((low, first))
            low, first = low + 1, first + 1
        while low < high and first < last and text[high - 1] == notice[last - 1]:
            high, last = high - 1, last - 1
            found.append((high, last))
        if low == high or first == last:
            continue
        here, there = Counter(text[low:high]), Counter(notice[first:last])
        places = {w: k for k, w in enumerate(notice[first:last], first) if there[w] == 1}
        anchors = rising([(k, places[w]) for k, w in enumerate(text[low:high], low) if here[w] == 1 and w in places])
        found += anchors
        if anchors:
            edges = [(low - 1, first - 1), *anchors, (high, last)]
            work += [(a + 1, b, c + 1, d) for (a, c), (b, d) in zip(edges, edges[1:])]
    return sorted(found)


def names_it(pairs: list[tuple[int, int]], naming: list[int], words: list[str], text: str) -> bool:
    """Whether matched places hold all ``naming`` words of a notice and no other license's name among them."""
    if not naming:
        return True
    at = {there: k for k, (_, there) in enumerate(pairs)}
    if any(there not in at for there in naming):
        return False
    first, last = at[naming[0]], at[naming[-1]]
    around = pairs[max(first - 1, 0) : last + 2]
    for (a, _), (b, _) in zip(around, around[1:]):
        between = words[a + 1 : b]
        if any(w in NAMES or (len(w) == 1 and w.isdigit()) for w in between) and not {"or", "and"} & set(between):
            return False
    # Version 2 isn't version 2.1.
    end = pairs[last][0]
    if words[end].isdigit() and end + 1 < len(words) and words[end + 1].isdigit() and words[end + 1] != "0":
        here, following = islice(_WORD.finditer(text), end, end + 2)
        return text[here.end() : following.start()] != "."
    return True


def find_notices(
    text: str, notices: dict[str, list[str]], coverage: float = COVERAGE, naming: dict[str, list[int]] | None = None
) -> list[tuple[str, float, int, int, int]]:
    """Notices in a text: ``(name, coverage, first word, last word, words matched)``, in order, none overlapping.

    A long text is aligned window by window, around each occurrence of the notice word
    that is rarest in it, so a repeated notice is found each time. ``naming`` has the
    places of each notice's words that can't be missing.
    """
    text = text.lower()
    words = _WORD.findall(text)
    held = set(words)
    found = []
    places: dict[str, list[int]] | None = None
    for name, notice in notices.items():
        named = (naming or {}).get(name, [])
        if any(notice[k] not in held for k in named) or sum(w in held for w in notice) < coverage * len(notice):
            continue
        if places is None:
            places = {w: [] for n in notices.values() for w in n}
            for k, w in enumerate(words):
                if w in places:
                    places[w].append(k)
        # A notice may lack some words: with more rare words tried than can be missing, one of them is there.
        missing = len(notice) - ceil(coverage * len(notice)) + 1
        rare = sorted({w for w in notice if places[w]}, key=lambda w: (len(places[w]), w))[:missing]
        if named:
            rare = [min((notice[k] for k in named), key=lambda w: (len(places[w]), w))]
        done = -1
        for at in sorted({k for w in rare for k in places[w]}):
            if at <= done:
                continue
            # Another license's line may stand close by: then only the words are read that this notice would take up.
            before, spare = notice.index(words[at]), len(notice) // 4
            wide = (at - int(1.25 * len(notice)), at + int(1.25 * len(notice)) + 1)
            close = ((at - before - spare, at - before + len(notice) + spare), (at - before, at - before + len(notice)))
            for low, high in (wide, *close) if named else (wide,):
                low = max(done + 1, low)
                pairs = [(low + a, b) for a, b in align(words[low : max(low, high)], notice)]
                if len(pairs) >= coverage * len(notice) and names_it(pairs, named, words, text):
                    done = pairs[-1][0]
                    found.append((name, len(pairs) / len(notice), pairs[0][0], done, len(pairs)))
                    break
    kept: list[tuple[str, float, int, int, int]] = []
    for row in sorted(found, key=lambda r: (-r[4], -r[1], r[0])):
        if all(row[3] < other[2] or row[2] > other[3] for other in kept):
            kept.append(row)
    return sorted(kept, key=lambda r: r[2])


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """All license notices of all documents: ``doc_id, license, coverage, first_word, last_word, matched_words``."""
    known = {name: _WORD.findall(text.lower()) for name, text in (notices or NOTICES).items()}
    naming = {name: naming_words(text.lower()) for name, text in (notices or NOTICES).items()}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, *row) for doc, text in zip(batch["doc_id"], batch["text"]) for row in find_notices(text, known, coverage, naming)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "first_word", "last_word", "matched_words"])

    schema = "doc_id string, license string, coverage double, first_word long, last_word long, matched_words long"
    texts = docs.where("text <> ''").select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return texts.mapInPandas(scan, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def licensed_documents(spark, sf_dir: str) -> DataFrame:
    """License notices in the ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
