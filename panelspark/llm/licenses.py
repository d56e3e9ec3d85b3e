"""License notices in documents, found by patience alignment with known wordings.

Words that occur exactly once in both the notice and the text are anchors; the longest increasing run of
anchors fixes the alignment, and the gaps between anchors are aligned in the same way. The share of
the notice's words that find a partner is its coverage, so re-wrapped or slightly edited notices count. Words that
tell licenses apart, such as names and versions, must be there, and none of another license between them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Licenses that notices name: SPDX identifier and name. Words in brackets must be there.
NAMED = (
    ("MIT", "[MIT] License"),
    ("ISC", "[ISC] License"),
    ("Zlib", "[zlib] License"),
    ("BSD-2-Clause", "[BSD] [2-Clause] License"),
    ("BSD-3-Clause", "[BSD] [3-Clause] License"),
    ("Apache-1.1", "[Apache] License, Version [1.1]"),
    ("Apache-2.0", "[Apache] License, Version [2.0]"),
    ("BSL-1.0", "[Boost] Software License, Version [1.0]"),
    ("EPL-1.0", "[Eclipse] Public License, Version [1.0]"),
    ("EPL-2.0", "[Eclipse] Public License, Version [2.0]"),
    ("MPL-1.1", "[Mozilla] Public License, Version [1.1]"),
    ("MPL-2.0", "[Mozilla] Public License, Version [2.0]"),
    ("GPL-2.0", "[GNU] [General] Public License, version [2]"),
    ("GPL-3.0", "[GNU] [General] Public License, version [3]"),
    ("LGPL-2.1", "[GNU] [Lesser] General Public License, version [2.1]"),
    ("LGPL-3.0", "[GNU] [Lesser] General Public License, version [3]"),
    ("AGPL-3.0", "[GNU] [Affero] General Public License, version [3]"),
)
# Terms of Creative Commons licenses, short and in full, and their versions.
CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
# Passages that licenses or their notices consist of. SPDX doesn't list identifiers that begin with LicenseRef.
PASSAGES = (
    ("Apache-2.0", "Licensed under the [Apache] License, Version [2.0] (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("LicenseRef-All-Rights-Reserved", "[All] [rights] [reserved]."),
    *(
        (f"{short}GPL-{version}.0", f"it under the terms of the GNU {name}General Public License as published by the Free Software Foundation, either version [{version}] of the License, or (at your option) any later version.")
        for short, name, version in (("", "", 2), ("", "", 3), ("L", "[Lesser] ", 3), ("A", "[Affero] ", 3))
    ),
)

#: Wordings of license notices by license.
NOTICES = (
    *((license, f"Licensed under the {name}") for license, name in NAMED),
    *((f"CC-{terms}-{version}", f"Licensed under [CC] [{terms}] [{version}]") for terms, _ in CREATIVE_COMMONS for version in CREATIVE_COMMONS_VERSIONS),
    *((f"CC-{terms}-{version}", f"Licensed under a [Creative] [Commons] [{name}] [{version}] International License") for terms, name in CREATIVE_COMMONS for version in CREATIVE_COMMONS_VERSIONS),
    *PASSAGES,
)

FOUND = "doc_id long, license string, notice int, coverage double, first_char long, last_char long"
_WORD = re.compile(r"\w+(?:[.-]\w+)*")


@dataclass
class Notice:
    """A wording's words in lower case, the places of those that must be there, and how many others may lack."""

    words: list[str]
    required: list[int]
    spare: int

    @classmethod
    def of(cls, wording: str, min_coverage: float) -> Notice:
        spans = [m.span() for m in _WORD.finditer(wording)]
        words = [wording[a:b].lower() for a, b in spans]
        return cls(words, [i for i, (a, _) in enumerate(spans) if wording[:a].endswith("[")], spare_words(words, min_coverage))

    def telling(self) -> set[str]:
        """Words of which a text with this notice holds at least one: a required one, or one more than may lack."""
        if self.required:
            return {max((self.words[i] for i in self.required), key=len)}
        return set(sorted(self.words, key=len)[-self.spare - 1 :])


def patience(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions where equal words of a and b are aligned, ascending in both."""
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = longest_increasing([(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place])
        pairs += anchors
        if anchors:
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges[:-1], edges[1:], strict=True) if i + 1 < k and j + 1 < m]
    return sorted(pairs)


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, given by ascending first position, whose second positions ascend too."""
    tops, last, before = [], [], {}
    for pair in pairs:
        pile = bisect_left(tops, pair[1])
        before[pair] = last[pile - 1] if pile else None
        tops[pile : pile + 1], last[pile : pile + 1] = [pair[1]], [pair]
    run, pair = [], last[-1] if last else None
    while pair:
        run.append(pair)
        pair = before[pair]
    return run[::-1]


def spare_words(notice: list[str], min_coverage: float) -> int:
    """How many words of a notice a passage may lack; products such as 0.07 * 100 may lie just above a whole number."""
    return len(notice) - ceil(min_coverage * len(notice) - 1e-9)


def find_notices(text: str, notices: list[Notice], deciding: set[str]) -> list[tuple[int, float, int, int]]:
    """Notices of which one passage of the text covers enough: (notice, coverage, first and last character).

    Passages are tried around each occurrence of a required word, or of the words that are rarest in the text, so a
    long text costs no more than its passages. Of notices that share words of the text, the one with most words counts. Between required
    words there may be none of the ``deciding`` ones.
    """
    spans = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    places = defaultdict(list)
    for i, w in enumerate(words):
        places[w].append(i)
    found = []
    for number, notice in enumerate(notices):
        own, spare = notice.words, notice.spare
        required = [own[i] for i in notice.required]
        if not all(w in places for w in required) or sum(w in places for w in own) < len(own) - spare:
            continue
        # at least one of these stands in every passage that reaches the coverage
        rare = sorted(required or {w for w in own if w in places}, key=lambda w: len(places[w]))[: 1 if required else spare + 1]
        done = -1
        for i in sorted({i for w in rare for i in places[w]}):
            if i <= done:
                continue
            start = max(done + 1, i - len(own) - 2)
            pairs = patience(own, words[start : i + len(own) + 2])
            partner = dict(pairs)
            if len(pairs) < len(own) - spare or not all(k in partner for k in notice.required):
                continue
            if notice.required:
                between = range(partner[notice.required[0]] + 1, partner[notice.required[-1]])
                if any(words[start + k] in deciding for k in set(between) - set(partner.values())):
                    continue
            first, last = start + pairs[0][1], start + pairs[-1][1]
            found.append((len(pairs), number, len(pairs) / len(own), first, last))
            done = last
    best: list[tuple[int, float, int, int]] = []
    for _, number, coverage, first, last in sorted(found, key=lambda f: (-f[0], -f[2], f[1])):
        if all(last < a or first > b for _, _, a, b in best):
            best.append((number, coverage, first, last))
    return [(number, coverage, spans[first][0], spans[last][1]) for number, coverage, first, last in sorted(best, key=lambda f: f[2])]


def deciding_words(notices: list[Notice]) -> set[str]:
    """Words that tell licenses apart, and their parts."""
    return {part for n in notices for i in n.required for part in (n.words[i], *n.words[i].split("-"))}


def license_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, min_coverage: float = 0.8) -> DataFrame:
    """Every license notice in the texts, with the part of the wording found and where it stands.

    ``notice`` is the wording's number in ``notices``, where brackets mark the words that must be there; a text can hold
    several. A notice that names no known license and version gives no row. Texts
    that are NULL, empty or without a notice give no row; repeated rows are searched each. Other
    columns are ignored.
    """
    work = partial(_search, notices=notices, min_coverage=min_coverage)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, FOUND)


def _search(batches: Iterator[pa.RecordBatch], notices: tuple[tuple[str, str], ...], min_coverage: float) -> Iterator[pa.RecordBatch]:
    known = [Notice.of(wording, min_coverage) for _, wording in notices]
    telling = set().union(*(n.telling() for n in known))
    deciding = deciding_words(known)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            lowered = (text or "").lower()
            if any(w in lowered for w in telling):
                rows += [(doc_id, notices[n][0], n, c, a, b) for n, c, a, b in find_notices(text, known, deciding)]
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        types = [pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "license", "notice", "coverage", "first_char", "last_char"])
