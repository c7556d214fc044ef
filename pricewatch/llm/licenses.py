"""Find license notices in texts by patience alignment with templates.

Words that occur once in both the template and a part of the text are anchors.  The
longest series of anchors that rises in both is kept, and the gaps between anchors
are aligned in the same way, down to words next to an anchor.  A notice is reported
if the aligned words cover at least ``COVERAGE`` of the template, so other version
numbers, punctuation, line breaks and small edits do not hide it.  The words that name
the license must be among them, each next to another aligned word, so a notice of one
license does not pass for that of another.  Where notices overlap, the one with most
aligned words counts.

Alignment starts only where enough of a template's longer words stand together.
Every text is searched whole.  Null and empty texts hold no notice; repeated
notices are reported each; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewatch.llm.tables import map_arrow, with_fields
from pricewatch.llm.words import ALNUM, LOWER, words

COVERAGE = 0.7

#: Short names by license family.
NAMES = {
    "0BSD": ["0BSD", "Zero-Clause BSD"],
    "AGPL": ["AGPL", "AGPLv3", "GNU AGPL", "GNU Affero General Public"],
    "Apache": ["Apache", "Apache Software"],
    "Artistic": ["Artistic"],
    "BSD": ["BSD"],
    "BSL": ["BSL", "Boost Software"],
    "CC0": ["CC0", "Creative Commons Zero"],
    "CDDL": ["CDDL", "Common Development and Distribution"],
    "EPL": ["EPL", "Eclipse Public"],
    "EUPL": ["EUPL", "European Union Public"],
    "GFDL": ["GFDL", "GNU Free Documentation"],
    "GPL": ["GPL", "GPLv2", "GPLv3", "GNU GPL", "GNU General Public"],
    "ISC": ["ISC"],
    "LGPL": ["LGPL", "LGPLv2", "LGPLv3", "GNU LGPL", "GNU Lesser General Public", "GNU Library General Public"],
    "MIT": ["MIT"],
    "MPL": ["MPL", "Mozilla Public"],
    "OFL": ["OFL", "SIL Open Font"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL"],
    "Zlib": ["Zlib"],
}
NAME_FORMS = ["Released under the *{}* License.", "Licensed under *{}*.", "SPDX-License-Identifier: *{}*",
              "This work is licensed under the *{}* License, version 3."]

#: Terms of the Creative Commons licenses after "Attribution", in the spellings of their versions.
CC_TERMS = {"NC": ["NonCommercial", "Non-Commercial"], "ND": ["NoDerivatives", "NoDerivs", "No Derivative Works"], "SA": ["ShareAlike", "Share Alike"]}
CC_FORMS = ["This work is licensed under a *Creative Commons {}* 4.0 International License.",
            "the terms and conditions of this *Creative Commons {}* 4.0 International Public License"]

#: Standard headers and telling sentences of license texts, one a line, with the words that name the license between asterisks.
SENTENCES = {
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for *any purpose with or without fee* is hereby granted.",
    "AGPL": "This program is free software: you can redistribute it and/or modify it under the terms of the *GNU Affero General Public* License "
            "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.\n"
            "The *GNU Affero General Public* License is a free, copyleft license for software and other kinds of works",
    "Apache": "Licensed under the *Apache* License, Version 2.0.\n"
              "*Apache* License Version 2.0, January 2004",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "BSL": "Distributed under the *Boost Software* License, Version 1.0.\n"
           "Permission is hereby granted, free of charge, to any person or *organization* obtaining a copy of the software and accompanying "
           "documentation covered by this license to use, reproduce, display, distribute, execute, and transmit the Software",
    "CC0": "To the extent possible under law, the author has *waived* all copyright and related or neighboring rights to this work.\n"
           "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally *waives*, abandons, and surrenders all of "
           "Affirmer's Copyright and Related Rights",
    "CDDL": "The contents of this file are subject to the terms of the *Common Development and Distribution* License",
    "EPL": "This program and the accompanying materials are made available under the terms of the *Eclipse Public* License 2.0\n"
           "The accompanying program is provided under the terms of this *Eclipse Public* License",
    "GFDL": "Permission is granted to copy, distribute and/or modify this document under the terms of the *GNU Free Documentation* License",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the *GNU General Public* License "
           "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.\n"
           "The *GNU General Public* License is a free, copyleft license for software and other kinds of works",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
           "that the above copyright notice and this permission notice *appear in all copies*.",
    "LGPL": "This library is free software; you can redistribute it and/or modify it under the terms of the *GNU Lesser General Public* License "
            "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.\n"
            "This version of the *GNU Lesser General Public* License incorporates the terms and conditions of version 3 of the GNU General Public License",
    "MIT notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files, to *deal* in the Software without restriction",
    "MPL": "This Source Code Form is subject to the terms of the *Mozilla Public* License, v. 2.0.",
    "OFL": "This Font Software is licensed under the *SIL Open Font* License, Version 1.1.",
    "Unlicense": "This is free and *unencumbered* software released into the public domain.",
    "WTFPL": "Everyone is permitted to copy and distribute verbatim or *modified* copies of this license document, and changing it is allowed "
             "as long as the name is changed.",
    "Zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to *alter* it and "
            "redistribute it freely, subject to the following restrictions",
}


def _creative_commons() -> dict[str, list[str]]:
    """Notices of the six Creative Commons licenses that ask for attribution."""
    found = {}
    for terms in ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND")):
        short = "-".join(["CC BY", *terms])
        spelled = ["-".join(["Attribution", *x]) for x in product(*(CC_TERMS[t] for t in terms))]
        found[short.replace(" ", "-")] = [f"Licensed under *{short}* 4.0.", *(form.format(short) for form in NAME_FORMS[:3]),
                                          *(form.format(x) for x in spelled for form in CC_FORMS)]
    return found


#: All notices by license family, one a line.
TEMPLATES = {name: "\n".join(lines) for name, lines in _creative_commons().items()}
for _family in sorted({*NAMES, *SENTENCES}):
    TEMPLATES[_family] = "\n".join([*SENTENCES.get(_family, "").splitlines(),
                                    *(form.format(name) for name in NAMES.get(_family, []) for form in NAME_FORMS)])


def rising(values: list[int]) -> list[int]:
    """Indexes of a longest rising series (patience sorting)."""
    tops: list[int] = []
    piles: list[int] = []
    before = [-1] * len(values)
    for i, v in enumerate(values):
        k = bisect_left(tops, v)
        before[i] = piles[k - 1] if k else -1
        tops[k:k + 1], piles[k:k + 1] = [v], [i]
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(a: list[int], b: list[int], i: int, m: int, j: int, n: int) -> list[tuple[int, int]]:
    """Pairs of equal words of a[i:m] and b[j:n], rising in both."""
    ends: list[tuple[int, int]] = []
    while i < m and j < n and a[i] == b[j]:
        ends.append((i, j))
        i, j = i + 1, j + 1
    while i < m and j < n and a[m - 1] == b[n - 1]:
        m, n = m - 1, n - 1
        ends.append((m, n))
    once = {w for w, k in Counter(a[i:m]).items() if k == 1}
    there = Counter(b[j:n])
    place = {b[y]: y for y in range(j, n) if there[b[y]] == 1}
    anchors = [(x, place[a[x]]) for x in range(i, m) if a[x] in once and a[x] in place]
    anchors = [anchors[k] for k in rising([y for _, y in anchors])]
    for (x, y), (u, v) in zip([(i - 1, j - 1), *anchors], [*anchors, (m, n)], strict=True) if anchors else ():
        ends += align(a, b, x + 1, u, y + 1, v)
    return sorted(ends + anchors)


class Templates:
    """Templates as word hashes, with the longer and the naming words that give them away."""

    def __init__(self, texts: dict[str, str]):
        lines = [(name, line) for name in sorted(texts) for line in texts[name].splitlines()]
        self.names = [name for name, _ in lines]
        self.words, self.named, keys = [], [], []
        for _, line in lines:
            w = next(words(pa.array(line.split("*")), ALNUM, LOWER))
            named = w.doc() % 2 == 1
            size = w.end - w.start
            self.words.append(w.hash.tolist())
            self.named.append(np.flatnonzero(named).tolist())
            keys.append(w.hash[(size >= min(3, size.max())) | named])
        self.all = np.unique(np.concatenate(keys))
        # how many words may be absent decides how many keys must be there
        absent = np.array([int(len(w) * (1 - COVERAGE) + 1e-9) for w in self.words])
        self.needs = np.maximum([len(k) for k in keys] - absent, 1)
        self.keys = np.stack([np.isin(self.all, k) for k in keys])
        self.naming = np.stack([np.isin(self.all, np.array(w, np.uint64)[n]) for w, n in zip(self.words, self.named, strict=True)])
        self.kinds = np.maximum(self.keys.sum(1) - absent, 1)

    def find(self, hashes: np.ndarray) -> list[tuple[int, int, int, float]]:
        """(start, end, template, coverage) of the notices in one document's words."""
        place = np.minimum(np.searchsorted(self.all, hashes), len(self.all) - 1)
        marked = np.flatnonzero(self.all[place] == hashes)
        place = place[marked]
        there = np.zeros(len(self.all), bool)
        there[place] = True
        found = []
        for t in np.flatnonzero(((self.keys & there).sum(1) >= self.kinds) & ~(self.naming & ~there).any(1)):
            template, named, need = self.words[t], self.named[t], int(self.needs[t])
            at, reach = marked[self.keys[t, place]], len(template) + 3
            if len(at) < need:
                continue
            starts = at[:len(at) - need + 1][at[need - 1:] - at[:len(at) - need + 1] < reach]
            for k in np.flatnonzero(self.naming[t]):
                own = np.append(marked[place == k], len(hashes) + reach)
                starts = starts[own[np.searchsorted(own, starts - 3)] < starts + reach]
            after = 0
            for p in starts.tolist():
                if p < after:
                    continue
                first = max(after, p - 3)
                part = hashes[first:p + reach].tolist()
                pairs = align(template, part, 0, len(template), 0, len(part))
                if len(pairs) < COVERAGE * len(template):
                    continue
                other = dict(pairs)
                if all(x in other and (other.get(x - 1) == other[x] - 1 or other.get(x + 1) == other[x] + 1) for x in named):
                    after = first + pairs[-1][1] + 1
                    found.append((-len(pairs), first + pairs[0][1], after, int(t)))
        best: list[tuple[int, int, int, float]] = []
        for n, start, end, t in sorted(found):
            if all(end <= b[0] or start >= b[1] for b in best):
                best.append((start, end, t, -n / len(self.words[t])))
        return sorted(best)


def find_notices(docs: DataFrame, templates: dict[str, str] | None = None, text_col: str = "text") -> DataFrame:
    """Columns of ``docs`` with ``licenses``: license, start and end (in words) and coverage of each notice, in order."""
    docs = docs.drop("licenses")
    columns = docs.columns
    schema = with_fields(docs, "licenses array<struct<license:string,start:int,end:int,coverage:double>>")
    names, known = schema.names, Templates(templates or TEMPLATES)
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("coverage", pa.float64())]))

    def scan(batch):
        found = []
        for w in words(batch[text_col], ALNUM, LOWER):
            for a, b in zip(w.first[:-1], w.first[1:], strict=True):
                found.append([{"license": known.names[t], "start": s, "end": e, "coverage": c} for s, e, t, c in known.find(w.hash[a:b])] if b > a else [])
        yield pa.RecordBatch.from_arrays([*[batch[c] for c in columns], pa.array(found, kind)], names=names)

    return map_arrow(docs, scan, schema)
