"""Find licence notices and texts inside documents.

Each line, and each paragraph of several lines, is normalised to lower-case words
and compared with licence templates by the Dice coefficient over distinct word
bigrams. A passage can only reach the threshold against templates of similar size,
so most passages are ruled out by their length, and most others by sharing no
bigram with any template.

Notices inside longer lines, and texts over several paragraphs, are found by
windows of each template's length. These are only placed where enough of the
template's bigrams lie close together.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keyloom.llm.words import batches_by_text
from keyloom.session import read_table, ship_package

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed.",
)

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)

#: The conditions of Creative Commons licences, and what follows the number of their versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _creative_commons() -> Iterator[tuple[str, str]]:
    """The short and the long notice of every licence and version."""
    for version, scope in _CC_VERSIONS.items():
        for short, long in _CC_CONDITIONS.items():
            name = f"CC-{short}-{version}"
            yield name, f"Licensed under CC {short} {version}."
            if version != "4.0":
                long = long.replace("NoDerivatives", "NoDerivs")
            yield name, f"This work is licensed under a Creative Commons {long} {version} {scope} License."


#: SPDX ids and the wording of their notices and texts, a passage each. A passage
#: that several licences share has the name of their family: Apache, BSD, GPL, LGPL or AGPL.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("ECL-2.0", "Licensed under the Educational Community License, Version 2.0."),
    ("ECL-2.0", "Licensed under the Educational Community License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://opensource.org/licenses/ECL-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT + ", subject to the following conditions:"),
    ("MIT-0", _MIT + "."),
    ("MIT-0", "Licensed under the MIT-0 License."),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL", "This work is licensed under the GNU General Public License."),
    ("LGPL", "This work is licensed under the GNU Lesser General Public License."),
    ("AGPL", "This work is licensed under the GNU Affero General Public License."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD", _BSD[0]),
    ("BSD-3-Clause", _BSD[2]),
    ("BSD-2-Clause", " ".join([_BSD[0], _BSD[1], _BSD[3]])),
    ("BSD-3-Clause", " ".join([_BSD[0], _BSD[1], "3.", _BSD[2], _BSD[3]])),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement:"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"),
    ("CDDL-1.0", "The contents of this file are subject to the terms of the Common Development and Distribution License (the \"License\"). You may not use this file except in compliance with the License."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    *_creative_commons(),
]
THRESHOLD = 0.8
_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")


def bigrams(words: list[bytes]) -> set[tuple[bytes, bytes]]:
    return set(zip(words, words[1:]))


class LicenceMatcher:
    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        self.threshold = threshold
        words = [_WORD.findall(text.lower().encode()) for _, text in templates]
        self.templates = [(name, bigrams(own)) for (name, _), own in zip(templates, words)]
        self.lengths = [len(own) for own in words]
        self.users: dict[tuple[bytes, bytes], list[int]] = {}
        for i, (_, own) in enumerate(self.templates):
            for pair in own:
                self.users.setdefault(pair, []).append(i)
        # 2 * |A ∩ B| / (|A| + |B|) >= t needs the smaller set to have t / (2 - t) of the larger one's size.
        self.ratio = threshold / (2 - threshold)
        self.longest = max(len(t) for _, t in self.templates) / self.ratio

    def best(self, words: list[bytes]) -> tuple[str, float] | None:
        """The most similar template, the first of equals; None below the threshold."""
        if len(words) < 2:
            return None
        found = bigrams(words)
        n = len(found)
        if n > self.longest or self.users.keys().isdisjoint(found):
            return None
        scores = [
            (2 * len(found & t) / (n + len(t)), -i) for i, (_, t) in enumerate(self.templates) if min(n, len(t)) >= self.ratio * max(n, len(t))
        ]
        score, i = max(scores, default=(0, 0))
        return (self.templates[-i][0], score) if score >= self.threshold else None

    def windows(self, words: list[bytes]) -> list[tuple[float, int, int, str, float]]:
        """``(weight, start, stop, licence, dice)`` of word windows that match a
        template, the heaviest first. The weight is the size of the match, so that a
        whole text comes before its parts and a licence before its relatives."""
        places: dict[int, list[int]] = {}
        users = self.users
        for at, pair in enumerate(zip(words, words[1:])):
            if pair in users:
                for i in users[pair]:
                    places.setdefault(i, []).append(at)
        found = []
        for i, own in places.items():
            (name, template), length = self.templates[i], self.lengths[i]
            # The template's bigrams in a window are at least this share of the template.
            needed = max(1, math.ceil(self.ratio * len(template) - 1e-9))
            for first, last in zip(own, own[needed - 1 :]):
                if last - first > length - 2:
                    continue
                window = bigrams(words[first : first + length])
                shared = len(window & template)
                dice = 2 * shared / (len(window) + len(template))
                if dice >= self.threshold:
                    found.append((shared * dice, first, min(first + length, len(words)), name, dice))
        return sorted(found, key=lambda w: (-w[0], w[1:]))

    def scan(self, text: bytes) -> Iterator[tuple[int, int, str, float, bytes]]:
        """``(first_line, last_line, licence, dice, passage)``, lines counted from 0.
        Of overlapping windows the heaviest counts, and none that lies in a matching
        line or paragraph."""
        lines = text.split(b"\n")
        split = [_WORD.findall(line) for line in text.lower().split(b"\n")]
        starts = [0, *accumulate(map(len, split))]
        words = [w for own in split for w in own]
        taken: list[tuple[float, int, int]] = []

        def whole(first: int, last: int) -> Iterator[tuple[int, int, str, float, bytes]]:
            own = words[starts[first] : starts[last + 1]]
            if hit := self.best(own):
                taken.append((hit[1] * len(bigrams(own)), starts[first], starts[last + 1]))
                yield first, last, *hit, b"\n".join(lines[first : last + 1])

        opened = 0
        for i, own in enumerate([*split, []]):
            if own:
                yield from whole(i, i)
                continue
            # Repeats make a paragraph's set smaller than its text, so its own bigrams are counted, not its words.
            if i - opened > 1:
                yield from whole(opened, i - 1)
            opened = i + 1
        if not (windows := self.windows(words)):
            return
        heaviest, inside, spans = np.zeros(len(words)), np.zeros(len(words), np.int64), None
        for i, (weight, start, stop) in enumerate(taken, 1):
            heaviest[start:stop] = np.maximum(heaviest[start:stop], weight)
            inside[start:stop] = i
        for weight, start, stop, licence, dice in windows:
            passage = inside[start]
            if heaviest[start:stop].max() >= weight or (passage and (inside[start:stop] == passage).all()):
                continue
            heaviest[start:stop] = weight
            spans = spans or [m.span() for m in _WORD.finditer(text.lower())]
            first, last = bisect_right(starts, start) - 1, bisect_right(starts, stop - 1) - 1
            yield first, last, licence, dice, text[spans[start][0] : spans[stop - 1][1]]


def licence_passages(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, first_line, last_line, licence, dice, passage)`` for every line,
    paragraph or other passage of ``docs`` that matches a template. Documents without a match,
    NULL and empty texts give no row; rows that repeat an id are scanned each."""
    ship_package(docs.sparkSession)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenceMatcher(templates, threshold)
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.string()]
        for batch, texts in batches_by_text(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                for *found, passage in matcher.scan(text):
                    rows.append((doc_id, *found, passage.decode("utf-8", "replace")))
            if rows:
                names = ["doc_id", "first_line", "last_line", "licence", "dice", "passage"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(
        find, "doc_id long, first_line int, last_line int, licence string, dice double, passage string"
    )


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every document of ``documents``."""
    return licence_passages(read_table(spark, base_dir, "documents"))
