"""Licence scans: which licence notices a text holds.

A text, its paragraphs and its lines are normalised and compared with licence
templates by the Dice coefficient of their word bigrams. Two sets whose sizes differ too
much cannot reach the least coefficient, so most lines of prose meet no template.
Notices that share their line with other words are found as passages: runs of words, compared
only where enough bigrams of one template stand close together.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.frames import table

#: Least Dice coefficient of a match.
LEAST = 0.8

#: Licence notices by SPDX identifier, as they stand in files and pages.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation; either version 2 of the License, "
        "or (at your option) any later version.",
    ],
    "BSD-2-Clause": [
        "Released under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
        "copies.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
        "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "all rights reserved": ["All rights reserved."],
}

FOUND = "array<struct<license:string,coefficient:double,part:string>>"
_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


def words_of(text: str) -> list[str]:
    """Words in lower case, without marks and white space."""
    return _WORD.findall(text.lower())


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    """Pairs of neighbouring words, with the ends of the text as words of their own;
    case, marks and white space don't count."""
    words = words_of(text)
    return frozenset(zip(["", *words], [*words, ""], strict=True)) if words else frozenset()


class Scanner:
    """Compares texts with templates of similar size."""

    def __init__(self, templates: dict[str, list[str]], least: float):
        pairs = [(name, bigrams(text)) for name, texts in templates.items() for text in texts]
        self.templates = sorted(pairs, key=lambda t: len(t[1]))
        self.sizes = [len(t[1]) for t in self.templates]
        self.least, self.ratio = least, least / (2 - least)
        self.known = frozenset().union(*(t[1] for t in self.templates))
        self.holders: dict[tuple[str, str], list[int]] = defaultdict(list)  # templates by inner bigram
        for number, (_, template) in enumerate(self.templates):
            for pair in template:
                if all(pair):
                    self.holders[pair].append(number)
        self.inner = frozenset(self.holders)

    def match(self, text: str) -> list[tuple[str, float]]:
        """Every licence whose best template reaches the least coefficient."""
        # a bigram takes two characters or more
        if len(text) < 2 * self.ratio * self.sizes[0]:
            return []
        own = bigrams(text)
        if self.known.isdisjoint(own):
            return []
        low = bisect_left(self.sizes, self.ratio * len(own))
        high = bisect_right(self.sizes, len(own) / self.ratio)
        best: dict[str, float] = {}
        for name, template in self.templates[low:high]:
            score = 2 * len(own & template) / (len(own) + len(template))
            if score >= max(self.least, best.get(name, 0)):
                best[name] = score
        return sorted(best.items())

    def passages(self, text: str) -> list[tuple[str, float]]:
        """The likeliest licence of each run of words that reaches the least coefficient.

        A run begins and ends with a bigram of the template; of runs that overlap, the best counts.
        """
        words = words_of(text)
        places: dict[int, list[int]] = defaultdict(list)
        for at, pair in enumerate(zip(words, words[1:], strict=False)):
            if pair in self.inner:
                for number in self.holders[pair]:
                    places[number].append(at)
        runs = []
        for number, starts in places.items():
            name, template = self.templates[number]
            # a run shares this many inner bigrams at least, and has this many bigrams at most
            need = max(math.ceil(self.ratio * len(template) - 1e-9) - 2, 1)
            longest = int(len(template) / self.ratio + 1e-9)
            for first, last in zip(starts, starts[need - 1 :], strict=False):
                if last - first < longest:
                    score, end = self._best_run(words, first, template, longest)
                    if score >= self.least:
                        runs.append((-score, first, end, name))
        taken = bytearray(len(words))
        found = []
        for score, first, end, name in sorted(runs):
            if not any(taken[first:end]):
                taken[first:end] = b"\1" * (end - first)
                found.append((name, -score))
        return found

    def _best_run(self, words: list[str], first: int, template: frozenset, longest: int) -> tuple[float, int]:
        """The best coefficient of the runs from this word on, and where that run ends."""
        own = {("", words[first])}
        shared, best = len(own & template), (0.0, first)
        for end in range(first + 1, min(first + longest, len(words))):
            pair = (words[end - 1], words[end])
            if pair not in own:
                own.add(pair)
                shared += pair in template
            if pair in template:
                score = 2 * (shared + ((words[end], "") in template)) / (len(own) + 1 + len(template))
                best = max(best, (score, end + 1))
        return best

    def scan(self, text: str) -> list[dict]:
        """The likeliest licence of the text and of each paragraph, line and passage, with its
        best coefficient."""
        lines = text.split("\n")
        parts = {"line": lines}
        if len(lines) > 1:
            parts |= {"text": [text], "paragraph": re.split(r"\n\s*\n", text)}
        best: dict[str, tuple[float, str]] = {}
        for part, bodies in parts.items():
            for body in bodies:
                for name, score in sorted(self.match(body), key=lambda m: -m[1])[:1]:
                    best[name] = max(best.get(name, (0.0, "")), (score, part))
        for name, score in self.passages(text):
            if score > best.get(name, (0.0, ""))[0]:
                best[name] = (score, "passage")
        return [{"license": n, "coefficient": s, "part": p} for n, (s, p) in sorted(best.items())]


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = LEAST) -> DataFrame:
    """doc_id and licenses of every row of docs (doc_id, text): each licence found, its
    coefficient and the part of the text that reached it. Null and empty texts hold none."""
    scanner = Scanner(templates, least)

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([scanner.scan(t or "") for t in texts], dtype=object)

    return docs.select("doc_id", scan("text").alias("licenses"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document, best first."""
    found = scan_licenses(table(spark, folder, "documents"))
    best = F.array_max(F.transform("licenses", lambda x: F.struct(x["coefficient"], x["license"])))
    return found.select(
        "doc_id",
        best["license"].alias("license"),
        best["coefficient"].alias("coefficient"),
        F.transform("licenses", lambda x: x["license"]).alias("all_licenses"),
    )
