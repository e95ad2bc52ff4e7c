"""License scans: find licence notices in texts by the Dice coefficient over word bigrams.

A notice is compared with windows of a text that hold as many words.  A text, or a stretch of it, with too few of a
template's bigrams can't reach the asked coefficient, which rules out nearly all templates for nearly all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.sources.tables import read_table

from .words import ORDER, mix, word_hashes

_BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
                " the following conditions are met:")
_BSD_CLAUSES = ("1. Redistributions of source code must retain the above copyright notice, this list of conditions and the"
                " following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list"
                " of conditions and the following disclaimer in the documentation and/or other materials provided with the"
                " distribution.")
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
#: Short notices by which works state their licence, the standard file headers, and openings of full licence texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
                   " compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
                " Public License version 2 as published by the Free Software Foundation"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    *((name, text.format(work=work, kind=kind, version=version))
      for name, kind, version in [
          ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
          ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
      for work, text in [
          ("work", "This {work} is licensed under the GNU {kind} Public License, version {version}."),
          *((work, "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}"
                   " Public License as published by the Free Software Foundation, either version {version} of the License")
            for work in ("program", "library"))]),
    # All BSD licences begin alike; where no more than that is found, the number of clauses is unknown.
    ("BSD", _BSD_OPENING),
    ("BSD-2-Clause", f"{_BSD_OPENING} {_BSD_CLAUSES} {_BSD_END}"),
    ("BSD-3-Clause", f"{_BSD_OPENING} {_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its"
                     " contributors may be used to endorse or promote products derived from this software without specific"
                     f" prior written permission. {_BSD_END}"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
            " granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
             " granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held"
             " liable for any damages arising from the use of this software."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "have dedicated all copyright and related and neighboring rights to this software to the public domain"
                " worldwide."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
                " v1.0 which accompanies this distribution, and is available at"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
                " 2.0 which is available at"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
                " v. 2.0 which is available at"),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not"
                " use this file except in compliance with the License."),
    ("CDDL-1.0", "The contents of this file are subject to the terms of the Common Development and Distribution License (the"
                 " \"License\"). You may not use this file except in compliance with the License."),
    *((f"CC-{short}-{version}", text.format(short=short, long=long, version=version, area=area))
      for short, long in [("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"),
                          ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")]
      for version, area in [("4.0", "International"), ("3.0", "Unported")]
      for text in ["Licensed under CC {short} {version}.",
                   "This work is licensed under a Creative Commons Attribution{long} {version} {area} License."]),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
#: Characters that count as spaces between words.
PUNCTUATION = r"[!-/:-@\[-`{-~]"
SLICE_ROWS = 256


def _bigrams(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * ORDER[0] + words[1:] * ORDER[1])


def _normalised(texts: pa.Array) -> Iterator[np.ndarray]:
    return word_hashes(pc.replace_substring_regex(texts, PUNCTUATION, " "))


class Place(NamedTuple):
    """Words ``start`` to ``end`` (exclusive) of a text, which are near a template."""

    start: int
    end: int
    name: str
    dice: float

    def beats(self, other: Place) -> bool:
        own, others = self.end - self.start, other.end - other.start
        return own > others if max(own, others) >= 2 * min(own, others) else self.dice > other.dice


class Templates:
    """Bigram sets of licence templates and the search for them."""

    def __init__(self, templates: list[tuple[str, str]], dice: float):
        self.names, self.dice = [name for name, _ in templates], dice
        grams = [_bigrams(w) for w in _normalised(pa.array([text for _, text in templates]))]
        self.lengths, self.sets = [len(g) for g in grams], [np.unique(g) for g in grams]
        self.all = np.unique(np.concatenate(self.sets))
        self.holds = np.stack([np.isin(self.all, template) for template in self.sets], axis=1)
        # 2 |A and B| / (|A| + |B|) >= dice needs so many common bigrams, whatever B has besides.
        self.least = np.array([int(np.ceil(dice * len(template) / (2 - dice))) for template in self.sets])

    def places(self, words: np.ndarray) -> list[Place]:
        """Where the templates' texts stand, in order; of overlapping places of one template only the best, then first."""
        found: list[Place] = []
        if len(words) < 2:
            return found
        grams = _bigrams(words)
        place = np.minimum(np.searchsorted(self.all, grams), len(self.all) - 1)
        hits = np.flatnonzero(self.all[place] == grams)
        holds = self.holds[place[hits]]
        for t in np.flatnonzero(holds.sum(axis=0) >= self.least):
            template, own, last = self.sets[t], hits[holds[:, t]], None
            size, length = len(template), self.lengths[t]
            stop = np.searchsorted(own, own + length)
            for k in np.flatnonzero(stop - np.arange(len(own)) >= self.least[t]):
                start = int(own[k])
                for end in sorted({int(own[stop[k] - 1]) + 1, min(start + length, len(grams))}):
                    window = np.unique(grams[start:end])
                    dice = 2 * len(np.intersect1d(window, template)) / (len(window) + size)
                    if dice < self.dice or last and start < last.end and dice <= last.dice:
                        continue
                    if last and start < last.end:
                        found.pop()
                    last = Place(start, end + 1, self.names[t], dice)
                    found.append(last)
        return sorted(found)

    def find(self, words: np.ndarray) -> dict[str, tuple[float, int, int]]:
        """(Dice coefficient, first word, words) of the best place of each licence in a text, the first of equal ones.

        Of licences that differ in a word, such as versions, the nearest one at a place counts; an opening that several
        licences share counts less than a notice twice as long.  Only then the best of a licence's places is taken.
        """
        places = self.places(words)
        beaten = [False] * len(places)
        for i, a in enumerate(places):
            for j in range(i + 1, len(places)):
                b = places[j]
                if b.start >= a.end:
                    break
                if a.name != b.name:
                    beaten[i] |= b.beats(a)
                    beaten[j] |= a.beats(b)
        best: dict[str, tuple[float, int, int]] = {}
        for place, lost in zip(places, beaten):
            if not lost and place.dice > best.get(place.name, (0,))[0]:
                best[place.name] = place.dice, place.start, place.end - place.start
        return best


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, dice: float = 0.85) -> DataFrame:
    """``doc_id, license, dice, first_word, n_words``: each licence whose notice a row of ``docs`` holds, at its best place.

    Case and ASCII punctuation don't count.  Null and blank texts hold none; rows that repeat an id are searched one by
    one.  ``templates`` lists (licence, text) and should be far smaller than the corpus: every task holds it.
    """
    def run(batches: Iterator[pa.RecordBatch]):
        search = Templates(templates, dice)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                rows = [(i, name, *found) for i, words in enumerate(_normalised(part.column(1)))
                        for name, found in search.find(words).items()]
                if rows:
                    at_row, *columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(at_row)), *map(pa.array, columns)],
                                                     ["doc_id", "license", "dice", "first_word", "n_words"])

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, license string, dice double, first_word long, n_words long"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
