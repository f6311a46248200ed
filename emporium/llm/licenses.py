"""Licences of files: notices matched to templates, and licence files that cover the folders below them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm import text_bytes
from emporium.llm.columns import checkpointed

#: Usual notices of common licences, by SPDX identifier.  ``BSD`` is what its versions have in common.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
        "Distributed under the Boost Software License, Version 1.0.",
        "Boost Software License - Version 1.0 - August 17th, 2003",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Licensed under the ISC License.",
    ],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "GPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, either version 3 of the License, or any later version.",
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GNU General Public License Version 3, 29 June 2007",
    ],
    "GPL-2.0": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License; either version 2 of the License, or any later version.",
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "GNU General Public License Version 2, June 1991",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GNU Affero General Public License Version 3, 19 November 2007",
    ],
    "LGPL-3.0": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "GNU Lesser General Public License Version 2.1, February 1999",
    ],
    "LGPL-2.0": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "GNU Library General Public License Version 2, June 1991",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright under CC0 1.0 Universal.", "Creative Commons Legal Code CC0 1.0 Universal"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
#: Licences that begin alike are told apart by phrases further on: the first licence all of whose phrases a text has.
CLAUSES = {
    "BSD": [
        ("Apache-1.0", ["may not be called Apache", "all advertising materials mentioning features"]),
        ("Apache-1.1", ["may not be called Apache"]),
        ("BSD-4-Clause", ["all advertising materials mentioning features", "endorse or promote products derived from this software"]),
        ("BSD-3-Clause", ["endorse or promote products derived from this software"]),
        ("BSD-2-Clause", ["redistributions in binary form must reproduce", "this software is provided"]),
    ],
    "0BSD": [("ISC", ["this permission notice appear in all copies"])],
}
#: File names that hold the licence of their folder.
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)([-._][^/]*)?$"
#: Words of runs that are compared with the templates together.
BLOCK_WORDS = 1 << 20
_SEPARATOR = np.ones(256, bool)
_SEPARATOR[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", *range(128, 256)]] = False
_VALUES = text_bytes.mix(np.arange(1, 257, dtype=np.uint64))
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


def _tokens(texts: text_bytes.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, the line it is in, and the text of each line."""
    start, end, _ = text_bytes.words(texts, _SEPARATOR)
    breaks = texts.data == 10
    breaks[texts.start[(texts.start > 0) & (texts.start < len(breaks))]] = True
    line = np.cumsum(breaks)
    opens = np.append(0, np.flatnonzero(breaks))
    return text_bytes.word_hashes(texts.data, start, end, _VALUES), line[start], np.searchsorted(texts.end, opens, "right")


def _phrase(text: str) -> np.ndarray:
    """Hashes of the words of a short text."""
    return np.concatenate([_tokens(texts)[0] for texts in text_bytes.pieces(pa.array([text]))])


_NOT = _phrase("not")[0]


def told_apart(license: str, word: np.ndarray, clauses: Mapping[str, list[tuple[str, list[str]]]]) -> str:
    """The licence of a text with these words that has a notice of ``license``."""

    def has(text: str) -> bool:
        phrase = _phrase(text)
        at = np.flatnonzero(word[: max(0, len(word) - len(phrase) + 1)] == phrase[0])
        for i, other in enumerate(phrase):
            at = at[word[at + i] == other]
        return len(at) > 0

    return next((name for name, phrases in clauses.get(license, ()) if all(map(has, phrases))), license)


@dataclass
class Notices:
    """Template vectors over their own vocabulary; ``weight`` is the inverse document frequency of each word.

    ``needed`` marks the words of a template that are in its licence's identifier, like ``mit`` or
    the version.  Without them a text speaks of another licence, however near it is.
    """

    names: list[str]
    vocabulary: np.ndarray
    counts: np.ndarray
    needed: np.ndarray
    weight: np.ndarray
    unknown: float

    @classmethod
    def read(cls, templates: Mapping[str, list[str]]) -> Notices:
        names = [name for name, texts in templates.items() for _ in texts]
        column = pa.array([text.replace("\n", " ") for texts in templates.values() for text in texts], pa.string())
        # A version may be written without its last zero.
        identifiers = pa.array([name.removesuffix(".0") for name in names], pa.string())

        def read(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            word, of = [], []
            for texts in text_bytes.pieces(column):
                hashes, line, text = _tokens(texts)
                word.append(hashes)
                of.append(texts.first + text[line])
            return np.concatenate(word), np.concatenate(of)

        word, of = read(column)
        vocabulary, at = np.unique(word, return_inverse=True)
        counts = np.zeros((len(names), len(vocabulary)))
        np.add.at(counts, (of, at), 1)
        word, of = read(identifiers)
        named = np.zeros(counts.shape, bool)
        known = np.isin(word, vocabulary)
        named[of[known], np.searchsorted(vocabulary, word[known])] = True
        return cls(names, vocabulary, counts, named & (counts > 0), np.ones(len(vocabulary)), 1.0)

    def find(self, word: np.ndarray) -> np.ndarray:
        """Vocabulary number of each word, -1 for others."""
        at = np.minimum(np.searchsorted(self.vocabulary, word), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == word, at, -1)

    def weighted(self, lines_with_word: Mapping[int, int], lines: int) -> Notices:
        """With weights from the corpus; a word of no template counts as one that a single line has."""
        seen = np.array([lines_with_word.get(i, 0) for i in range(len(self.vocabulary))])
        return Notices(self.names, self.vocabulary, self.counts, self.needed, np.log((1 + lines) / (1 + seen)) + 1, float(np.log((1 + lines) / 2) + 1))

    def _runs(self, at: np.ndarray, line: np.ndarray, text: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """First word and end of each run of words that may reach ``least`` with a template.

        Runs are single lines, neighbouring lines of up to twice a template's length together, and
        windows of a template's length at every word.  With each repeated word counted as another
        one, norms come out too small and cosines too high, so no run is passed over wrongly.
        """
        total = lambda values, other=0.0: np.append(0.0, np.cumsum(np.append(values, other)[at]))
        square = total(self.weight**2, self.unknown**2)
        opens = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
        closes = np.append(opens[1:], len(at))
        found = []
        for template, length in zip(self.directions(), self.counts.sum(axis=1).astype(np.int64)):
            product, share = total(template * self.weight), total(template**2)

            def add(first: np.ndarray, end: np.ndarray) -> None:
                near = (product[end] - product[first]) ** 2 >= (least**2 - 1e-9) * (square[end] - square[first])
                found.append(first[near] * (len(at) + 1) + end[near])

            add(opens, closes)
            first = np.arange(max(0, len(at) - length + 1))
            add(*(side[text[first] == text[first + length - 1]] for side in (first, first + length)))
            # A run that reaches ``least`` has words that make up its square of the template.
            begin = np.flatnonzero(share[np.minimum(opens + 2 * length, len(at))] - share[opens] >= least**2 - 1e-9)
            last = begin + 1
            while len(begin):
                inside = last < len(opens)
                begin, last = begin[inside], last[inside]
                inside = (text[opens[last]] == text[opens[begin]]) & (closes[last] - opens[begin] <= 2 * length)
                begin, last = begin[inside], last[inside]
                add(opens[begin], closes[last])
                last = last + 1
        return np.divmod(np.unique(np.concatenate(found)), len(at) + 1)

    def directions(self) -> np.ndarray:
        """The weighted templates, each of length 1."""
        templates = self.counts * self.weight
        return templates / np.linalg.norm(templates, axis=1)[:, None]

    def _cosines(self, word: np.ndarray, at: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest cosine of each run of words with a template, and that template."""
        length = end - first
        row = np.repeat(np.arange(len(first)), length)
        place = np.arange(len(row)) + np.repeat(first - np.cumsum(length) + length, length)
        at, word = at[place], word[place]
        order = np.lexsort((word, row))
        row, at, word = row[order], at[order], word[order]
        new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (word[1:] != word[:-1])))
        times = np.diff(np.append(new, len(row)))
        row, at = row[new], at[new]
        value = times * np.where(at >= 0, self.weight[at], self.unknown)
        norm = np.sqrt(np.bincount(row, weights=value**2, minlength=len(first)))
        known = at >= 0
        highest, name = np.zeros(len(first)), np.zeros(len(first), np.int64)
        for number, template in enumerate(self.directions()):
            cosine = np.bincount(row[known], weights=value[known] * template[at[known]], minlength=len(first)) / norm
            needed = self.needed[number]
            named = np.bincount(row[known], weights=needed[at[known]], minlength=len(first)) == needed.sum()
            better = named & (cosine > highest + 1e-12)
            highest[better], name[better] = cosine[better], number
        return highest, name

    def best(self, texts: text_bytes.Texts, least: float) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Text, template and cosine of the best run of words of each text that has one of ``least`` or more, and its words.

        A run with more negations than its template, the word before it included, is no notice.
        """
        word, line, text_of = _tokens(texts)
        if not len(word):
            return
        at, text = self.find(word), text_of[line]
        # A text with a match has words that make up its square of the template, and the needed ones.
        present = np.zeros((len(texts.start), len(self.vocabulary) + 1))
        present[text, at] = 1
        present = present[:, :-1]
        likely = (present @ (self.directions() ** 2).T >= least**2 - 1e-9) & (present @ self.needed.T == self.needed.sum(axis=1))
        inside = likely.any(axis=1)[text]
        word, line, at, text = word[inside], line[inside], at[inside], text[inside]
        if not len(word):
            return
        first, end = self._runs(at, line, text, least)
        if not len(first):
            return
        block = np.cumsum(end - first) // BLOCK_WORDS
        parts = [self._cosines(word, at, first[block == b], end[block == b]) for b in np.unique(block)]
        highest, name = (np.concatenate(side) for side in zip(*parts))
        denied = np.append(0, np.cumsum(word == _NOT))
        before = first - ((first > 0) & (text[first - 1] == text[first]))
        own = self.counts[:, self.vocabulary == _NOT].sum(axis=1)
        highest[denied[end] - denied[before] > own[name]] = 0
        order = np.lexsort((first, -np.round(highest, 12), text[first]))
        for i in order[np.append(True, np.diff(text[first[order]]) > 0)]:
            if highest[i] >= least:
                number = text[first[i]]
                yield int(number), int(name[i]), float(highest[i]), word[slice(*np.searchsorted(text, [number, number + 1]))]


def _word_lines(files: DataFrame, notices: Notices) -> Notices:
    """Weigh the templates' words by the lines of all files that have them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, lines = np.zeros(len(notices.vocabulary), np.int64), 0
        for batch in batches:
            for texts in text_bytes.pieces(batch["text"]):
                word, line, text_of = _tokens(texts)
                at = notices.find(word)
                pairs = np.unique(line[at >= 0] * len(notices.vocabulary) + at[at >= 0])
                totals += np.bincount(pairs % len(notices.vocabulary), minlength=len(totals))
                lines += len(text_of)
        yield pa.record_batch({"word": np.arange(-1, len(totals)), "n": np.append(lines, totals)})

    rows = files.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    seen = {r["word"]: r["n"] for r in rows}
    return notices.weighted(seen, seen.get(-1, 0))


def folder(path: Column) -> Column:
    """The folder of a path, empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan(
    files: DataFrame,
    templates: Mapping[str, list[str]] = TEMPLATES,
    clauses: Mapping[str, list[tuple[str, list[str]]]] = CLAUSES,
    least: float = 0.8,
) -> DataFrame:
    """The licence of each file, from a notice in it or from the nearest folder above that has one.

    ``files`` has ``doc_id``, ``path`` and ``text``.  Lines, neighbouring lines together and windows of
    a template's length, all over the text, are compared with the templates by the cosine of their
    TF-IDF vectors; the best one of ``least`` or more is the file's ``license``, with ``score`` and
    ``origin`` ``notice``.  Where several licences share a notice, the phrases in ``clauses`` decide
    between them; a text without these has what they share, like ``BSD``.  A file without notice takes the licence of the licence file (``LICENSE``, ``COPYING``, ``NOTICE``) in its folder or the nearest
    one above, with ``origin`` ``folder``.  If a folder has several, the best score counts, then
    the name.  The rest have NULL.

    NULL and empty texts have no notice, files with a NULL path inherit nothing, and repeated rows
    are all returned.  Folders, not files, are joined with the folders above them.
    """
    notices = _word_lines(files, Notices.read(templates))

    @F.arrow_udf("struct<license:string,score:double>")
    def notice(column: pa.Array) -> pa.Array:
        rows: list[dict | None] = [None] * len(column)
        for texts in text_bytes.pieces(column):
            for text, name, score, words in notices.best(texts, least):
                rows[texts.first + text] = {"license": told_apart(notices.names[name], words, clauses), "score": score}
        return pa.array(rows, pa.struct([("license", pa.string()), ("score", pa.float64())]))

    own = checkpointed(files.select("doc_id", "path", folder(F.col("path")).alias("folder"), notice("text").alias("own")))
    licensed = (
        own.where(F.col("path").rlike(LICENCE_FILE) & F.col("own.license").isNotNull())
        .groupBy(F.col("folder").alias("above"))
        .agg(F.min(F.struct((-F.col("own.score")).alias("minus"), F.col("own.license").alias("license"))).alias("best"))
    )
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = Window.partitionBy("folder").orderBy(F.length("above").desc())
    inherited = (
        own.where("folder IS NOT NULL")
        .select("folder")
        .distinct()
        .select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above")
        .withColumn("rank", F.row_number().over(nearest))
        .where("rank = 1")
        .select("folder", F.col("best.license").alias("inherited"), (-F.col("best.minus")).alias("inherited_score"))
    )
    noticed = F.col("own.license").isNotNull()
    return own.join(inherited, "folder", "left").select(
        "doc_id",
        "path",
        F.coalesce("own.license", "inherited").alias("license"),
        F.coalesce("own.score", "inherited_score").alias("score"),
        F.when(noticed, "notice").when(F.col("inherited").isNotNull(), "folder").alias("origin"),
    )
