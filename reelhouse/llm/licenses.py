"""Which licence covers each file of a source tree.

Files are compared with full licence texts, standard headers and sentences
that licences are known by, as sparse TF-IDF vectors: the terms of the
templates are weighted by how few files hold them, counted over all files. Each
template is held against every window of as many words, across line ends,
against every line and against the whole file. The full text with the highest
cosine decides, or else the closest header or sentence. A licence is out of the
question where the file names another version of it or has a clause that it lacks.
Marks that stand alone, as those of comments, are no words. A file without a licence line
inherits from the nearest directory above it that has a licence file, found by
joining paths.

Defined results: null texts hold no licence; files without a path can't
inherit; equal cosines go to the licence that comes first by name; several
licence files in one directory count by the best cosine; repeated rows are
judged each; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.staging import staged
from reelhouse.llm.words import hash_words

_GNU = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License "
        "as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version.")
_CC = ("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
       "Creative Commons {} 4.0 International Public License")

#: Sentences that name a licence or are part of its text or header, by SPDX identifier.
SENTENCES = [
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("AGPL-3.0", _GNU.format("program", "Affero ", "3")),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at"),
    ("CC-BY-4.0", _CC.format("Attribution")),
    ("CC-BY-NC-4.0", _CC.format("Attribution-NonCommercial")),
    ("CC-BY-SA-4.0", _CC.format("Attribution-ShareAlike")),
    ("GPL-2.0", _GNU.format("program", "", "2")),
    ("GPL-3.0", _GNU.format("program", "", "3")),
    ("LGPL-2.1", _GNU.format("library", "Lesser ", "2.1")),
    ("LGPL-3.0", _GNU.format("library", "Lesser ", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", "Released under the ISC License."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
]
#: The sentences, and the full text of each licence whose text is at hand.
TEMPLATES = SENTENCES + sorted((file.name.removesuffix(".txt"), file.read_text("utf-8"))
                               for file in resources.files("reelhouse.llm").joinpath("license_texts").iterdir())
#: The name that each versioned licence is called by, and its version.
VERSIONS = {
    "AGPL-3.0": ("affero general public license", "3"),
    "Apache-2.0": ("apache license", "2"),
    "CC-BY-4.0": ("(?:creative commons|cc by)", "4"),
    "CC-BY-NC-4.0": ("(?:creative commons|cc by)", "4"),
    "CC-BY-SA-4.0": ("(?:creative commons|cc by)", "4"),
    "GPL-2.0": ("gnu general public license", "2"),
    "GPL-3.0": ("gnu general public license", "3"),
    "LGPL-2.1": ("(?:lesser|library) general public license", "2.1"),
    "LGPL-3.0": ("lesser general public license", "3"),
    "MPL-2.0": ("mozilla public license", "2"),
}
#: Words that only licences close to the named one have.
FOREIGN = {
    "BSD-2-Clause": "neither the name|advertising materials",
    "BSD-3-Clause": "advertising materials",
    "CC-BY-4.0": "noncommercial|sharealike|noderivatives|noderivs|by (?:nc|sa|nd)",
    "CC-BY-NC-4.0": "sharealike|noderivatives|noderivs|nc (?:sa|nd)",
    "CC-BY-SA-4.0": "noncommercial|by nc",
    "GPL-2.0": "affero general public license version",
    "GPL-3.0": "affero general public license version",
}
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
LEAST_COSINE = 0.8

_FOUND = "struct<license:string,cosine:double>"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The folded word hashes of all texts, and the number of each text's words, without marks that stand alone."""
    hashes, counts = hash_words(texts, fold=True)
    text = np.repeat(np.arange(len(texts)), counts)[hashes != 0]
    return hashes[hashes != 0], np.bincount(text, minlength=len(texts))


def _ids(texts: list[str]) -> list[np.ndarray]:
    hashes, counts = _words(pa.array(texts, pa.string()))
    return np.split(hashes, np.cumsum(counts)[:-1])


def _plain(text: str) -> str:
    """Words in lower case and numbers, one space apart, without the .0 of versions."""
    return re.sub(r"(\d)\.0\b", r"\1", " ".join(re.findall(r"[a-z]+|\d+(?:\.\d+)*", text.lower())))


def _ruled_out(license: str, template: str, plain: str) -> bool:
    """Whether a text names other versions of the licence only, holds words that it lacks, or lacks the name that its template has."""
    if license in FOREIGN and re.search(rf"\b(?:{FOREIGN[license]})\b", plain):
        return True
    if license not in VERSIONS:
        return False
    name, version = VERSIONS[license]
    if not re.search(rf"\b{name}\b", plain):
        return re.search(rf"\b{name}\b", _plain(template)) is not None
    named = re.findall(rf"\b{name}\b[a-z ]{{0,80}}?(\d+(?:\.\d+)?)", plain)
    return bool(named) and version not in named


def _vocabulary() -> np.ndarray:
    return np.unique(np.concatenate(_ids([text for _, text in TEMPLATES])))


def term_weights(texts: DataFrame) -> tuple[np.ndarray, float]:
    """The inverse document frequency of every template term over all texts, and that of an unseen term."""
    terms = _vocabulary()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = _words(batch.column(0))
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            hit = terms[at] == hashes
            pairs = np.unique(np.repeat(np.arange(len(batch)), counts)[hit] * len(terms) + at[hit])
            held = np.bincount(pairs % len(terms), minlength=len(terms))
            yield pa.record_batch({"term": np.arange(-1, len(terms)), "n": np.concatenate(([len(batch)], held))})

    holding = np.zeros(len(terms))
    n = 0
    counted = texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for row in counted.collect():  # a row per template term at most, and the number of texts at -1
        if row["term"] < 0:
            n = row["n"]
        else:
            holding[row["term"]] = row["n"]
    return np.log((n + 1) / (holding + 1)) + 1e-3, float(np.log(n + 1)) + 1e-3


class Matcher:
    """Cosines of lines, windows and whole texts to the templates."""

    def __init__(self, weights: np.ndarray, unseen: float):
        self._terms, self._weights, self._unseen = _vocabulary(), weights, unseen
        self._vectors = np.zeros((len(TEMPLATES), len(weights)))
        templates = _ids([text for _, text in TEMPLATES])
        self._lengths = [len(words) for words in templates]
        for vector, words in zip(self._vectors, templates, strict=True):
            np.add.at(vector, np.searchsorted(self._terms, words), 1)
        self._vectors *= weights
        self._vectors /= np.linalg.norm(self._vectors, axis=1, keepdims=True)

    def best(self, texts: pa.Array) -> list[dict | None]:
        """For each text, the licence whose template it or a part of it is closest to, if close enough."""
        hashes, counts = _words(texts)
        at = np.minimum(np.searchsorted(self._terms, hashes), len(self._terms) - 1)
        hit = self._terms[at] == hashes
        held = np.zeros((len(texts), len(self._terms)))
        held[np.repeat(np.arange(len(texts)), counts)[hit], at[hit]] = 1
        # A cosine is at most the length of the template's vector over the shared terms.
        possible = held @ (self._vectors**2).T >= LEAST_COSINE**2 - 1e-9
        ends = np.cumsum(counts)
        out: list[dict | None] = [None] * len(texts)
        for i in np.flatnonzero(possible.any(axis=1)).tolist():
            lines = [x for x in texts[i].as_py().split("\n") if _WORD.search(x)]
            words = hashes[ends[i] - counts[i]:ends[i]]
            cosines = np.max([self._cosines(part) for part in [words, *_ids(lines)]], axis=0)
            for k in np.flatnonzero(possible[i]).tolist():
                cosines[k] = max(cosines[k], self._slide(words, k))
            close = np.flatnonzero(cosines >= LEAST_COSINE).tolist()
            plain = _plain(texts[i].as_py()) if close else ""
            # Full texts come before sentences, which several licences may share.
            found = [(k < len(SENTENCES), -float(cosines[k]), TEMPLATES[k][0]) for k in close if not _ruled_out(*TEMPLATES[k], plain)]
            if found:
                _, cosine, name = min(found)
                out[i] = {"license": name, "cosine": -cosine}
        return out

    def _slide(self, words: np.ndarray, k: int) -> float:
        """The highest cosine of template ``k`` to a window of as many words."""
        size, n = self._lengths[k], len(words)
        if n < size:
            return 0.0
        terms = np.minimum(np.searchsorted(self._terms, words), len(self._terms) - 1)
        known = self._terms[terms] == words
        weight = np.where(known, self._weights[terms], self._unseen)
        dot = np.concatenate(([0.0], np.cumsum(np.where(known, self._vectors[k][terms] * weight, 0.0))))
        # A word's c-th occurrence in a window adds c² - (c - 1)² times its squared weight, and leaving takes as much away.
        _, which = np.unique(words, return_inverse=True)
        key = which * (n + size) + np.arange(n)
        ordered = np.sort(key)
        at = np.searchsorted(ordered, key)
        before = at - np.searchsorted(ordered, np.maximum(key - size + 1, which * (n + size))) + 1
        after = np.searchsorted(ordered, key + size) - at
        added = np.concatenate(([0.0], np.cumsum(weight**2 * (2 * before - 1))))
        taken = np.concatenate(([0.0], np.cumsum(weight**2 * (2 * after - 1))))
        square = added[size:] - taken[:n - size + 1]
        return round(float(((dot[size:] - dot[:-size]) / np.sqrt(np.maximum(square, 1e-9))).max()), 9)

    def _cosines(self, words: np.ndarray) -> np.ndarray:
        terms = np.minimum(np.searchsorted(self._terms, words), len(self._terms) - 1)
        known = self._terms[terms] == words
        vector = np.bincount(terms[known], minlength=len(self._terms)) * self._weights
        other = sum(n * n for n in Counter(words[~known].tolist()).values()) * self._unseen**2
        return np.round(self._vectors @ vector / max(float(np.sqrt(vector @ vector + other)), 1e-12), 9)


def own_license(text: Column, weights: np.ndarray, unseen: float) -> Column:
    @F.arrow_udf(_FOUND)
    def match(texts: pa.Array) -> pa.Array:
        matcher = Matcher(weights, unseen)
        found = [x for k in range(0, len(texts), 1000) for x in matcher.best(texts[k:k + 1000])]
        return pa.array(found, type=pa.struct([("license", pa.string()), ("cosine", pa.float64())]))

    return match(text)


def _ancestors(directory: Column) -> Column:
    """A directory and all above it, down from the top, whose path is empty."""
    parts = F.filter(F.split(directory, "/"), lambda x: x != "")
    return F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))


def license_files(files: DataFrame) -> DataFrame:
    """The licence of each row of ``files`` (doc_id, path, text).

    Returns doc_id, path, license (SPDX identifier or null), basis ("own",
    "inherited" or null), cosine, and for inherited ones licensed_by, the
    directory of the licence file.
    """
    weights, unseen = term_weights(files.select("text"))
    name = F.element_at(F.split("path", "/"), -1)
    directory = F.array_join(F.filter(F.split(F.expr("left(path, length(path) - length(element_at(split(path, '/'), -1)))"), "/"),
                                      lambda x: x != ""), "/")
    found = staged(files.select("doc_id", "path", directory.alias("directory"), name.rlike(LICENSE_FILE).alias("is_license"),
                                own_license(F.col("text"), weights, unseen).alias("own")), "own-licenses")
    by_directory = found.where(F.col("is_license") & F.col("own").isNotNull()).groupBy("directory").agg(
        F.min(F.struct((-F.col("own.cosine")).alias("less"), F.col("own.license").alias("license"))).alias("best")).select(
        F.col("directory").alias("above"), "best.license")
    # Few directories hold many files, so paths are joined once per directory.
    nearest = found.where("directory is not null").select("directory").distinct().select(
        "directory", F.explode(_ancestors(F.col("directory"))).alias("a")).select(
        "directory", "a.depth", "a.above").join(by_directory, "above").groupBy("directory").agg(
        F.max(F.struct("depth", "license", "above")).alias("from"))
    own = F.col("own").isNotNull()
    return found.join(nearest, "directory", "left").select(
        "doc_id", "path", F.coalesce("own.license", "from.license").alias("license"),
        F.when(own, "own").when(F.col("from").isNotNull(), "inherited").alias("basis"), F.col("own.cosine").alias("cosine"),
        F.when(~own, F.col("from.above")).alias("licensed_by"))
