"""Finding licence statements: a paragraph classifier trained on known notices.

Sparse logistic regression over word bigrams and trigrams, without punctuation,
tells the licence families and ordinary text apart.  A prediction counts from a
probability that held-out ordinary paragraphs do not reach, and is confirmed by
comparing the paragraph with the family's notices.  Besides, a paragraph states
every licence that it puts something under by name, in any wording, and every
one whose opening words it holds, however long it is.
"""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.llm.licence_names import named_licences
from trackscope.llm.words import binary_buffers, combine, hash_words

#: Notices by licence family: how projects state their licence, and the licences' opening words.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
        " compliance with the License.",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met:",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "CC BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "Public domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"
        " this work. CC0 1.0 Universal",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation",
    ],
    "CC BY-ND": ["This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC BY-NC-SA": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC BY-NC-ND": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"
        " License.",
    ],
}

#: The families' short names, and the notices that are made with them.
SHORT_NAMES = {
    "MIT": "MIT",
    "Apache": "Apache-2.0",
    "BSD": "BSD-3-Clause",
    "GPL": "GPL-3.0",
    "LGPL": "LGPL-2.1",
    "MPL": "MPL-2.0",
    "CC BY": "CC-BY-4.0",
    "CC BY-SA": "CC-BY-SA-4.0",
    "CC BY-NC": "CC-BY-NC-4.0",
    "Public domain": "CC0-1.0",
    "AGPL": "AGPL-3.0",
    "CC BY-ND": "CC-BY-ND-4.0",
    "CC BY-NC-SA": "CC-BY-NC-SA-4.0",
    "CC BY-NC-ND": "CC-BY-NC-ND-4.0",
}
SHORT_NOTICES = ["SPDX-License-Identifier: {}", "License: {}", "Licensed under the {} License"]

#: The classifier sees the paragraphs of this many documents, those of smallest hashed id, as ordinary text.
SAMPLE_DOCUMENTS = 300

#: Training paragraphs made from each notice.
VARIANTS = 60

#: Share of a notice's n-grams that a confirmed paragraph holds, or share of the paragraph's that a notice holds.
MIN_OVERLAP = 0.6


_BLANKED = np.arange(256, dtype=np.uint8)
_BLANKED[[x for x in range(0x21, 0x7F) if not chr(x).isalnum()]] = 0x20


def _without_punctuation(data: np.ndarray) -> np.ndarray:
    """UTF-8 text with blanks for punctuation: ASCII's, U+0080 to U+00BF, and typographic quotes and dashes."""
    out = _BLANKED[data]
    for lead in (b"\xc2", b"\xe2\x80"):
        at = np.flatnonzero(data[: max(0, len(data) - len(lead))] == lead[0])
        at = at[data[at + len(lead) - 1] == lead[-1]]
        for k in range(len(lead) + 1):
            out[at + k] = 0x20
    return out


def _notices() -> list[list[str]]:
    """All notices of each family."""
    return [[*own, *(x.format(SHORT_NAMES[family]) for x in SHORT_NOTICES)] for family, own in NOTICES.items()]


def _ngrams(text: str) -> np.ndarray:
    """Distinct hashes of the word bigrams and trigrams of one paragraph."""
    data = _without_punctuation(np.frombuffer(text.encode(), np.uint8))
    words = hash_words(data, np.array([0, len(data)]))[0]
    return np.unique(np.concatenate([combine(words, 2), combine(words, 3)]))


@dataclass
class LicenceModel:
    """Weights of the known n-grams for each class (the last is ordinary text), and which of them each notice holds."""

    families: list[str]
    known: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    threshold: float
    notices: np.ndarray
    notice_family: np.ndarray
    nameless: np.ndarray

    def places(self, ngrams: np.ndarray) -> np.ndarray:
        """Place of each n-gram among the known ones, or -1."""
        at = np.searchsorted(self.known, ngrams).clip(max=len(self.known) - 1)
        return np.where(self.known[at] == ngrams, at, -1)

    def probabilities(self, places: np.ndarray) -> np.ndarray:
        """Class probabilities of a paragraph that holds these known n-grams."""
        logits = self.intercepts + self.weights[:, places].sum(axis=1)
        shares = np.exp(logits - logits.max())
        return shares / shares.sum()

    def overlaps(self, places: np.ndarray, n_ngrams: int) -> tuple[np.ndarray, np.ndarray]:
        """How far a paragraph and each family's closest notice cover each other; the families it holds a text of.

        Such a text is a notice without the licence's name, so no other family's notice resembles it.
        """
        common, sizes = self.notices[:, places].sum(axis=1), self.notices.sum(axis=1)
        closest = np.zeros(len(self.families))
        np.maximum.at(closest, self.notice_family, common / np.maximum(1, np.minimum(sizes, n_ngrams)))
        return closest, np.unique(self.notice_family[self.nameless & (common >= MIN_OVERLAP * sizes)])

    def resembles_notice(self, text: str) -> bool:
        """Whether a paragraph states a licence by name or by most of a notice; a few common words are not enough."""
        ngrams = _ngrams(text)
        places = self.places(ngrams)
        places = places[places >= 0]
        return _names_licence(text) or (len(places) >= 3 and self.overlaps(places, len(ngrams))[0].max() >= MIN_OVERLAP)


def _names_licence(text: str) -> bool:
    data = np.frombuffer(text.encode(), np.uint8)
    bounds = np.array([0, len(data)])
    return any(True for _ in named_licences(data, bounds, *hash_words(_without_punctuation(data), bounds)))


def _training_rows(ordinary: list[str]) -> list[tuple[int, str]]:
    """Labelled paragraphs: notices, whole or in part, amid ordinary words; ordinary text, some with a few of theirs."""
    draw = random.Random(20)
    unknown = len(NOTICES)
    rows = [(unknown, x) for x in ordinary]
    openings = [x.split(None, 30)[:30] for x in ordinary] or [[]]
    for label, notices in enumerate(_notices()):
        for words in (x.split() for x in notices):
            for _ in range(VARIANTS):
                size = draw.randint(min(len(words), max(3, len(words) * 3 // 4)), len(words))
                start = draw.randint(0, len(words) - size)
                around = draw.choice(openings)[: draw.choice([0, 0, 5, 20])]
                rows.append((label, " ".join([*around, *words[start : start + size]])))
                if len(words) < 4:
                    continue  # two of its words are most of the notice
                start = draw.randint(0, len(words) - 2)
                around = draw.choice(openings)
                rows.append((unknown, " ".join([*around, *words[start : start + 2], *around[:5]])))
    draw.shuffle(rows)
    return rows


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LicenceModel:
    """Fit the classifier on the notices and on the paragraphs of ``SAMPLE_DOCUMENTS`` documents."""
    known = np.unique(np.concatenate([_ngrams(x) for texts in _notices() for x in texts]))
    full = [(family, x) for family, texts in enumerate(NOTICES.values()) for x in texts]
    notices = np.array([np.isin(known, _ngrams(x)) for _, x in full])
    nameless = np.array([not _names_licence(x) for _, x in full])
    ids = docs.select(id_col).orderBy(F.xxhash64(id_col)).limit(SAMPLE_DOCUMENTS)
    sample = docs.join(F.broadcast(ids.distinct()), id_col, "left_semi").select(text_col).limit(SAMPLE_DOCUMENTS)
    lines = [x for row in sample.collect() for x in (row[0] or "").split("\n") if x.strip()]
    untrained = np.zeros((len(NOTICES) + 1, len(known)))
    family = np.array([x for x, _ in full])
    model = LicenceModel(list(NOTICES), known, untrained, untrained[:, 0], 0.5, notices, family, nameless)
    rows = _training_rows([x for x in lines if not model.resembles_notice(x)])
    places = [(label, [int(p) for p in model.places(_ngrams(x)) if p >= 0]) for label, x in rows]
    cut = len(places) * 4 // 5
    data = docs.sparkSession.createDataFrame(
        [(float(label), Vectors.sparse(len(known), sorted(at), [1.0] * len(at))) for label, at in places[:cut]],
        ["label", "features"],
    ).coalesce(1)
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, elasticNetParam=0.5, maxIter=60, standardization=False
    )
    fitted = regression.fit(data)
    model.weights, model.intercepts = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    held_out = [model.probabilities(np.array(at, int))[:-1].max() for label, at in places[cut:] if label == len(NOTICES)]
    model.threshold = float(max(0.5, np.quantile(held_out, 0.995))) if held_out else 0.5
    return model


def _scan(model: LicenceModel, texts: pa.Array) -> Iterator[tuple[int, list[dict]]]:
    """Number of paragraphs of each text and its licence statements."""
    data, bounds = binary_buffers(texts)
    data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
    words, first_word, starts = hash_words(_without_punctuation(data), bounds)
    breaks = np.flatnonzero(data == 0x0A)
    # Paragraphs end at line breaks and at the ends of texts; they are numbered through the batch.
    first = np.searchsorted(breaks, bounds) + np.arange(len(bounds))
    paragraph = np.searchsorted(breaks, starts) + np.repeat(np.arange(len(texts)), np.diff(first_word))
    likely = np.zeros(1 << 16, dtype=bool)
    likely[model.known & np.uint64(0xFFFF)] = True
    hits: set[int] = set()
    for width in (2, 3):
        grams = combine(words, width)
        at = np.flatnonzero(likely[grams & np.uint64(0xFFFF)])
        at = at[(model.places(grams[at]) >= 0) & (paragraph[at] == paragraph[at + width - 1])]
        hits.update(np.unique(paragraph[at]).tolist())
    named: dict[int, set[int]] = defaultdict(set)
    for word, name in named_licences(data, bounds, words, first_word, starts):
        named[int(paragraph[word])].add(model.families.index(name))
    found: dict[int, list[dict]] = {}
    for number in hits | named.keys():
        own = words[np.searchsorted(paragraph, number) : np.searchsorted(paragraph, number, "right")]
        ngrams = np.unique(np.concatenate([combine(own, 2), combine(own, 3)]))
        places = model.places(ngrams)
        places = places[places >= 0]
        shares = model.probabilities(places)
        overlaps, held = model.overlaps(places, len(ngrams))
        stated = named.get(number, set()).union(held.tolist())
        confirmed = bool(stated)
        likeliest = int(np.argmax(shares[:-1]))
        if not stated and shares[likeliest] >= model.threshold:
            stated = {likeliest}
            # Words that the notices of several families share tell none of them.
            confirmed = overlaps[likeliest] >= max(MIN_OVERLAP, np.delete(overlaps, likeliest).max() + 1e-9)
        if stated:
            found[number] = [
                {
                    "family": model.families[x],
                    "probability": float(shares[x]),
                    "overlap": float(overlaps[x]),
                    "confirmed": bool(confirmed),
                }
                for x in sorted(stated)
            ]
    numbers = np.array(sorted(found), dtype=np.int64)
    for lo, hi in zip(first[:-1], first[1:]):
        own = numbers[np.searchsorted(numbers, lo) : np.searchsorted(numbers, hi)]
        yield int(hi - lo), [{"paragraph": int(n - lo), **x} for n in own for x in found[int(n)]]


def find_licences(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, n_paragraphs, statements) per row of ``docs``.

    Each statement has its paragraph (lines, from 0), family, probability,
    overlap with the closest notice, and whether that or a name confirms it.
    A paragraph has a statement for each family it states.  A null or empty
    text is one empty paragraph.
    """
    measures = [("probability", pa.float64()), ("overlap", pa.float64()), ("confirmed", pa.bool_())]
    statement = pa.struct([("paragraph", pa.int64()), ("family", pa.string()), *measures])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                counts, found = zip(*_scan(model, part.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(statement))],
                    ["id", "n_paragraphs", "statements"],
                )

    kinds = "paragraph: bigint, family: string, probability: double, overlap: double, confirmed: boolean"
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_paragraphs long, statements array<struct<{kinds}>>"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``: its paragraphs, licence statements, and the confirmed families."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_licences(docs, train(docs))
    confirmed = F.filter("statements", lambda x: x["confirmed"])
    return found.withColumn("families", F.array_sort(F.array_distinct(F.transform(confirmed, lambda x: x["family"]))))
