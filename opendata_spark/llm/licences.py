"""Licence notices in texts.

A passage of a paragraph that holds most of a usual notice's wording, over however
many lines, goes to a classifier trained on such notices: multinomial logistic
regression over hashed word n-grams, with a class for text that is no licence. Its
probabilities are calibrated on notices held back from training.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.llm.words import gram_hashes, map_rows, utf8, word_hashes, word_lines
from opendata_spark.session import ship_package
from opendata_spark.sources.tables import read_table

#: Usual short notices and standard file headers of each licence family.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an"
        ' "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ],
    "creative-commons": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "To view a copy of this license, visit https://creativecommons.org/licenses/by/4.0/",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty"
        " of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy.",
        "Use of this source code is governed by an MIT-style license.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "proprietary": ["All rights reserved.", "Copyright. All rights reserved."],
}
FAMILIES = ["none", *TEMPLATES]
BITS = 16
SEPARATORS = bytes(c if chr(c).isalnum() or c in b"\t\n\r" else 32 for c in range(128)) + bytes(range(128, 256))


def plain_words(text: str | None) -> bytes:
    return utf8(text).lower().translate(SEPARATORS)


def grams(text: str | None) -> np.ndarray:
    """Hashes of a text's words and pairs of words, in lower case."""
    words = word_hashes(plain_words(text))
    return np.concatenate([words, gram_hashes(words, 2)])


def paragraphs(text: str | None) -> np.ndarray:
    """The number of the paragraph, from 1, that each line of a text lies in; blank lines part paragraphs."""
    filled = np.array([bool(line.strip()) for line in (text or "").split("\n")])
    return np.cumsum(filled & ~np.append(False, filled[:-1]))


def slots(found: np.ndarray) -> np.ndarray:
    return (found & np.uint64((1 << BITS) - 1)).astype(np.int64)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Template:
    family: int
    n_words: int
    grams: np.ndarray


def usual_notices() -> list[Template]:
    return [
        Template(FAMILIES.index(family), len(plain_words(text).split()), np.unique(grams(text)))
        for family, notices in TEMPLATES.items()
        for text in notices
    ]


def held(templates: list[Template], found: np.ndarray) -> np.ndarray:
    """The share of each template's words and pairs that is in ``found``, or a little more: only parts of the hashes are compared."""
    present = np.zeros(1 << BITS, bool)
    present[slots(found)] = True
    return np.array([present[slots(t.grams)].mean() for t in templates])


def passages(template: Template, words: np.ndarray, ends: np.ndarray, agree: float) -> Iterator[tuple[int, int]]:
    """First word and end of each passage that holds a share of at least ``agree`` of a template.

    ``ends`` has the end of each word's paragraph. A passage may have half as many words again as the template, and four."""
    pairs = np.append(gram_hashes(words, 2), np.uint64(0))
    known, known_pairs = np.isin(words, template.grams), np.isin(pairs, template.grams)
    total = np.append(0, np.cumsum(known.astype(np.int64) + known_pairs))
    stops = np.minimum(np.arange(len(words)) + template.n_words * 3 // 2 + 4, ends)
    # Repeated words count again here, so no passage is missed.
    starts = np.flatnonzero(known & (total[stops] - total[:-1] >= agree * len(template.grams)))

    def best_end(start: int) -> tuple[float, int, int]:
        stop = stops[start]
        here, first = np.unique(np.concatenate([words[start:stop], pairs[start : stop - 1]]), return_index=True)
        first = first[np.isin(here, template.grams)]
        last = np.where(first < stop - start, first, first - (stop - start) + 1)
        return len(first) / len(template.grams), start, start + int(last.max()) + 1

    i = 0
    while i < len(starts):
        share, start, end = best_end(starts[i])
        if share < agree:
            i += 1
            continue
        _, start, end = max(best_end(s) for s in starts[i : np.searchsorted(starts, end)])
        yield int(start), int(end)
        i = np.searchsorted(starts, end)


@dataclass(frozen=True)
class LicenceModel:
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    templates: list[Template]

    def probability(self, words: np.ndarray, family: int) -> float:
        own = np.unique(slots(np.concatenate([words, gram_hashes(words, 2)])))
        return float(softmax((self.weights[own].sum(axis=0) / np.sqrt(len(own)) + self.bias) / self.temperature)[family])

    def notices(self, text: str | None, paragraph: np.ndarray, least: float, agree: float) -> list[tuple[int, str, float]]:
        """First line, family and probability of each licence notice in a text, whose lines lie in ``paragraph``."""
        data = plain_words(text)
        words = word_hashes(data)
        likely = np.flatnonzero(held(self.templates, np.concatenate([words, gram_hashes(words, 2)])) >= agree)
        if not len(likely):
            return []
        line = word_lines(data)
        ends = np.searchsorted(paragraph[line], paragraph[line], side="right")
        found = []
        for template in (self.templates[i] for i in likely):
            for start, end in passages(template, words, ends, agree):
                p = self.probability(words[start:end], template.family)
                if p >= least:
                    found.append((template.family, start, end, p))
        out = []
        for family, start, end, p in sorted(found):
            # Two templates of a family may find the same notice.
            if out and out[-1][0] == family and start < out[-1][2]:
                out[-1] = (family, out[-1][1], max(end, out[-1][2]), max(p, out[-1][3]))
            else:
                out.append((family, start, end, p))
        return sorted((int(line[start]), FAMILIES[family], p) for family, start, _, p in out)


def training_notices(background: list[str], copies: int, seed: int = 7) -> list[tuple[str, int]]:
    """Notices inside other words and with a word missing now and then, and plain paragraphs."""
    rng = random.Random(seed)
    words = [w for text in background for w in text.split()[:50]] or ["text"]
    rows = [(text, 0) for text in background]
    rows += [(" ".join(rng.choices(words, k=rng.randint(1, 40))), 0) for _ in range(copies * 10)]
    for family, notices in TEMPLATES.items():
        for i in range(copies):
            notice = notices[i % len(notices)].split()
            if len(notice) > 4 and rng.random() < 0.3:
                del notice[rng.randrange(len(notice))]
            around = [rng.choices(words, k=rng.choice([0, 0, 3, 10])) for _ in range(2)]
            rows.append((" ".join([*around[0], *notice, *around[1]]), FAMILIES.index(family)))
    rng.shuffle(rows)
    return rows


def fit_licences(background: list[str], copies: int = 150, rounds: int = 150, rate: float = 0.5) -> LicenceModel:
    """Trains on four fifths of the notices and calibrates on the rest."""
    templates = usual_notices()
    plain = [t for t in background if held(templates, grams(t)).max() < 0.5]
    rows = [(np.unique(slots(grams(text))), label) for text, label in training_notices(plain, copies)]
    rows = [r for r in rows if len(r[0])]
    cut = len(rows) * 4 // 5

    def flat(part: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(s) for s, _ in part])
        return np.concatenate([s for s, _ in part]), np.cumsum(sizes) - sizes, np.sqrt(sizes)[:, None], np.array([y for _, y in part])

    at, first, scale, labels = flat(rows[:cut])
    row = np.repeat(np.arange(cut), np.diff(first, append=len(at)))
    used, place = np.unique(at, return_inverse=True)
    truth = np.eye(len(FAMILIES))[labels]
    w, b = np.zeros((len(used), len(FAMILIES))), np.zeros(len(FAMILIES))
    speed = np.full_like(w, 1e-8)
    for _ in range(rounds):
        slope = softmax(np.add.reduceat(w[place], first) / scale + b) - truth
        step = np.stack([np.bincount(place, (slope / scale)[row, k], len(used)) for k in range(len(b))], axis=1) / cut + 1e-5 * w
        speed += step**2
        w -= rate * step / np.sqrt(speed)
        b -= rate * slope.mean(axis=0)
    weights = np.zeros((1 << BITS, len(FAMILIES)))
    weights[used] = w
    at, first, scale, labels = flat(rows[cut:])
    z = np.add.reduceat(weights[at], first) / scale + b
    losses = {t: -np.log(softmax(z / t)[np.arange(len(z)), labels] + 1e-12).mean() for t in np.geomspace(0.25, 8, 21)}
    return LicenceModel(weights.astype(np.float32), b, float(min(losses, key=losses.get)), templates)


def scan_licences(documents: DataFrame, sample_rows: int = 500, least: float = 0.5, agree: float = 0.7) -> DataFrame:
    """Licence notices in each row of ``documents``: ``doc_id``, ``n_paragraphs`` and ``notices``.

    Blank lines part paragraphs. ``notices`` has the line that each one starts in, its
    family and probability. Plain text for training comes from
    ``sample_rows`` rows. Null and empty texts have no paragraphs."""
    spark = documents.sparkSession
    ship_package(spark)
    sample = documents.select(F.substring("text", 1, 2000).alias("text")).where("text is not null").limit(sample_rows).collect()
    model = spark.sparkContext.broadcast(fit_licences([line for (text,) in sample for line in text.split("\n")[:5] if line.strip()]))

    def scanned(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            paragraph = paragraphs(text)
            found = model.value.notices(text, paragraph, least, agree)
            yield doc_id, int(paragraph[-1]), [{"line": i, "family": f, "probability": p} for i, f, p in found]

    schema = "doc_id string, n_paragraphs long, notices array<struct<line:int,family:string,probability:double>>"
    found = map_rows(documents.select(F.col("doc_id").cast("string"), "text"), scanned, schema)
    return found.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its paragraphs, the licence families found (sorted), and the likeliest notice's probability."""
    found = scan_licences(read_table(spark, tables_dir, "documents"))
    families = F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["family"])))
    return found.select(
        "doc_id", "n_paragraphs", F.array_join(families, ",").alias("licences"), F.array_max(F.transform("notices", lambda n: n["probability"])).alias("probability")
    )
