"""License scan: an exact set-similarity join between text blocks and license notices.

A block is any run of as many words as a notice has, and a quarter more.  It matches if it holds at least nine tenths of
the notice's distinct words.  Testing every run would be slow, so the words of all notices are ordered by how often the
whole corpus uses them, and three filters leave few places to look at, without losing a match:

* prefix: a match lacks at most a tenth of a notice's words, so it holds one of its rarest words;
* position: if that is the rarest word they share, all others shared come later in the order;
* length: enough of those must stand within a block's length around it.

Counting words takes one pass over the corpus and matching another.  Only the counts of the notices' own words reach the
driver.  Texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.flat import Words, slices

#: Digits, letters and all characters beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: Phrases that name a license outright, and the license.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Notices of common licenses: license and wording.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
               "compliance with the License."),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("bsd", "Released under the BSD license"),
    ("cc", "Licensed under CC BY 4.0"),
    ("cc", "Licensed under CC BY SA 4.0"),
    ("cc", "Licensed under CC BY NC 4.0"),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]
#: The share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.9


def words_of(text: str) -> list[str]:
    """The words of a short text, by the same rule as in documents."""
    found = Words.of(pa.array([text]), WORD_BYTES)
    data = found.data.tobytes()
    return [data[a:b].lower().decode() for a, b in zip(found.starts, found.ends, strict=True)]


@dataclass
class Notice:
    """A license notice as a set of word numbers, the rarest in the corpus first."""

    label: str
    tokens: np.ndarray
    needed: int
    length: int


class Vocabulary:
    """All words of notices and phrases; finds them in texts by their 64-bit hashes."""

    def __init__(self, texts: list[str]):
        self.words = sorted({w for text in texts for w in words_of(text)})
        hashes = Words.of(pa.array(self.words), WORD_BYTES).hashes() if self.words else np.zeros(0, np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def numbers(self, found: Words, chunk: int = 1 << 17) -> np.ndarray:
        """The number of each word of the texts, -1 for words of no notice or phrase."""
        numbers = np.full(len(found.starts), -1, np.int32)
        for at in range(0, len(numbers) if len(self.hashes) else 0, chunk):
            hashes = found.span_hashes(found.starts[at : at + chunk], found.ends[at : at + chunk])
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            numbers[at : at + chunk] = np.where(self.hashes[place] == hashes, self.order[place], -1)
        return numbers


def word_counts(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often all texts use each word of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.words), np.int64)
        for batch in batches:
            for part in slices(batch):
                numbers = vocabulary.numbers(Words.of(part["text"], WORD_BYTES))
                total += np.bincount(numbers[numbers >= 0], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["word", "n"])

    counts = np.zeros(len(vocabulary.words), np.int64)
    for row in texts.mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"]] = row["n"]
    return counts


def ordered_notices(notices: list[tuple[str, str]], vocabulary: Vocabulary, counts: np.ndarray,
                    containment: float) -> list[Notice]:
    """The notices with their words in the order of the corpus, rarest first."""
    number = {word: i for i, word in enumerate(vocabulary.words)}
    found = []
    for label, text in notices:
        words = words_of(text)
        tokens = sorted({number[w] for w in words}, key=lambda i: (counts[i], i))
        needed = max(1, math.ceil(containment * len(tokens) - 1e-9))
        found.append(Notice(label, np.array(tokens), needed, len(words) + len(words) // 4))
    return [n for n in found if len(n.tokens)]


def places(notice: Notice, numbers: np.ndarray) -> np.ndarray:
    """Words of the texts that may be the rarest shared word of a matching block."""
    rank = np.full(int(numbers.max(initial=-1)) + 2, -1)
    known = notice.tokens < len(rank) - 1
    rank[notice.tokens[known]] = np.flatnonzero(known)
    at = np.flatnonzero(rank[numbers] >= 0)
    ranks = rank[numbers[at]]
    found = []
    for first in range(len(notice.tokens) - notice.needed + 1):
        anchors = at[ranks == first]
        if len(anchors):
            later = at[ranks >= first]
            near = np.searchsorted(later, anchors + notice.length) - np.searchsorted(later, anchors - notice.length + 1)
            found.append(anchors[near >= notice.needed])
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def blocks(notice: Notice, numbers: np.ndarray, anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """All matching blocks around ``anchors`` in one text: first and last shared word, and the share of the notice.

    Blocks that overlap are joined to one, with their greatest share.
    """
    tokens, found = set(notice.tokens.tolist()), []
    near = np.unique(np.concatenate([np.arange(max(0, a - notice.length + 1), min(len(numbers), a + notice.length))
                                     for a in anchors]))
    at = [i for i in near.tolist() if int(numbers[i]) in tokens]
    held: dict[int, int] = {}
    first = 0
    for last, place in enumerate(at):
        word = int(numbers[place])
        held[word] = held.get(word, 0) + 1
        while place - at[first] >= notice.length:
            word = int(numbers[at[first]])
            held[word] -= 1
            if not held[word]:
                del held[word]
            first += 1
        if len(held) >= notice.needed:
            share = len(held) / len(tokens)
            if found and at[first] <= found[-1][1]:
                found[-1] = (found[-1][0], place, max(share, found[-1][2]))
            else:
                found.append((at[first], place, share))
    return found


RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
          "blocks array<struct<label: string, first_word: long, last_word: long, containment: double>>")
BLOCKS = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                             ("containment", pa.float64())]))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, phrases: dict[str, str] | None = None,
                  containment: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licenses that each text names or quotes.

    Returns a row per input row: its id as ``doc_id``, ``n_words``, ``n_base`` (places where the words of a phrase
    stand one after another), ``first_word`` and ``last_word`` (the smallest and largest start of these, counted from
    0), ``base_labels`` (licenses of the phrases found), ``labels`` (those of matching blocks too), ``score`` (1 with a
    phrase, else the greatest share of a notice in a matching block, else 0) and ``blocks``.

    A null text counts as empty: no words, no labels, score 0.  Repeated rows and ids are judged row by row, an empty
    table gives an empty result, and other columns are left aside.
    """
    notices, phrases = NOTICES if notices is None else notices, PHRASES if phrases is None else phrases
    vocabulary = Vocabulary([text for _, text in notices] + list(phrases))
    number = {word: i for i, word in enumerate(vocabulary.words)}
    spelled = [([number[w] for w in words_of(phrase)], label) for phrase, label in phrases.items()]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = ordered_notices(notices, vocabulary, word_counts(texts.select("text"), vocabulary), containment)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _scan(part, vocabulary, spelled, ordered)

    return texts.mapInArrow(scan, f"doc_id {docs.schema[id_col].dataType.simpleString()}, {RESULT}")


def _scan(part: pa.RecordBatch, vocabulary: Vocabulary, phrases: list[tuple[list[int], str]],
          notices: list[Notice]) -> pa.RecordBatch:
    found = Words.of(part["text"], WORD_BYTES)
    numbers, rows = vocabulary.numbers(found), found.rows
    starts: dict[int, list[tuple[int, str]]] = {}
    for words, label in phrases:
        hits = numbers[: max(0, len(numbers) - len(words) + 1)] == words[0]
        for offset, word in enumerate(words[1:], 1):
            hits &= numbers[offset : offset + len(hits)] == word
        at = np.flatnonzero(hits)
        owner = np.searchsorted(rows, at, "right") - 1
        inside = at + len(words) <= rows[owner + 1]  # not across two texts
        for row, place in zip(owner[inside].tolist(), at[inside].tolist(), strict=True):
            starts.setdefault(row, []).append((place - int(rows[row]), label))
    matches: dict[int, list[dict]] = {}
    for notice in notices:
        at = places(notice, numbers)
        owner = np.searchsorted(rows, at, "right") - 1
        for row in np.unique(owner).tolist():
            first, last = int(rows[row]), int(rows[row + 1])
            for start, end, share in blocks(notice, numbers[first:last], at[owner == row] - first):
                matches.setdefault(row, []).append(
                    {"label": notice.label, "first_word": start, "last_word": end, "containment": share})
    n = part.num_rows
    base = [starts.get(i, []) for i in range(n)]
    held = [sorted(matches.get(i, []), key=lambda m: (m["first_word"], m["last_word"], m["label"])) for i in range(n)]
    labels = [{label for _, label in b} for b in base]
    return pa.RecordBatch.from_arrays([
        part["doc_id"],
        pa.array(np.diff(rows), pa.int64()),
        pa.array([len({p for p, _ in b}) if b else 0 for b in base], pa.int64()),
        pa.array([min(b)[0] if b else None for b in base], pa.int64()),
        pa.array([max(b)[0] if b else None for b in base], pa.int64()),
        pa.array([",".join(sorted(x)) for x in labels]),
        pa.array([",".join(sorted(x | {m["label"] for m in h})) for x, h in zip(labels, held, strict=True)]),
        pa.array([1.0 if b else max((m["containment"] for m in h), default=0.0) for b, h in zip(base, held, strict=True)]),
        pa.array(held, BLOCKS),
    ], names=["doc_id", *(c.split()[0] for c in RESULT.split(", ")[:7]), "blocks"])
