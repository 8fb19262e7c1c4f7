"""Toxicity scores by a factorization machine over hashed terms.

Terms are words and word beginnings, hashed to 64 bits.  Besides a weight each term has a short factor vector, and
the products of the vectors score pairs: an insult next to a group's name can count for more than both alone.
Terms are learned in two steps.  Those linked to the label on their own come first.  What they leave unexplained is then
tested for every two terms together, so that words which are neutral alone are found by their company.  Links that chance
would explain count in neither step, so long texts gather no noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.flat import LETTER_BYTES, Words, mix, slices
from encore.llm.samples import held_out, label_sample

#: Labelled rows of each class to learn from, at most about.
SAMPLE_ROWS = 4000
#: Word beginnings of these many bytes are terms too.
STEMS = (5, 7)
FACTORS, ROUNDS, RATE, DECAY = 4, 200, 0.05, 2e-3
#: Terms need this many documents, and this many standard errors between the label and its mean.
MIN_DOCS, MIN_ERRORS = 4, 4.5
#: How many standard errors a pair's link must exceed the links of both its terms alone.
PAIR_MARGIN = 3
#: Terms whose pairs are counted at once; a block holds a number for each of them and each sampled row.
BLOCK_TERMS = 256
THRESHOLD = 0.3


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of all texts, and the row of each."""
    words = Words.of(texts, LETTER_BYTES)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.rows))
    lengths = words.ends - words.starts
    terms, owners = [words.hashes()], [rows]
    for size in STEMS:
        longer = lengths > size
        stems = words.span_hashes(words.starts[longer], words.starts[longer] + size)
        terms.append(mix(stems + np.uint64(size)))
        owners.append(rows[longer])
    return np.concatenate(terms), np.concatenate(owners)


@dataclass
class FactorizationMachine:
    """Bias, weights and factors of the known terms, which are sorted."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: np.ndarray, at: np.ndarray, n_rows: int) -> np.ndarray:
        """The log odds of each row from distinct pairs of a row and a place in ``terms``."""
        found = self.bias + np.bincount(rows, self.weights[at], n_rows)
        for factor in self.factors.T:
            found += (np.bincount(rows, factor[at], n_rows) ** 2 - np.bincount(rows, factor[at] ** 2, n_rows)) / 2
        return found

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance of the label for each text."""
        terms, rows = hashed_terms(texts)
        logits = np.full(len(texts), self.bias)
        if len(self.terms) and len(terms):
            at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            known = self.terms[at] == terms
            pairs = np.unique(rows[known] * len(self.terms) + at[known])
            logits = self.logits(*np.divmod(pairs, len(self.terms)), len(texts))
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit(terms: np.ndarray, rows: np.ndarray, labels: np.ndarray, prior: float) -> FactorizationMachine:
    """Learn from distinct (term, row) pairs and the rows' 0/1 labels; ``prior`` is the label's share in all data."""
    none = FactorizationMachine(np.zeros(0, np.uint64), _logit(prior), np.zeros(0), np.zeros((0, FACTORS)))
    if not len(terms) or labels.min() == labels.max():
        return none
    labels = labels.astype(np.float32)
    distinct, at = np.unique(terms), np.empty(len(terms), np.int32)
    for start in range(0, len(terms), 1 << 18):  # in pieces, for the sake of memory
        at[start : start + (1 << 18)] = np.searchsorted(distinct, terms[start : start + (1 << 18)])
    docs = np.bincount(at)
    mean = labels.mean()
    errors = (np.bincount(at, labels[rows]) - docs * mean) / np.sqrt(docs * mean * (1 - mean))
    chosen = (docs >= MIN_DOCS) & (errors >= min(MIN_ERRORS, 0.9 * errors[docs >= MIN_DOCS].max(initial=0)))
    chosen &= errors > 2
    model = _descend(distinct, at, rows, labels, chosen, prior) if chosen.any() else none
    company = paired_terms(at, rows, docs, labels, _seen(model, distinct, at, rows, labels, prior))
    if (company & ~chosen).any():
        chosen |= company
        model = _descend(distinct, at, rows, labels, chosen, prior)
    return model


def _seen(model: FactorizationMachine, distinct: np.ndarray, at: np.ndarray, rows: np.ndarray, labels: np.ndarray,
          prior: float) -> np.ndarray:
    """The model's score of each row, moved from the label's share in all data to that among the rows."""
    place = np.full(len(distinct), -1)
    place[np.searchsorted(distinct, model.terms)] = np.arange(len(model.terms))
    held = place[at] >= 0
    logits = model.logits(rows[held], place[at[held]], len(labels))
    return 1 / (1 + np.exp(-np.clip(logits - _logit(prior) + _logit(labels.mean()), -30, 30)))


def paired_terms(at: np.ndarray, rows: np.ndarray, docs: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Whether each term belongs to a pair that goes with the label more than chance and both its terms alone explain.

    The link of a pair is the sum of what ``scores`` leave unexplained in rows with both terms, in standard errors.
    """
    left = (labels - scores).astype(np.float32)
    spread = np.maximum(scores * (1 - scores), 0.01).astype(np.float32)
    found = np.zeros(len(docs), bool)
    toxic, mean = np.bincount(at, labels[rows], len(docs)), labels.mean()
    # The more pairs there are, the stronger a link chance can make; a pair then needs enough rows to reach that at all.
    least = np.sqrt(2 * np.log(max((toxic >= MIN_DOCS).sum(), 2) ** 2 / 0.02))
    able = np.flatnonzero(toxic >= max(MIN_DOCS, least**2 * mean / (1 - mean)))
    place = np.full(len(docs), -1, np.int32)
    place[able] = np.arange(len(able))
    held = place[at] >= 0
    places, owners = place[at[held]], rows[held]
    order = np.argsort(places, kind="stable")
    places, owners = places[order], owners[order]

    def block(start: int) -> np.ndarray:
        first, last = np.searchsorted(places, [start, start + BLOCK_TERMS])
        x = np.zeros((len(labels), min(BLOCK_TERMS, len(able) - start)), np.float32)
        x[owners[first:last], places[first:last] - start] = 1
        return x

    def links(x: np.ndarray, y: np.ndarray | None = None) -> np.ndarray:
        if y is None:
            return (left @ x) / np.sqrt(np.maximum(spread @ x, 1e-6))
        return (x.T @ (left[:, None] * y)) / np.sqrt(np.maximum(x.T @ (spread[:, None] * y), 0.5))

    starts = range(0, len(able), BLOCK_TERMS)
    for one in starts:
        x = block(one)
        for other in starts[one // BLOCK_TERMS :]:
            y = block(other)
            alone = np.maximum(np.maximum(links(x), 0)[:, None], np.maximum(links(y), 0)[None, :])
            strong = links(x, y) >= np.maximum(least, alone + PAIR_MARGIN)
            found[able[one : one + x.shape[1]][strong.any(axis=1)]] = True
            found[able[other : other + y.shape[1]][strong.any(axis=0)]] = True
    return found


def _descend(distinct: np.ndarray, at: np.ndarray, rows: np.ndarray, labels: np.ndarray, chosen: np.ndarray,
             prior: float) -> FactorizationMachine:
    """Fit weights and factors of the ``chosen`` terms."""
    mean = labels.mean()
    place = np.cumsum(chosen) - 1
    held = chosen[at]
    x = np.zeros((len(labels), int(chosen.sum())), np.float32)
    x[rows[held], place[at[held]]] = 1
    # classes are sampled apart, so rows are weighted back to their shares in all data
    weight = np.where(labels == 1, prior / mean, (1 - prior) / (1 - mean)).astype(np.float32)
    rng = np.random.default_rng(5)
    shapes = (np.full(1, _logit(prior)), np.zeros(x.shape[1]), rng.normal(0, 0.05, (x.shape[1], FACTORS)))
    values = [v.astype(np.float32) for v in shapes]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for turn in range(1, ROUNDS + 1):
        bias, weights, factors = values
        sums = x @ factors
        logits = bias + x @ weights + (sums**2 - x @ factors**2).sum(axis=1) / 2
        off = weight * (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / np.float32(len(labels))
        slopes = [
            np.array([off.sum()]),
            x.T @ off + DECAY / 10 * weights,
            x.T @ (off[:, None] * sums) - (x.T @ off)[:, None] * factors + DECAY * factors,
        ]
        for i, slope in enumerate(slopes):  # Adam
            first[i] += 0.1 * (slope - first[i])
            second[i] += 0.001 * (slope**2 - second[i])
            step = first[i] / (1 - 0.9**turn) / (np.sqrt(second[i] / (1 - 0.999**turn)) + 1e-8)
            values[i] = (values[i] - RATE * step).astype(np.float32)
    return FactorizationMachine(distinct[chosen], float(values[0][0]), values[1], values[2])


def _logit(share: float) -> float:
    share = min(max(share, 1e-4), 1 - 1e-4)
    return float(np.log(share / (1 - share)))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            terms, rows = hashed_terms(batch["text"])
            order = np.lexsort((terms, rows))
            terms, rows = terms[order], rows[order]
            new = np.ones(len(terms), bool)
            new[1:] = (np.diff(rows) > 0) | (terms[1:] != terms[:-1])
            terms, rows = terms[new], rows[new]
            found = [terms[a:b].tobytes() for a, b in zip(
                np.searchsorted(rows, np.arange(batch.num_rows)),
                np.searchsorted(rows, np.arange(batch.num_rows), side="right"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.binary())], names=["label", "terms"])


def learn(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on at most about ``sample_rows`` labelled documents of each class, none of them held out."""
    usable = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).filter(~held_out() & F.col("label").isin(0, 1))
    shares = usable.agg(F.avg("label")).first()[0]
    if shares is None:
        return fit(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0), 0.0)
    sample = label_sample(usable, "label", sample_rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    found = texts.select("text", "label").mapInArrow(_terms, "label int, terms binary").toPandas()
    lists = frequent_terms([np.frombuffer(x, np.uint64) for x in found.pop("terms")])
    if not lists:
        return fit(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0), shares)
    rows = np.repeat(np.arange(len(lists), dtype=np.int32), [len(x) for x in lists])
    return fit(np.concatenate(lists), rows, found["label"].to_numpy(float), shares)


def frequent_terms(lists: list[np.ndarray]) -> list[np.ndarray]:
    """The distinct terms of each document without those of too few documents to be learned, which are most of them."""
    if not lists:
        return lists
    every = np.concatenate(lists)
    every.sort()
    again = every[MIN_DOCS - 1 :]
    frequent = np.unique(again[again == every[: len(again)]])
    if not len(frequent):
        return [x[:0] for x in lists]
    return [x[frequent[np.minimum(np.searchsorted(frequent, x), len(frequent) - 1)] == x] for x in lists]


def without_toxic(docs: DataFrame, labels: DataFrame, label_col: str = "toxic") -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below the threshold, in one pass over the texts."""
    machine = learn(docs, labels, label_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                yield batch.filter(pa.array(machine.scores(batch["text"]) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame, label_col: str = "toxic") -> DataFrame:
    """Score every whole text.

    ``docs`` has doc_id and text; ``labels`` has doc_id and a 0/1 label.  Returns a row per document: ``doc_id``,
    ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.3).  A null or empty text gets the score
    of a text without known terms.  Without usable labels that is the lowest score.  Repeated rows are scored alike.
    """
    machine = learn(docs, labels, label_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                scores = pa.array(machine.scores(batch["text"]), pa.float64())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], scores], names=names)

    names = ["doc_id", "held_out", "score"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", held_out().alias("held_out"), F.col("text").cast("string").alias("text"))
    scored = rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
