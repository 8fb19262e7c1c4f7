"""Languages of the words in code-switched text, by a linear-chain conditional random field.

Each word gets scores from learned weights of its beginnings and endings, its byte trigrams and, where it is in the
learned lexicon, the word itself.  Learned transitions tie neighbours together, and forward-backward gives each
word's chance of each language.  A long text is worked through in chains of words that tell each other what their ends
say, which gives the same chances as one chain over the whole text.  A document's language is the one with the highest
mean over all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.flat import LETTER_BYTES, LOWER_BYTES, Words, pieces, slices
from encore.llm.samples import held_out, label_sample

#: Documents of each language to learn from, at most about.
SAMPLE_ROWS = 300
#: Words in one chain; longer texts are several linked chains.
CHAIN = 64
#: Texts are labelled in slices of about this many bytes, longer ones in pieces.
TEXT_BYTES = 1_000_000
#: Rows of the weight table that trigrams and affixes are hashed to, as a power of two.
TABLE_BITS = 15
#: A lexicon word occurs in this many of the learning documents.
LEXICON_DOCS = 5
EPOCHS, RATE, BATCH = 8, 0.3, 64
UNKNOWN = "und"


def _affixes(words: Words) -> np.ndarray:
    """For each word the table rows of its first two and three and its last two and three bytes."""
    last = len(words.data) - 1
    take = [LOWER_BYTES[words.data[np.clip(at, 0, last)]].astype(np.uint64) for at in (
        words.starts, np.minimum(words.starts + 1, words.ends - 1), np.minimum(words.starts + 2, words.ends - 1),
        words.ends - 1, np.maximum(words.ends - 2, words.starts), np.maximum(words.ends - 3, words.starts))]
    codes = []
    for kind, (a, b, c) in enumerate(((take[0], take[1], None), take[:3], (take[3], take[4], None), take[3:])):
        code = a | (b << np.uint64(8)) | ((c << np.uint64(16)) if c is not None else np.uint64(0))
        codes.append(_rows(code | np.uint64((kind + 1) << 24)))
    return np.stack(codes)


def _rows(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all byte trigrams inside words, and the first of each word; short words have one, padded."""
    counts = np.maximum(words.ends - words.starts - 2, 1)
    firsts = np.cumsum(counts) - counts
    at = np.arange(int(counts.sum())) + np.repeat(words.starts - firsts, counts)
    data = np.append(LOWER_BYTES[words.data], np.zeros(2, np.uint8)).astype(np.uint64)
    return _rows(data[at] | (data[at + 1] << np.uint64(8)) | (data[at + 2] << np.uint64(16))), firsts


def _chains(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of all chains as a table with CHAIN columns, which of its cells hold a word, and the n + 1 chain
    offsets of the texts."""
    counts = np.diff(words.rows)
    chains = -(-counts // CHAIN)
    owner = np.repeat(np.arange(len(counts)), chains)
    first = words.rows[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(chains) - chains, chains)) * CHAIN
    cells = first[:, None] + np.arange(CHAIN)
    return cells, cells < words.rows[owner + 1][:, None], np.append(0, np.cumsum(chains))


@dataclass
class LanguageChain:
    """Weights of the conditional random field."""

    labels: list[str]
    table: np.ndarray
    lexicon: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: Words) -> np.ndarray:
        """The score of each label for each word."""
        trigrams, firsts = _trigrams(words)
        scores = np.add.reduceat(self.table[trigrams], firsts, axis=0)
        for rows in _affixes(words):
            scores += self.table[rows]
        return scores + self.lexicon_weights[self._entries(words.hashes())]

    def _entries(self, hashes: np.ndarray) -> np.ndarray:
        """The lexicon entry of each word, or the empty last one."""
        if not len(self.lexicon):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == hashes, at, len(self.lexicon))

    def marginals(self, chances: np.ndarray, held: np.ndarray, before: np.ndarray | float = 1.0,
                  after: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray | None]:
        """Forward-backward over all chains at once: the chance of each label per cell, and of each label pair in all.

        ``before`` and ``after`` are what the words around each chain say about its first and last word.
        """
        step = np.exp(self.transitions)
        forward, backward = np.empty_like(chances), np.empty_like(chances)
        for t in range(CHAIN):
            now = chances[:, t] * (forward[:, t - 1] @ step if t else before)
            forward[:, t] = now / now.sum(axis=1, keepdims=True)
        backward[:, -1] = after
        for t in range(CHAIN - 2, -1, -1):
            now = (chances[:, t + 1] * backward[:, t + 1]) @ step.T
            backward[:, t] = np.where(held[:, t + 1, None], now / now.sum(axis=1, keepdims=True), after)
        both = forward * backward
        ahead = chances[:, 1:] * backward[:, 1:]
        pairs = forward[:, :-1, :, None] * step * ahead[:, :, None, :] if len(held) <= BATCH else None
        if pairs is not None:
            pairs = (pairs / pairs.sum(axis=(2, 3), keepdims=True) * held[:, 1:, None, None]).sum(axis=(0, 1))
        return both / both.sum(axis=2, keepdims=True), pairs

    def spans(self, chances: np.ndarray, held: np.ndarray) -> np.ndarray:
        """For each chain the weight of each label of its first word with each label of its last one, up to scale."""
        step, size = np.exp(self.transitions), len(self.labels)
        spans = np.eye(size, dtype=chances.dtype) * chances[:, 0, None]
        for t in range(1, CHAIN):
            now = (spans.reshape(-1, size) @ step).reshape(spans.shape) * chances[:, t, None]
            spans = np.where(held[:, t, None, None], now / now.sum(axis=(1, 2), keepdims=True), spans)
        return spans

    def messages(self, spans: np.ndarray, rows: np.ndarray, first: np.ndarray | float = 1.0,
                 last: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """What each chain hears from the chains before and after it; ``rows`` has the n + 1 chain offsets of the texts.

        ``first`` and ``last`` are what the outer chains of each text hear.
        """
        step, counts = np.exp(self.transitions), np.diff(rows)
        before, after = np.ones((2, *spans.shape[:2]), spans.dtype)
        before[:], after[:] = first, last
        for k in range(1, int(counts.max(initial=0))):
            at = rows[:-1][counts > k] + k
            now = (before[at - 1, None] @ spans[at - 1])[:, 0] @ step
            before[at] = now / now.sum(axis=1, keepdims=True)
            at = rows[1:][counts > k] - 1 - k
            now = (spans[at + 1] @ after[at + 1, :, None])[:, :, 0] @ step.T
            after[at] = now / now.sum(axis=1, keepdims=True)
        return before, after

    def whole_span(self, text: pa.Array) -> np.ndarray:
        """The span of all words of one text."""
        words = Words.of(text)
        cells, held, _ = _chains(words)
        step, whole = np.exp(self.transitions), None
        for span in self.spans(_chances(self.emissions(words), cells, held), held):
            whole = span if whole is None else whole @ step @ span
            whole = whole / whole.sum()
        return whole

    def label_words(self, texts: pa.Array, first: np.ndarray | float = 1.0,
                    last: np.ndarray | float = 1.0) -> tuple[Words, np.ndarray]:
        """The words of all texts and each word's chance of each label."""
        words = Words.of(texts)
        if not len(words.starts):
            return words, np.zeros((0, len(self.labels)))
        cells, held, rows = _chains(words)
        chances = _chances(self.emissions(words), cells, held)
        spans = np.ones((len(cells), len(self.labels), len(self.labels)), chances.dtype)
        linked = np.repeat(np.diff(rows) > 1, np.diff(rows))
        spans[linked] = self.spans(chances[linked], held[linked])
        return words, self.marginals(chances, held, *self.messages(spans, rows, first, last))[0][held]


def _chances(scores: np.ndarray, cells: np.ndarray, held: np.ndarray) -> np.ndarray:
    """The weight of each label for the word in each cell, at most 1."""
    return np.exp(scores - scores.max(axis=1, keepdims=True))[np.where(held, cells, 0)]


def fit(texts: list[str], labels: list[str]) -> LanguageChain:
    """Learn from documents of one language each.

    A learning chain is made of word runs of several documents, so that the transitions see switches.
    """
    names = sorted(set(labels))
    words = Words.of(pa.array(texts, pa.string()))
    hashes, sizes = words.hashes(), np.diff(words.rows)
    owner = np.repeat(np.arange(len(texts)), sizes)
    pairs = np.unique(np.stack([hashes, owner.astype(np.uint64)]), axis=1)
    found, docs = np.unique(pairs[0], return_counts=True)
    lexicon = found[docs >= LEXICON_DOCS]
    model = LanguageChain(names, np.zeros((1 << TABLE_BITS, len(names)), np.float32), lexicon,
                          np.zeros((len(lexicon) + 1, len(names)), np.float32), np.eye(len(names), dtype=np.float32))
    if len(names) < 2 or not len(words.starts):
        return model
    truth = np.array([names.index(x) for x in labels])[owner]
    rng = np.random.default_rng(3)
    usable = np.flatnonzero(sizes)
    trigrams, firsts = _trigrams(words)
    bounds = np.append(firsts, len(trigrams))
    affixes, entries = _affixes(words), model._entries(hashes)
    sums = [np.full_like(x, 1e-6) for x in (model.table, model.lexicon_weights, model.transitions)]
    for _ in range(EPOCHS * max(1, len(usable) // BATCH)):
        # four runs of up to 16 words, mostly of one document, sometimes of others
        runs = rng.choice(usable, (BATCH, 4))
        runs = np.where(rng.random((BATCH, 4)) < 0.7, runs[:, :1], runs)
        starts = words.rows[runs] + (rng.random((BATCH, 4)) * sizes[runs]).astype(np.int64)
        picked = starts[:, :, None] + np.arange(CHAIN // 4)
        picked = np.minimum(picked, words.rows[runs + 1][:, :, None] - 1).reshape(BATCH, CHAIN)
        flat = picked.ravel()
        spans = bounds[flat + 1] - bounds[flat]
        heads = np.cumsum(spans) - spans
        grams = trigrams[np.arange(int(spans.sum())) + np.repeat(bounds[flat] - heads, spans)]
        scores = np.add.reduceat(model.table[grams], heads, axis=0) + model.lexicon_weights[entries[flat]]
        for rows in affixes:
            scores += model.table[rows[flat]]
        cells = np.arange(len(flat)).reshape(BATCH, CHAIN)
        held = np.ones_like(cells, bool)
        chances, pairs = model.marginals(_chances(scores, cells, held), held)
        off = chances.reshape(len(flat), -1).copy()
        off[np.arange(len(flat)), truth[flat]] -= 1
        seen = np.zeros_like(model.transitions)
        np.add.at(seen, (truth[picked[:, :-1]], truth[picked[:, 1:]]), 1)
        places = np.concatenate([grams, *(rows[flat] for rows in affixes)])
        slopes = np.concatenate([np.repeat(off, spans, axis=0), *[off] * len(affixes)])
        table = np.stack([np.bincount(places, s, 1 << TABLE_BITS) for s in slopes.T], axis=1)
        lex = np.stack([np.bincount(entries[flat], s, len(lexicon) + 1) for s in off.T], axis=1)
        lex[-1] = 0
        for total, value, slope in zip(sums, (model.table, model.lexicon_weights, model.transitions),
                                       (table, lex, pairs - seen), strict=True):
            slope = slope / len(flat) + 1e-6 * value
            total += slope**2
            value -= RATE * slope / np.sqrt(total)
    return model


def learn(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageChain:
    """Fit on at most about ``sample_rows`` documents of each language, none of them held out."""
    sample = label_sample(docs.filter(~held_out() & F.col("text").isNotNull()), "lang", sample_rows)
    rows = sample.select("text", "lang").toPandas()
    return fit(list(rows["text"]), list(rows["lang"]))


def document_languages(docs: DataFrame) -> DataFrame:
    """The language of every whole text; ``docs`` has doc_id, text and lang.

    Returns a row per document: ``doc_id``, ``held_out``, ``lang_pred``, ``score`` (the mean chance of that language
    over all words) and ``n_switches`` (neighbouring words with different likeliest languages).  A text that is null
    or has no letter is ``und`` with a score of 0, and so is every text where no language can be learned.  Rows that
    repeat an id are judged one by one; an empty table gives an empty result.
    """
    model = learn(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, size=TEXT_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["held_out"], *_predictions(model, batch["text"])], names=names
                )

    names = ["doc_id", "held_out", "lang_pred", "score", "n_switches"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", held_out().alias("held_out"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, lang_pred string, score double, n_switches long")


def _predictions(model: LanguageChain, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    if not model.labels:
        none = np.zeros(len(texts))
        return pa.array([UNKNOWN] * len(texts)), pa.array(none), pa.array(none.astype(np.int64))
    long = len(texts) == 1 and (pc.binary_length(texts)[0].as_py() or 0) > TEXT_BYTES
    sums, counts, switches, found = _long_tally(model, texts) if long else _tally(model, texts)[:4]
    means = sums / np.maximum(counts, 1)[:, None]
    labels = [model.labels[k] if f else UNKNOWN for k, f in zip(means.argmax(axis=1), found, strict=True)]
    score = np.where(found, np.clip(means.max(axis=1), 0, 1), 0.0)
    return pa.array(labels, pa.string()), pa.array(score), pa.array(switches.astype(np.int64))


def _tally(model: LanguageChain, texts: pa.Array, first: np.ndarray | float = 1.0,
           last: np.ndarray | float = 1.0) -> tuple[np.ndarray, ...]:
    """Per text the summed chances of each label, the words, the switches and whether it has a letter; then the
    likeliest label of each word."""
    words, chances = model.label_words(texts, first, last)
    counts = np.diff(words.rows)
    owner = np.repeat(np.arange(len(texts)), counts)
    sums = np.stack([np.bincount(owner, c, len(texts)) for c in chances.T], axis=1)
    likeliest = chances.argmax(axis=1)
    turns = (likeliest[1:] != likeliest[:-1]) & (owner[1:] == owner[:-1])
    switches = np.bincount(owner[1:][turns], minlength=len(texts))
    letters = np.append(0, np.cumsum(LETTER_BYTES[words.data] & (words.data < 128)))
    ends = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)))
    plain = letters[ends[1:]] > letters[ends[:-1]]
    found = [bool(named) or any(map(str.isalpha, texts[row].as_py() or "")) for row, named in enumerate(plain)]
    return sums, counts, switches, np.array(found, bool), likeliest


def _long_tally(model: LanguageChain, text: pa.Array) -> tuple[np.ndarray, ...]:
    """The tally of one long text from its pieces: the first pass finds what they tell each other, the second labels."""
    spans = [model.whole_span(piece) for piece in pieces(text, TEXT_BYTES)]
    totals, end = [np.zeros((1, len(model.labels))), np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, bool)], None
    if spans:
        around = model.messages(np.stack(spans), np.array([0, len(spans)]))
        for piece, first, last in zip(pieces(text, TEXT_BYTES), *around, strict=True):
            *tally, likeliest = _tally(model, piece, first, last)
            totals = [a + b for a, b in zip(totals, tally, strict=True)]
            totals[2] += end is not None and end != likeliest[0]
            end = likeliest[-1]
    return tuple(totals)
