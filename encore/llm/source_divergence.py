"""Divergence audit: how far the sources of each language differ in the words they use.

Every source gives every common word of its language a price, its smoothed share in billionths.  Two sources differ by
the sum of the price differences over all words.  A price depends only on how often the source has the word, and few
counts occur, so the sum needs no walk over the words: with one indicator column per (source, count level), the product
of the transposed indicator matrix and itself holds, for every two sources, how many words have which pair of levels.
Each such joint table is priced by the differences between its levels.

The product is taken in blocks of words by NumPy inside Spark tasks.  Its entries are whole numbers below 2^24, so that
it is exact, and so are the prices (decimals in Spark, integers in NumPy).  Words are counted inside the tasks before
anything is shuffled; a language that holds most rows is spread over many blocks of words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import Scratch

#: A-Z in lower case, a-z and the bytes beyond ASCII as they are, all others as a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Bytes of a text that are split into words at a time.
PIECE_BYTES = 4_000_000
#: Distinct counters that a task holds before it hands them on.
HELD_COUNTERS = 400_000
#: Words in a block, and indicator columns that are multiplied at once.
BLOCK_WORDS, BLOCK_COLUMNS = 512, 2048
UNIT = 1_000_000_000


def _pieces(text: str) -> Iterator[list[bytes]]:
    """The words of a text, a few megabytes at a time."""
    folded = text.encode().translate(FOLD)
    start = 0
    while len(folded) - start > PIECE_BYTES:
        end = folded.find(b" ", start + PIECE_BYTES)
        if end < 0:
            break
        yield folded[start:end].split()
        start = end
    yield folded[start:].split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents by language, source and word; a null word stands for the source itself."""
    occurrences: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), words in documents.items():
            counts = occurrences[lang, source]
            n = len(words) + 1
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * n), pa.array([source] * n),
                pa.array([None, *words], pa.binary()).cast(pa.string()),
                pa.array([0, *(counts[w] for w in words)], pa.int64()), pa.array([0, *words.values()], pa.int64()),
            ], names=["lang", "source", "term", "n", "docs"])
        occurrences.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
            distinct: set[bytes] = set()
            for words in _pieces(text.as_py()):
                occurrences[lang, source].update(words)
                distinct.update(words)
            documents[lang, source].update(distinct)
        if sum(map(len, documents.values())) > HELD_COUNTERS:
            yield from held()
    yield from held()


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each (lang, source, term), and a row with a null term per group."""
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def price(count: Column, total: Column, words: Column) -> Column:
    """A word's smoothed share among ``total`` occurrences of ``words`` words, in billionths and at least 1."""
    exact = [c.cast("decimal(25,0)") for c in (count + 5, total + 5 * words)]
    return F.lit(1) + F.call_function("div", exact[0] * F.lit(UNIT).cast("decimal(10,0)"), exact[1])


def joint_values(prices: np.ndarray) -> np.ndarray:
    """The sum of price differences over all words (rows) for every two sources (columns)."""
    n_words, n_sources = prices.shape
    levels = [np.unique(prices[:, s], return_inverse=True) for s in range(n_sources)]
    groups, width = [[]], 0
    for s, (values, _) in enumerate(levels):
        if groups[-1] and width + len(values) > BLOCK_COLUMNS:
            groups.append([])
            width = 0
        groups[-1].append(s)
        width += len(values)

    def indicators(group: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.cumsum([0, *(len(levels[s][0]) for s in group)])
        columns = np.zeros((n_words, starts[-1]), np.float32)
        for start, s in zip(starts, group, strict=False):
            columns[np.arange(n_words), start + levels[s][1]] = 1
        return columns, starts[:-1], np.concatenate([levels[s][0] for s in group])

    totals = np.zeros((n_sources, n_sources), np.int64)
    for i, one in enumerate(groups):
        left, left_starts, left_prices = indicators(one)
        for other in groups[i:]:
            right, right_starts, right_prices = indicators(other)
            joint = (left.T @ right).astype(np.int64)
            joint *= np.abs(left_prices[:, None] - right_prices[None, :])
            part = np.add.reduceat(np.add.reduceat(joint, left_starts, axis=0), right_starts, axis=1)
            totals[np.ix_(one, other)] = part
            totals[np.ix_(other, one)] = part.T
    return totals


def _compare(words: pa.Table, sources: pa.Table) -> pa.Table:
    """Every two sources of one language over one block of its words."""
    names = sources["source"].combine_chunks()
    terms = words["term"].combine_chunks().dictionary_encode()
    totals = np.zeros((len(names), len(names)), np.int64)
    if len(terms) and len(names) > 1:
        prices = np.tile(sources["absent"].to_numpy(), (len(terms.dictionary), 1))
        prices[terms.indices.to_numpy(), pc.index_in(words["source"], names).to_numpy()] = words["price"].to_numpy()
        totals = joint_values(prices)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": sources["lang"].combine_chunks().take(pa.array(one)), "source": names.take(pa.array(one)),
                     "item": names.take(pa.array(other)), "value": totals[one, other]})


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """How far each source is from the others of its language, and its most overused words.

    A language keeps the words that at least ``least_docs`` of its documents use.  Returns lang, source, part, item,
    value and rank.  Part ``pair``: ``item`` is another source of the language, ``value`` the sum of price differences
    over all kept words.  Part ``term``: ``item`` is a word that the source prices above its language, ``value`` the
    difference; the first ``top`` only.  Ranks count from 1 by falling value, then item.

    A null language, source or text is read as an empty text.  A source without words is compared like any other, and
    without kept words all sources are equal.  Repeated rows count each time.  An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "divergence")
    counts = scratch.materialise(term_counts(docs), "counts")
    words = counts.filter(F.col("term").isNotNull())
    kept = words.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")) \
        .filter(F.col("docs") >= least_docs).drop("docs")
    used = scratch.materialise(words.drop("docs").join(kept, ["lang", "term"]), "kept")

    group_totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.filter(F.col("term").isNull()).select("lang", "source").join(
        group_totals, ["lang", "source"], "left").fillna(0, ["total"])
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count(F.lit(1)).alias("sources")).join(
        used.select("lang", "term").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("words")), "lang", "left"
    ).fillna(0, ["words"])
    size = F.greatest(F.lit(BLOCK_WORDS), "sources")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("words") / size)).cast("long")
    groups = scratch.materialise(groups.join(langs.withColumn("blocks", blocks), "lang"), "groups")

    priced = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", price(F.col("n"), F.col("total"), F.col("words")).alias("price"),
        price(F.col("lang_n"), F.col("lang_total"), F.col("words")).alias("lang_price"),
        F.pmod(F.xxhash64("term"), "blocks").alias("block"),
    )
    absent = F.when(F.col("words") > 0, price(F.lit(0), F.col("total"), F.greatest("words", F.lit(1)))).otherwise(0)
    spread = groups.select("lang", "source", absent.alias("absent"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    pairs = priced.select("lang", "block", "source", "term", "price").groupBy("lang", "block").cogroup(
        spread.groupBy("lang", "block")
    ).applyInArrow(_compare, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    over = priced.filter("price > lang_price").select(
        "lang", "source", F.col("term").alias("item"), (F.col("price") - F.col("lang_price")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                          F.row_number().over(order).alias("rank")) for part, rows in (("pair", pairs), ("term", over))]
    return ranked[0].unionByName(ranked[1].filter(F.col("rank") <= top))
