"""Pack tokenised documents into fixed windows by non-negative least squares over a length histogram.

Each document is cut into whole windows and one tail.  Tails fall into length classes, and all shallow
combinations of classes that fill a window are enumerated.  Non-negative least squares finds how often to repeat
each combination so that the pieces used match the histogram; the counts are rounded, and what is left of the
histogram is packed greedily.  Only the histogram, with some hundred rows at any scale, reaches the driver.
Pieces then take their places in parallel: a piece's rank within its class names its window.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from encore.llm.flat import slices
from encore.llm.word_bpe import load_encoder
from encore.session import Scratch

WINDOW = 2048
#: Lengths up to FINE tokens are classes of their own; longer ones are rounded up to a multiple of STEP.
FINE, STEP = 64, 8
#: The id that ends every document.
END_ID = 1

PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 window: int = WINDOW) -> DataFrame:
    """Encode each whole text and cut its ids, with the end id, every ``window`` tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        for whole in batches:
            for batch in slices(whole):
                rows, columns = [], ([], [], [], [])
                for row, ids in enumerate(encoder.encode_batch([t or "" for t in batch.column(1).to_pylist()])):
                    data = np.append(ids, END_ID).astype("<u4")
                    for at in range(0, len(data), window):
                        piece = data[at : at + window]
                        rows.append(row)
                        for column, value in zip(columns, (at, len(piece), zlib.crc32(piece), len(data)), strict=True):
                            column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, {PIECES}")


def nonnegative_least_squares(parts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Repeat counts x >= 0 that minimise |A x - target|, by the active-set method.

    ``parts`` lists for each combination the rows of A that it uses, padded with the index ``len(target)``.
    """
    n = len(target)
    x, active = np.zeros(len(parts)), []
    matrix = np.zeros((n + 1, 0))
    for _ in range(3 * n):
        rest = np.append(target - (matrix @ x[active])[:n] if active else target, 0.0)
        gain = rest[parts].sum(axis=1)
        gain[active] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= 1e-6 * max(1.0, target.max()):
            break
        active.append(best)
        matrix = np.column_stack([matrix, np.bincount(parts[best], minlength=n + 1)])
        while True:
            solved = np.linalg.lstsq(matrix[:n].T @ matrix[:n], matrix[:n].T @ target, rcond=None)[0]
            if (solved > 1e-9).all():
                x[active] = solved
                break
            now = x[active]
            falling = solved <= 1e-9
            step = (now[falling] / np.maximum(now[falling] - solved[falling], 1e-12)).min()
            x[active] = now = now + step * (solved - now)
            stay = now > 1e-9
            x[np.array(active)[~stay]] = 0
            active, matrix = [a for a, s in zip(active, stay, strict=True) if s], matrix[:, stay]
            if not active:
                break
    return x


def shallow_combinations(sizes: list[int], window: int, unit: int) -> np.ndarray:
    """All multisets of one to three classes whose sizes add up to ``window``, as padded class indexes."""
    at = {size // unit: i for i, size in enumerate(sizes) if size % unit == 0}
    whole, none = window // unit, len(sizes)
    found = [(at[whole], none, none)] if whole in at else []
    found += [(at[a], at[whole - a], none) for a in at if a <= whole - a and whole - a in at]
    found += [
        (at[a], at[b], at[whole - a - b]) for a in at for b in at if a <= b <= whole - a - b and whole - a - b in at
    ]
    return np.array(found, np.int64).reshape(-1, 3)


def plan_windows(histogram: dict[int, int], window: int = WINDOW) -> list[tuple[Counter, int]]:
    """Window contents, as class sizes with their multiplicity, and how many windows have them.

    The plan places every piece of the histogram (class size to count) exactly once.
    """
    left = Counter({size: count for size, count in histogram.items() if count})
    plan: list[tuple[Counter, int]] = []
    coarse = sorted(size for size in left if size > FINE)
    if coarse:
        combinations = shallow_combinations(coarse, window, STEP)
        if len(combinations):
            counts = nonnegative_least_squares(combinations, np.array([left[s] for s in coarse], float))
            for i in np.argsort(-counts, kind="stable"):
                parts = Counter(coarse[k] for k in combinations[i] if k < len(coarse))
                repeat = min(round(counts[i]), *(left[size] // many for size, many in parts.items()))
                if repeat > 0:
                    plan.append((parts, repeat))
                    left.subtract({size: many * repeat for size, many in parts.items()})
    return plan + _pack_greedily(+left, window)


def _pack_greedily(left: Counter, window: int) -> list[tuple[Counter, int]]:
    """Best fit in decreasing size, on counts of equal windows instead of single pieces."""
    groups: dict[int, list[list]] = defaultdict(list)  # room -> [contents, windows]
    for size in sorted(left, reverse=True):
        todo = left[size]
        while todo:
            room = min((r for r, held in groups.items() if r >= size and held), default=None)
            if room is None:
                fit = min(todo, window // size)
                windows = todo // fit
                groups[window - fit * size].append([Counter({size: fit}), windows])
                todo -= fit * windows
                continue
            contents, windows = groups[room].pop()
            fit = min(room // size, max(1, todo // windows))
            used = min(windows, todo // fit)
            if used < windows:
                groups[room].append([contents, windows - used])
            groups[room - fit * size].append([contents + Counter({size: fit}), used])
            todo -= fit * used
    return [(contents, windows) for held in groups.values() for contents, windows in held]


def _size_class(length: F.Column) -> F.Column:
    return F.when(length <= FINE, length).otherwise(F.ceil(length / STEP) * STEP).cast("long")


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give each piece a ``sequence_id`` and its gapless ``offset`` in that sequence.

    ``pieces`` must be a stored table, since it is read three times.  ``window`` is a multiple of 8 over 64.
    """
    spark = pieces.sparkSession
    sized = pieces.withColumn("size", _size_class(F.col("length")))
    histogram = {r["size"]: r["count"] for r in sized.groupBy("size").count().collect()}
    if not histogram:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    slots, taken, first = [], Counter(), 0
    for contents, windows in plan_windows(histogram, window):
        for size, many in contents.items():
            slots.append((size, taken[size], taken[size] + many * windows, many, first))
            taken[size] += many * windows
        first += windows
    # ranks within a class come from cells of bounded size, so that a common length is spread over many tasks
    total = sum(histogram.values())
    cell_rows = max(256, math.isqrt(total))
    cells = spark.createDataFrame([(s, -(-n // cell_rows)) for s, n in histogram.items()], "size long, cells long")
    sized = sized.join(F.broadcast(cells), "size").withColumn(
        "cell", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.col("cells"))
    ).drop("cells")
    counts = sized.groupBy("size", "cell").count()
    before = W.partitionBy("size").orderBy("cell").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select("size", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = W.partitionBy("size", "cell").orderBy("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    ranked = sized.join(starts, ["size", "cell"]).withColumn("rank", F.col("before") + F.row_number().over(within) - 1)
    places = spark.createDataFrame(slots, "slot_size long, low long, high long, many long, first long")
    placed = ranked.join(  # some hundred length classes with a few slots each, however large the input
        F.broadcast(places),
        (F.col("size") == F.col("slot_size")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")),
    ).withColumn("sequence_id", (F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("many"))).cast("long"))
    inside = W.partitionBy("sequence_id").orderBy(F.desc("length"), "size", "rank").rowsBetween(W.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset")
    return placed.select(*pieces.columns, "sequence_id", offset)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids_crc32`` (of
    the ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``.  A null or empty
    text is one piece with the end id alone.  Repeated rows are packed once each; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    return pack_pieces(scratch.materialise(token_pieces(docs, tokenizer_path, id_col, text_col, window), "pieces"), window)
