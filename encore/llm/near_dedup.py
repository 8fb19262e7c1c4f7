"""Near-duplicate documents by SetSketch registers over word shingles.

Each register holds the minimum of an exponential hash over a document's shingles, on an exponentially spaced,
truncated scale.  Registers of a union are the maxima of the registers, and two registers agree with a
probability that rises with the Jaccard similarity.  Documents meet where a band of registers agrees.  Within
such a bucket each member is first compared with one hub only, the member that meets the most others over all
bands.  Pairs across parts still apart follow where they can be similar at all: such sets share a shingle that few
documents use, or both consist mostly of widely used ones.  The similarity of a pair is estimated from both sketches
by maximum likelihood, and likely pairs are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.flat import Words, mix, slices
from encore.llm.graph import components
from encore.session import Scratch

SHINGLE_WORDS = 5
#: Bands and registers in each: a pair with similarity 0.75 meets in none with a probability of 1.3e-6.
BANDS, BAND_REGISTERS = 50, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Spacing and rate of the register scale.  With this rate a register of a one-shingle set is never truncated.
BASE, RATE = 1.001, 32.0
#: Pairs whose estimate is this many standard errors below the threshold are not confirmed.
MARGIN = 6.0
#: A shingle with more documents than this is widely used.  The value moves work between two searches, never a result.
FEW_USES = 8

_SEEDS = np.random.default_rng(20).integers(1, 2**32, (2, REGISTERS), dtype=np.uint32) | np.array([[1], [0]], np.uint32)
_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's ``words``-word shingles; fewer words are one shingle."""
    found = Words.of(texts)
    hashes = found.hashes()
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled += hashes[k : k + len(rolled)] * _PLACES[k]
    rolled = mix(rolled)
    out = []
    for low, high in zip(found.rows[:-1], found.rows[1:], strict=True):
        if high - low >= words:
            out.append(np.unique(rolled[low : high - words + 1]))
        elif high > low:
            short = (hashes[low:high] * _PLACES[: high - low]).sum(dtype=np.uint64) + np.uint64(high - low)
            out.append(mix(np.array([short ^ np.uint64(0x5851F42D4C957F2D)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a non-empty shingle set."""
    points = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for at in range(0, len(points), 512):
        np.minimum(least, (points[at : at + 512] * _SEEDS[0] + _SEEDS[1]).min(axis=0), out=least)
    minima = -np.log1p(-(least + 0.5) / 2**32)
    return np.clip(1 - np.log(minima / RATE) / np.log(BASE), 0, 65535).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different for different bands."""
    bands = registers.reshape(BANDS, BAND_REGISTERS).astype(np.uint64)
    return mix((bands * _PLACES[:BAND_REGISTERS]).sum(axis=1, dtype=np.uint64) + mix(np.arange(BANDS, dtype=np.uint64)))


def estimate_similarity(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sketch pairs (rows), given both set sizes."""
    above, below = (left > right).sum(axis=1)[:, None], (left < right).sum(axis=1)[:, None]
    same = left.shape[1] - above - below
    u = (left_size / (left_size + right_size))[:, None]
    v = 1 - u
    tries = np.linspace(0, 1, 201)[None, :] * np.minimum(u / v, v / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    more, less = chance(u - v * tries), chance(v - u * tries)
    likelihood = above * np.log(more) + below * np.log(less) + same * np.log(np.clip(1 - more - less, 1e-12, 1))
    return np.take_along_axis(tries, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    none = np.zeros(0, np.uint64)
    for whole in batches:
        for batch in slices(whole):
            sizes, keys, registers, bands, offsets = [], [], [], [], [0]
            for shingles in shingle_sets(batch.column(1)):
                sizes.append(len(shingles))
                spread = mix(shingles)
                keys.append(spread.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(mix(spread)).tobytes())
                if len(shingles):
                    registers.append(sketch(shingles))
                    bands.append(band_keys(registers[-1]))
                offsets.append(offsets[-1] + BANDS * bool(len(shingles)))
            held = iter(registers)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array([next(held).tobytes() if n else b"" for n in sizes], pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), pa.array(np.concatenate([none, *bands]).view(np.int64))
                    ),
                ],
                names=["doc_id", "n_shingles", "set_key", "registers", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            sets = shingle_sets(batch.column(1))
            if sets:
                offsets = pa.array(np.append(0, np.cumsum([len(s) for s in sets])), pa.int32())
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(offsets, values)], names=["doc_id", "shingles"]
                )


def _likely(similarity: float):
    """Keeps the sketch pairs that may reach ``similarity``."""
    least = similarity - MARGIN * (similarity * (1 - similarity) / REGISTERS) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                left, right = (
                    np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for c in ("a_registers", "b_registers")
                )
                sizes = (np.asarray(batch[c], dtype=float) for c in ("a_size", "b_size"))
                near = estimate_similarity(left, right, *sizes) >= least
                yield pa.RecordBatch.from_arrays(
                    [batch[c].filter(pa.array(near)) for c in ("a", "b")], names=["a", "b"]
                )

    return run


class _Matcher:
    """Confirms candidate pairs of one run."""

    def __init__(self, sketches: DataFrame, sets: DataFrame, similarity: float):
        self.sketches = sketches.select("doc_id", "n_shingles", "registers")
        self.sets, self.similarity = sets, similarity

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose shingle sets are similar enough."""
        kind = pairs.schema["a"].dataType.simpleString()
        for end in ("a", "b"):
            side = self.sketches.toDF(end, f"{end}_size", f"{end}_registers")
            pairs = pairs.join(side, end)
        likely = pairs.mapInArrow(_likely(self.similarity), f"a {kind}, b {kind}")
        for end in ("a", "b"):
            likely = likely.join(self.sets.toDF(end, f"{end}_set"), end)
        shared = F.size(F.array_intersect("a_set", "b_set"))
        union = F.size("a_set") + F.size("b_set") - shared
        return likely.filter(shared * 100 >= union * round(self.similarity * 100)).select("a", "b")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.75) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``similarity`` (in whole hundredths).

    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links) and ``kept`` (it is the document's own).  A text without words has no shingles and no links.  Rows
    that repeat an id count as one document; a row without an id is linked with nothing and kept.  An empty
    table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    sketched = scratch.materialise(
        rows.mapInArrow(_sketches, f"doc_id {kind}, n_shingles long, set_key binary, registers binary, bands array<long>"),
        "sketches",
    )
    # documents with equal shingle sets are one class, of which the smallest id is compared
    classes = sketched.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("copies")
    ).filter("copies > 1")
    classes = scratch.materialise(classes.drop("copies"), "classes")
    own_class = F.when(F.col("n_shingles") > 0, F.coalesce("class_id", "doc_id")).alias("class_id")
    member = scratch.materialise(
        sketched.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
        .select("doc_id", "n_shingles", own_class),
        "members",
    )
    one = member.filter("doc_id = class_id").select("doc_id").distinct()
    firsts = sketched.join(one, "doc_id", "left_semi")
    keys = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    met = scratch.materialise(keys.join(sizes, "bucket"), "buckets")
    needed = met.select("doc_id").distinct()
    texts = rows.join(needed.hint("merge"), "doc_id", "left_semi")
    sets = scratch.materialise(texts.mapInArrow(_sets, f"doc_id {kind}, shingles array<long>"), "sets")
    matcher = _Matcher(scratch.materialise(firsts.join(needed, "doc_id", "left_semi"), "candidates"), sets, similarity)

    weights = met.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    hubs = met.join(weights, "doc_id").groupBy("bucket").agg(F.max(F.struct("weight", "doc_id")).alias("hub"))
    hubs = scratch.materialise(hubs.select("bucket", F.col("hub.doc_id").alias("hub")), "hubs")
    links = scratch.materialise(matcher.links(_ordered(met.join(hubs, "bucket"), "doc_id", "hub")), "hub-links")
    parted = scratch.materialise(_parted(met, components(links, scratch, "parts")), "parted")
    pairs = _pairs_across(parted, sets, similarity, scratch)
    links = links.union(scratch.materialise(matcher.links(pairs), "links"))
    joined = components(links, scratch, "groups")

    found = member.join(joined.withColumnRenamed("node", "class_id"), "class_id", "left")
    component = F.coalesce("component", "class_id", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _parted(met: DataFrame, parts: DataFrame) -> DataFrame:
    """Bucket rows with the part each document belongs to so far, where a bucket holds several parts."""
    placed = met.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("part")
    )
    split = placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    return placed.join(split.select("bucket"), "bucket", "left_semi")


def _pairs_across(parted: DataFrame, sets: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """Pairs of documents in different parts whose sets can be similar.

    Sets of n and m shingles with a similarity of s share at least s / (1 + s) * (n + m) of them.  They cannot share
    more widely used shingles than either holds, so a pair is left out only where that number and the count of rarer
    shingles found in both fall short.  Pairs with a rare shingle in common are found by it, and no rare shingle has
    more than ``FEW_USES`` documents; the others are found in the first bucket that both share.
    """
    percent = round(similarity * 100)
    placed = parted.select("doc_id", "part").distinct()
    found = sets.join(placed, "doc_id").select("doc_id", "part", F.size("shingles").alias("n"), "shingles")
    postings = found.select("doc_id", F.explode("shingles").alias("shingle"))
    uses = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses"), F.min("doc_id").alias("doc_id"))
    uses = scratch.materialise(uses.filter(F.col("uses") <= FEW_USES), "uses")
    rare = scratch.materialise(postings.join(uses.filter("uses > 1").select("shingle"), "shingle"), "rare")
    narrow = uses.filter("uses = 1").select("doc_id").union(rare.select("doc_id")).groupBy("doc_id").count()
    wide = F.col("n") - F.coalesce("count", F.lit(0))
    traits = found.join(narrow, "doc_id", "left").select("doc_id", "part", "n", wide.alias("wide"))
    traits = scratch.materialise(traits, "traits")

    def reach(rare):
        """Whether ``rare`` shingles and the widely used ones can make two sets similar."""
        most = F.least("wide", "other_wide") + rare
        return most * (100 + percent) >= (F.col("n") + F.col("other_n")) * percent

    def other(rows: DataFrame, key: str) -> DataFrame:
        return rows.toDF(*(c if c == key else f"other_{c}" for c in rows.columns))

    rare = rare.join(traits, "doc_id")
    met = rare.join(other(rare, "shingle"), "shingle").filter("part < other_part")
    ends = [f"{side}{c}" for side in ("", "other_") for c in ("doc_id", "n", "wide")]
    by_rare = met.groupBy(*ends).agg(F.count(F.lit(1)).alias("rare")).filter(reach(F.col("rare")))

    # a set that others can reach by widely used shingles alone has at least its share of them
    rows = parted.select("bucket", "doc_id").join(traits.filter(F.col("wide") * 100 >= F.col("n") * percent), "doc_id")
    rows = rows.join(rows.groupBy("doc_id").agg(F.sort_array(F.collect_set("bucket")).alias("buckets")), "doc_id")
    first = F.array_min(F.array_intersect("buckets", "other_buckets"))
    by_wide = rows.join(other(rows, "bucket"), "bucket").filter(
        (F.col("part") < F.col("other_part")) & reach(F.lit(0)) & (F.col("bucket") == first)
    )
    pairs = by_rare.select("doc_id", "other_doc_id").union(by_wide.select("doc_id", "other_doc_id"))
    return _ordered(pairs, "doc_id", "other_doc_id")


def _ordered(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Distinct pairs with the smaller id first."""
    return pairs.filter(F.col(left) != F.col(right)).select(
        F.least(left, right).alias("a"), F.greatest(left, right).alias("b")
    ).distinct()
