"""Exact deduplication with counting quotient filters.

A 64-bit fingerprint of each normalised text splits into a quotient (its high bits) and a remainder.  Every
partition builds one filter over its fingerprints: sorted remainders with a counter each, stored by quotient
range.  Filters merge without loss, because merging sorted remainders and adding the counters of equal ones
gives the filter of all rows.  Only fingerprints counted more than once can hold copies; their rows are then
compared by the SHA-256 digest over all bytes of the normalised text, so a fingerprint collision never joins
different texts, and no text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import Scratch

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Fingerprints in one quotient range of the merged filter, about.
RANGE_ROWS = 8192


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, prints, shas, points = batch.column(0), [], [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            digest = hashlib.sha256(text.encode().translate(None, WHITE_SPACE)).digest()
            shas.append(digest)
            prints.append(int.from_bytes(digest[:8], "little", signed=True))
            points.append(len(text))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(prints, pa.int64()), pa.array(shas, pa.binary()), pa.array(points, pa.int64())],
            names=["doc_id", "fingerprint", "digest", "code_points"],
        )


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint, SHA-256 of the text without white space, and code points of the original text, per row."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _digests, f"doc_id {kind}, fingerprint long, digest binary, code_points long"
    )


def build_filters(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """One counting quotient filter per partition: a row per quotient range with sorted remainders and counters."""
    shift = np.uint64(64 - quotient_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.asarray(b.column(0), dtype=np.int64).view(np.uint64) for b in batches]
        if not held:
            return
        slots, counts = np.unique(np.concatenate(held), return_counts=True)
        quotients = slots >> shift
        edges = np.flatnonzero(np.diff(quotients, prepend=quotients[:1] + np.uint64(1)))
        ends = np.append(edges[1:], len(slots))
        remainders = slots & ((np.uint64(1) << shift) - np.uint64(1))
        for at in range(0, len(edges), 10_000):
            spans = list(zip(edges[at : at + 10_000], ends[at : at + 10_000], strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(quotients[a]) for a, _ in spans], pa.int64()),
                    pa.array([remainders[a:b].tobytes() for a, b in spans], pa.binary()),
                    pa.array([counts[a:b].astype(np.int64).tobytes() for a, b in spans], pa.binary()),
                ],
                names=["quotient", "remainders", "counts"],
            )

    return fingerprints.mapInArrow(build, "quotient long, remainders binary, counts binary")


def merge_filters(filters: DataFrame, quotient_bits: int) -> DataFrame:
    """Merge filters by sorted remainders; returns the fingerprints with a count above one."""

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        remainders = np.concatenate([np.frombuffer(x, np.uint64) for x in part["remainders"]])
        counts = np.concatenate([np.frombuffer(x, np.int64) for x in part["counts"]])
        order = np.argsort(remainders, kind="stable")
        slots, firsts = np.unique(remainders[order], return_index=True)
        totals = np.add.reduceat(counts[order], firsts)
        high = np.uint64(part["quotient"].iloc[0]) << np.uint64(64 - quotient_bits)
        copies = totals > 1
        return pd.DataFrame({"fingerprint": (slots[copies] | high).view(np.int64), "copies": totals[copies]})

    return filters.groupBy("quotient").applyInPandas(merge, "fingerprint long, copies long")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of texts that are equal without white space.

    Returns a row per input row: ``doc_id``, ``keep_id`` (the row that stays: most code points in the original
    text, then the smallest id), ``group_size``, ``kept`` and ``text_sha256``.  A null text counts as empty, so
    all empty texts are one group.  Rows that repeat an id are kept or dropped together; a null id sorts last
    and is kept only where its group has no other id.  An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    rows = scratch.materialise(text_digests(docs, id_col, text_col), "digests")
    bits = min(40, max(7, (rows.count() // RANGE_ROWS).bit_length()))
    repeated = merge_filters(build_filters(rows.select("fingerprint"), bits), bits)
    routed = rows.join(repeated.select("fingerprint").hint("merge"), "fingerprint", "left_semi")
    groups = routed.groupBy("digest").agg(
        F.count(F.lit(1)).alias("size"),
        F.min(F.struct((-F.col("code_points")).alias("points"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
        .alias("best"),
    )
    groups = scratch.materialise(groups, "groups")  # stored, so that the join can split a large group of copies
    found = rows.join(groups.hint("merge"), "digest", "left")
    keep = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
