"""Byte-level BPE of whole texts as a tree reduction.

Encoding is a monoid: a text is halved until the parts are short, the parts are encoded, and neighbours are
joined by encoding a window around their boundary anew.  The window grows on both sides until it starts and
ends where white space follows other text.  The split pattern has no alternative in which white space follows
another character, so it always ends a match there, and a match looks at most one character ahead: all tokens
outside the window are those of the whole text.  Decoding concatenates the bytes of the parts up the tree.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are encoded in one go.
LEAF_CHARS = 4096


class TreeCodec:
    """Encodes and decodes texts by the ranks of a ``.tiktoken`` file."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF_CHARS):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.leaf = max(2, leaf)
        self.vocabulary = {rank: token for token, rank in ranks.items()}
        self.sizes = np.zeros(max(self.vocabulary) + 1, np.int64)
        for rank, token in self.vocabulary.items():
            self.sizes[rank] = len(token)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), dtype=np.uint32)

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text``, equal to those of encoding it in one go."""
        if len(text) <= self.leaf:
            return self._ids(text)
        middle = len(text) // 2
        return self.join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Join the ids of ``text[:middle]`` and ``text[middle:]``."""
        start, end = _stable_before(text, middle), _stable_after(text, middle)
        head = self._tokens_in(left, len(text[start:middle].encode()), from_end=True)
        tail = self._tokens_in(right, len(text[middle:end].encode()), from_end=False)
        return np.concatenate([left[: len(left) - head], self._ids(text[start:end]), right[tail:]])

    def _tokens_in(self, ids: np.ndarray, size: int, from_end: bool) -> int:
        """How many tokens at one end of ``ids`` hold exactly ``size`` bytes."""
        ids = ids[::-1] if from_end else ids
        at, held, step = 0, 0, 64
        while held < size:
            ends = held + np.cumsum(self.sizes[ids[at : at + step]])
            inside = int(np.searchsorted(ends, size, side="left")) + 1
            if inside <= len(ends):
                return at + inside
            at, held, step = at + len(ends), int(ends[-1]), step * 2
        return at

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ``ids``."""
        if len(ids) <= self.leaf:
            return b"".join(map(self.vocabulary.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _stable_before(text: str, middle: int) -> int:
    """The last place before ``middle`` where white space follows other text, by growing windows; else 0."""
    width = 32
    while True:
        low = max(0, middle - width)
        for at in range(middle - 1, low, -1):
            if text[at].isspace() and not text[at - 1].isspace() and text[at] not in _ODD and text[at - 1] not in _ODD:
                return at
        if not low:
            return 0
        middle, width = low + 1, width * 2


def _stable_after(text: str, middle: int) -> int:
    """The first such place after ``middle``; else the end of the text."""
    for at in range(middle + 1, len(text)):
        if text[at].isspace() and not text[at - 1].isspace() and text[at] not in _ODD and text[at - 1] not in _ODD:
            return at
    return len(text)


#: Control characters that Python, but not the split pattern, counts as white space.
_ODD = "\x1c\x1d\x1e\x1f"


@lru_cache(maxsize=2)
def load_codec(path: str) -> TreeCodec:
    """The codec of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return TreeCodec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 keep_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns a row per input row: ``doc_id``, ``n_tokens``, ``ids`` (left out without ``keep_ids``), ``ids_sha256``
    over the ids as little-endian 32-bit integers, and ``decoded_sha256`` over the decoded bytes.  A null text
    counts as empty and has no tokens.  Repeated rows give repeated results; an empty table gives none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(ranks_path)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                columns: dict[str, list] = {"n_tokens": [], "ids": [], "ids_sha256": [], "decoded_sha256": []}
                for text in batch.column(1):
                    ids = codec.encode(text.as_py() or "")
                    columns["n_tokens"].append(len(ids))
                    columns["ids"].append(ids.astype(np.int32) if keep_ids else None)
                    columns["ids_sha256"].append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                    columns["decoded_sha256"].append(hashlib.sha256(codec.decode(ids)).hexdigest())
                arrays = [batch.column(0), pa.array(columns["n_tokens"], pa.int64())]
                if keep_ids:
                    arrays.append(pa.array(columns["ids"], pa.list_(pa.int32())))
                arrays += [pa.array(columns[c], pa.string()) for c in ("ids_sha256", "decoded_sha256")]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    names = ["doc_id", "n_tokens", *["ids"] * keep_ids, "ids_sha256", "decoded_sha256"]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, {'ids array<int>, ' * keep_ids}ids_sha256 string, decoded_sha256 string"
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, schema)
