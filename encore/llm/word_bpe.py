"""Fast encoding with a word-end BPE tokenizer: words seen before are looked up."""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

WORD_END = "</w>"
#: Words whose ids an encoder keeps before it starts anew; bounds its memory.
KNOWN_WORDS = 400_000


def _byte_alphabet() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies: printable Latin-1 stands for itself."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Token ids of whole texts, equal to ``Tokenizer.encode(text, add_special_tokens=False)``.

    Such tokenizers drop white space and never merge across it, so a text's ids are those of its words in
    order.  The merges run in tiktoken, with a zero byte as the word-end mark.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.find = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        alphabet = _byte_alphabet()
        ranks: dict[bytes, int] = {}
        for token, rank in spec["model"]["vocab"].items():
            ends = token.endswith(WORD_END) and token != WORD_END
            body = bytes(alphabet[c] for c in (token.removesuffix(WORD_END) if ends else token))
            ranks[body + b"\0" * ends] = rank
        # a lone byte has its id, byte and mark have the next ids, merges follow in order
        self.encoding = tiktoken.Encoding("words", pat_str="[^\\x00]*\\x00", mergeable_ranks=ranks, special_tokens={})
        self.closes = np.zeros(max(ranks.values()) + 1, bool)
        for token, rank in ranks.items():
            self.closes[rank] = token.endswith(b"\0") and len(token) > 1
        self.composed = partial(unicodedata.is_normalized, "NFC")
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words and keep their ids."""
        pieces: list[str] = []
        counts = np.ones(len(words), np.int64)
        for i, word in enumerate(words):
            if word.isascii():
                if word.isalpha():
                    pieces.append(word.lower())
                    continue
                word = word.lower()
                if word[-1:] in (",", ".") and word[:-1].isalpha():
                    pieces += (word[:-1], word[-1])
                    counts[i] = 2
                    continue
            elif not (word.isalpha() and word.islower() and self.composed(word)):
                word = self.tokenizer.normalizer.normalize_str(word)
            found = self.find(word)
            pieces += found
            counts[i] = len(found)
        ids = np.array(self.encoding.encode_ordinary("\0".join([*pieces, ""])), dtype=np.uint32)
        ends = np.append(0, np.flatnonzero(self.closes[ids]) + 1)[np.append(0, np.cumsum(counts))]
        known = len(self.codes)
        self.codes.update(zip(words, range(known, known + len(words)), strict=True))
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + ends[1:]])
        self.ids = np.concatenate([self.ids, ids])

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.codes) > KNOWN_WORDS:
            self._forget()
        split = [[] if "\0" in text else text.replace("\n", " ").split(" ") for text in texts]
        flat = list(chain.from_iterable(split))
        self._learn(list(set(flat).difference(self.codes)))
        codes = np.fromiter(map(self.codes.__getitem__, flat), np.int64, len(flat))
        starts, lengths = self.offsets[codes], np.diff(self.offsets)[codes]
        ends = np.append(0, np.cumsum(lengths))
        everything = self.ids[np.arange(int(ends[-1])) + np.repeat(starts - ends[:-1], lengths)]
        edges = ends[np.append(0, np.cumsum([len(words) for words in split]))]
        out = [everything[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        for i, text in enumerate(texts):
            if "\0" in text:  # holds the mark itself
                out[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return out


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
