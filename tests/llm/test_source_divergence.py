"""Source divergence against whole-number arithmetic over every word."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from encore.llm import source_divergence as sd

SCHEMA = "doc_id long, text string, lang string, source string, item string, price int"


def expected(rows, least_docs: int, top: int) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    found = set()
    for (lang, source), own in counts.items():
        kept = [w for w, n in documents[lang].items() if n >= least_docs]
        whole = sum((c for (other, _), c in counts.items() if other == lang), Counter())

        def prices(count):
            total = sum(count[w] for w in kept) + 5 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 5) // total for w in kept}

        mine, shared = prices(own), prices(whole)
        pairs = []
        for (other_lang, other), count in counts.items():
            if other_lang == lang and other != source:
                theirs = prices(count)
                pairs.append((other, sum(abs(mine[w] - theirs[w]) for w in kept)))
        terms = [(w, mine[w] - shared[w]) for w in kept if own[w] and mine[w] > shared[w]]
        for part, items in (("pair", pairs), ("term", terms)):
            items.sort(key=lambda x: (-x[1], x[0].encode()))
            found |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(items, 1)
                      if part == "pair" or rank <= top}
    return found


def made_up_rows() -> list[tuple]:
    """Texts of several sources with their own habits, a source without words, and missing values."""
    chance = random.Random(8)
    words = [chance.choice("abcé") + chance.choice("XYzß") + chance.choice("mn") for _ in range(60)]
    rows = []
    for i in range(240):
        source = chance.choice(["s1", "s2", "s2", "s2", None, "s3"])
        own = words[: 20 + 10 * len(source or "")] if source != "s3" else words[30:]
        text = "0 ".join(chance.choices(own, k=chance.randrange(30))) if i % 9 else None
        rows.append((i, text, chance.choice(["en", "fr", None]), source, "a", 1))
    return [*rows, rows[5], (900, "12 34", "en", "silent", "a", 1), (901, "few words", "xx", "a", "a", 1),
            (902, "", "xx", "b", "a", 1), (903, "z" * 30000, "yy", "only", "a", 1)]


def test_values_equal_direct_sums(spark, monkeypatch):
    monkeypatch.setattr(sd, "BLOCK_WORDS", 16)
    rows = made_up_rows()
    found = sd.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(4), least_docs=8, top=5).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(rows, 8, 5)


def test_joint_tables_in_small_blocks(monkeypatch):
    prices = np.random.default_rng(2).integers(1, 30, (200, 7)).astype(np.int64) * 10**8
    direct = np.abs(prices[:, :, None] - prices[:, None, :]).sum(axis=0)
    for columns in (10, 60, 2048):
        monkeypatch.setattr(sd, "BLOCK_COLUMNS", columns)
        assert (sd.joint_values(prices) == direct).all()


def test_long_texts_are_split_between_words(monkeypatch):
    monkeypatch.setattr(sd, "PIECE_BYTES", 10)
    text = "Some words, é and averyveryverylongword at the end"
    pieces = list(sd._pieces(text))
    assert len(pieces) > 2 and [w.decode() for p in pieces for w in p] == text.lower().replace(",", "").split()


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
