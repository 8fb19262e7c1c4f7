"""License scan against a direct test of every block of every text."""

from __future__ import annotations

import random
import re

from encore.llm import license_scan
from encore.llm.license_scan import NOTICES, PHRASES, scan_licenses, words_of

SCHEMA = "doc_id long, text string, labels string, n int"
FILLER = "the of and software free license public to in is use any river stone general mit".split()


def split(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def labels_of(words: list[str]) -> set[str]:
    """Licenses of all runs of words that hold nine tenths of a notice."""
    found = set()
    for label, notice in NOTICES:
        wanted, length = set(split(notice)), len(split(notice)) * 5 // 4
        for at in range(max(1, len(words) - length + 1)):
            if 10 * len(wanted & set(words[at : at + length])) >= 9 * len(wanted):
                found.add(label)
    return found


def made_up_texts() -> list[str | None]:
    """Notices whole, with missing, added and shuffled words, between common words and licenses named outright."""
    chance = random.Random(3)
    texts: list[str | None] = [None, "", " .\n", "MIT", "mit\nLicense. x MIT license", "the General Public-License", "license mit",
                               "é" * 30000, "apache", "license"]
    for _, notice in NOTICES:
        words = split(notice)
        for missing in (0, len(words) // 12, len(words) // 8, len(words) // 5):
            kept = [w for i, w in enumerate(words) if i not in chance.sample(range(len(words)), missing)]
            for _ in range(chance.randrange(4)):
                kept.insert(chance.randrange(len(kept)), chance.choice(FILLER))
            texts.append(" ".join(chance.choices(FILLER, k=chance.randrange(60)) + kept + chance.choices(FILLER, k=40)))
        chance.shuffle(words)
        texts.append("\n".join(words).upper())
    return texts


def test_same_labels_as_a_test_of_every_block(spark):
    texts = made_up_texts()
    rows = scan_licenses(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3))
    found = {r.doc_id: r for r in rows.collect()}
    assert len(found) == len(texts)
    labelled = 0
    for i, text in enumerate(texts):
        words, row = split(text), found[i]
        starts = {(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                  if words[at : at + len(phrase.split())] == phrase.split()}
        places = sorted(at for at, _ in starts)
        base = {label for _, label in starts}
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted(base)))
        assert (row.first_word, row.last_word) == ((places[0], places[-1]) if places else (None, None))
        assert row.labels == ",".join(sorted(base | labels_of(words))), text
        assert row.score == 1 if places else (row.score >= 0.9) == bool(row.labels)
        labelled += row.labels != row.base_labels
    assert labelled > 20


def test_words_beyond_ascii_and_empty_table(spark):
    assert words_of("Straße №5, İx—y") == ["straße", "№5", "İx—y"]
    none = spark.createDataFrame([], SCHEMA)
    assert scan_licenses(none).count() == 0
    one = spark.createDataFrame([(1, "any text", "", 1)], SCHEMA)
    assert scan_licenses(one, notices=[], phrases={}).first().labels == ""
    assert license_scan.scan_licenses(one, notices=[("own", "text")], phrases={}).first().labels == "own"
