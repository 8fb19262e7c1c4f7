"""Name keys, credit parsing and label classifiers."""

from __future__ import annotations

import random
import unicodedata

import pytest
from pyspark.sql import functions as F
from encore import presets as P
from encore.functions import text as X

# Made-up names for the test: accents, scripts, odd spacing and punctuation.
ODD_TEXTS = [
    "Beyoncé", "Drake.", '"Jay-Z"', "(Various Artists)", "", "   ", None, "Earth, Wind & Fire", "The Beatles",
    "André 3000", " \"Drake.\" ", "the unknown", "Unknown Mortal", "Various Artists Orchestra", "ﬁnal ﬂow",
    "Ｆｕｌｌ Ｗｉｄｔｈ", "がぎぐ", "क़लम", "Йошкар Ёлка", "Łukasz Đoković", "a b c", "x́",
    "́", "'́'", "...", "`Back` Tick", "İstanbul", "ΣΟΦΟΣ", "Beatmixer", "Feather & Stone",
    "Prince & The Revolution", "Eminem Featuring Rihanna", "A feat. B with C / D x E and F",
    "Rick Rubin, producer (Prince)", "Producer: Rick Rubin (Prince)", "Song (Live) (A)",
    "x (Nobody)", "(A)", "John (Artist), songwriters", "A, B ; C. ", "name_with_underscore",
    "Non-Classical", "Producer Of The Year (Classical)", "Producer Of The Year, Classical",
    "Best Rap (Photography) Album,", "Best  Rock ; ", "non classical producer of the year",
    "rhythm & blues", "Tab\tSeparated\nLine", "trailing ) (x)", "(outer (inner)) tail",
    "A (x)\nproducer", "B, producer, engineer, mixers", "C (d) (e) songwriter (f)", "D\n(e)\nartist",
    "E producerremixer", "(F) composer (G)\n writer", "G ,  ,producer", "H (i\nj) artist", "Artists",
    "K (L) (M)\n(N) producers (O)\nengineer", "P writer\n\n(Q)",
]


def _values(spark, folder, table, column):
    rows = spark.read.parquet(f"{folder}/{table}.parquet").select(column).distinct().collect()
    return [r[0] for r in rows]


def _compare(spark, values, spark_fn, model_fn, out_type="string"):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: r["out"] for r in df.select("v", spark_fn(F.col("v")).alias("out")).collect()}
    bad = [(v, got[v], model_fn(v)) for v in values if got[v] != model_fn(v)]
    assert not bad, bad[:10]


@pytest.fixture(scope="module")
def credits(spark, sf001, odd):
    vals = set(ODD_TEXTS)
    for folder in (sf001, odd):
        vals.update(_values(spark, folder, "award_nominations", "artist"))
        vals.update(_values(spark, folder, "award_nominations", "nominee"))
    return sorted(vals, key=lambda v: (v is None, v or ""))


@pytest.fixture(scope="module")
def catalogue_parts(spark, sf001, odd):
    vals = set()
    for folder in (sf001, odd):
        for a in _values(spark, folder, "catalogue_listings", "artists"):
            if a is not None:
                vals.update(a.split(";"))
    return sorted(vals)


#: Names with the key they are stored under and the looser one they are looked up by.
NAME_KEYS = {
    "Beyoncé": ("beyonce", "beyonce"),
    "Drake.": ("drake", "drake"),
    '"Jay-Z"': ("jay-z", "jay z"),
    "(Various Artists)": ("various artists", "various artists"),
    "Various Artists Orchestra": ("various artists", "various artists orchestra"),
    "": (None, None),
    "   ": (None, None),
    None: (None, None),
    "...": (None, None),
    "Earth, Wind & Fire": ("earth, wind & fire", "earth wind and fire"),
    "The Beatles": ("the beatles", "beatles"),
    "Feather & Stone": ("feather & stone", "feather and stone"),
    "  Unknown   Mortal ": ("unknown mortal", "unknown mortal"),
    "Ｆｕｌｌ Ｗｉｄｔｈ": ("full width", "full width"),
    "ﬁnal ﬂow": ("final flow", "final flow"),
    "Łukasz Đoković": ("łukasz đokovic", "łukasz đokovic"),
    "name_with_underscore": ("name_with_underscore", "name with underscore"),
    "Tab\tSeparated\nLine": ("tab separated line", "tab separated line"),
}


def test_fixture_keys(spark):
    df = spark.createDataFrame([(v,) for v in ["Beyoncé", "Drake.", '"Jay-Z"', "(Various Artists)", ""]], "v string")
    got = [r[0] for r in df.select(X.display_key(F.col("v"))).collect()]
    assert got == ["beyonce", "drake", "jay-z", "various artists", None]
    df = spark.createDataFrame([("Earth, Wind & Fire",), ("The Beatles",)], "v string")
    assert [r[0] for r in df.select(X.match_key(F.col("v"))).collect()] == ["earth wind and fire", "beatles"]


def _table(spark, cases, spark_fn):
    """Each made-up text gives the value written beside it."""
    _compare(spark, list(cases), spark_fn, cases.__getitem__)


def test_split_credit(spark):
    _table(spark, {
        None: [], "": [], "  ": [], "Adele": ["Adele"],
        "Eminem Featuring Rihanna": ["Eminem", "Rihanna"],
        "A feat. B with C / D x E and F": ["A", "B", "C", "D", "E", "F"],
        "Simon & Garfunkel, producers": ["Simon", "Garfunkel"],
        "Andy Sand": ["Andy Sand"], "x (Nobody)": ["x"], "&": [],
    }, X.split_credit)


def test_role_suffix_strip(spark):
    _table(spark, {
        "": "", "Ann": "Ann", "Ann mixersongwriter(x)": "Ann", "Beatmixer": "Beat", "Ann, B ; .": "Ann, B",
        "Artists": "", "A (x)\nproducer": "A", "C (d) (e) songwriter (f)": "C", "(outer (inner)) tail": "(outer (inner)) tail",
    }, X.strip_role_suffix)


def test_role_suffix_strip_reaches_its_end(spark):
    """Whatever follows the name is a role or a bracket, so only the name may stay."""
    rng = random.Random(4)
    endings = [*P.ROLE_WORDS, *(f"{r}s" for r in P.ROLE_WORDS), *(f", {r}" for r in P.ROLE_WORDS), " (x)", "(y z) "]
    chains = {"Zoe " + "".join(rng.choices(endings, k=rng.randint(1, 12))) for _ in range(500)}
    _compare(spark, sorted(chains), X.strip_role_suffix, lambda v: "Zoe")


def test_workers_credit(spark):
    _table(spark, {
        None: None, "": None, "Rick Rubin, producer (Prince)": "Prince", "Song (Live) (A)": "Live",
        "x (Various Artists)": None, "John (Artist), songwriters": None, "Producer: X (Prince, artist)": "Prince",
    }, X.workers_credit)


def test_workers_fixtures(spark):
    df = spark.createDataFrame([("Engineer: X (Prince & The Revolution) (A)",), ("(A)",)], "v string")
    assert [r[0] for r in df.select(X.workers_credit(F.col("v"))).collect()] == ["Prince & The Revolution", None]


def test_category_clean_and_family(spark):
    _table(spark, {
        None: None, " ": None, "Best Rap (Photography) Album,": "Best Rap Album", "Best  Rock ; ": "Best Rock",
        "Best New Artist": "Best New Artist", "Best Non Classical Song": "Best Non-Classical Song",
    }, X.category_clean)
    _table(spark, {
        None: "Other", "Best Rock Album": "Rock & Metal", "Best Rap Song": "R&B & Rap", "Something Else": "Other",
    }, X.category_family)


def test_producer_spellings_merge_to_two_labels(spark):
    spellings = ["Producer Of The Year", "Producer of the Year, Non-Classical", "Producer Of The Year, Classical",
                 "Producer Of The Year (Classical)", "Producer Of The Year, Non Classical",
                 "Classical Producer Of The Year", "Producer Of The Year (Non-Classical)",
                 "Producer of the year, nonclassical"]
    df = spark.createDataFrame([(v,) for v in spellings], "v string")
    labels = {r[0] for r in df.select(X.category_clean(F.col("v"))).collect()}
    assert labels == {"Producer Of The Year, Classical", "Producer Of The Year, Non-Classical"}


def test_recognition_tier_rules(spark):
    rows = [("exact", "credit", "Best Engineered Album", "Production & Technical", "C"),
            ("exact", "credit", "Best Historical Album", "Other", "C"),
            ("split", "credit", "Best Arrangement", "Classical", "C"),
            ("exact", "credit", "Producer Of The Year", "Production & Technical", "C"),
            ("workers", "workers", "Best Rock Song", "Rock & Metal", "B"),
            ("exact", "credit", "Best Rock Song", "Rock & Metal", "A"),
            ("nominee", "nominee", "Best New Artist", "General Field", "A"),
            ("none", "credit", "Best Rock Song", "Rock & Metal", "none"),
            ("exact", "credit", None, "Other", "A")]
    df = spark.createDataFrame(rows, "m string, s string, c string, f string, want string")
    got = df.select(X.recognition_tier(F.col("m"), F.col("s"), F.col("c"), F.col("f")).alias("t"), "want").collect()
    assert [r.t for r in got] == [r.want for r in got]
