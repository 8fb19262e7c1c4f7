"""The training-data operators on small made-up rows, against brute force, exact round trips or held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from encore.llm import (byte_bpe, exact_dedup, extraction, language, near_dedup, packing, quality, toxicity,
                        url_filter, warc)
from encore.llm.graph import components
from encore.llm.samples import held_out
from encore.llm.word_bpe import load_encoder
from encore.session import Scratch

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, source string, size string, digest int, component string, rank int"
WORDS = "river stone lamp green walk over under table seven quiet letter north paper cloud window".split()


def _text(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


# Made-up documents: nulls, empty, short, long, equal but for spaces, near copies, and columns with clashing names.
BASE = _text(1, 200)
TEXTS = [None, "", " \n\t", "one two", "One  two", "one\x0btwo", BASE, BASE + " end", BASE.replace(" ", "  ", 3),
         "start " + BASE, _text(2, 300), _text(3, 6000), "x" * 20000, "İstanbul ΣΑΣ 日本 'll don't \0 a", "the same", "the same"]
ROWS = [(i, t, "en" if i % 2 else None, "s", "a", 1, None, i) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_places_every_token_once(docs, none):
    ids = {r[0]: np.array(Tokenizer.from_file(WORD_FILE).encode(r[1] or "", add_special_tokens=False).ids + [1], "<u4")
           for r in ROWS}
    found = packing.pack_documents(docs, WORD_FILE).toPandas()
    for r in found.itertuples():
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert (zlib.crc32(piece.tobytes()), len(ids[r.doc_id]), len(piece)) == (r.ids_crc32, r.doc_tokens, r.length)
    assert found.groupby("doc_id").length.sum().to_dict() == {i: len(x) for i, x in ids.items()}
    found = found.sort_values(["sequence_id", "offset"])
    filled = found.groupby("sequence_id").length.cumsum()
    assert (filled - found.length == found.offset).all() and filled.max() <= packing.WINDOW
    assert packing.pack_documents(none, WORD_FILE).count() == 0


def test_window_plan_uses_the_histogram_exactly():
    rng = random.Random(2)
    for _ in range(20):
        sizes = [rng.choice([*range(1, 65), *range(72, 2049, 8)]) for _ in range(rng.randint(1, 3000))]
        used = Counter()
        for contents, windows in packing.plan_windows(Counter(sizes)):
            assert windows > 0 and sum(s * n for s, n in contents.items()) <= 2048
            used.update({s: n * windows for s, n in contents.items()})
        assert used == Counter(sizes)


def test_word_encoder_equals_the_tokenizer():
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcİΣσ'́é日 \n\t12!?.,\xa0\0ß", k=rng.randint(0, 40))) for _ in range(2000)]
    want = [e.ids for e in Tokenizer.from_file(WORD_FILE).encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in load_encoder(WORD_FILE).encode_batch(texts)] == want


def test_exact_groups(docs, none):
    groups = defaultdict(list)
    for i, text, *_ in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = {i: (min(v)[1], len(v), hashlib.sha256(k.encode()).hexdigest()) for k, v in groups.items() for _, i in v}
    found = exact_dedup.exact_groups(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found) and len(found) == len(ROWS)
    assert exact_dedup.exact_groups(none).count() == 0


def test_near_groups(docs, none):
    found = {r.doc_id: r for r in near_dedup.near_groups(docs).collect()}
    assert [found[i].component_id for i in range(len(TEXTS))] == [0, 1, 2, 3, 3, 3, 6, 6, 6, 6, 10, 11, 12, 13, 14, 14]
    assert [found[i].n_shingles for i in range(6)] == [0, 0, 0, 1, 1, 1]
    assert near_dedup.near_groups(none).count() == 0


def _edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], [f"w{rng.randrange(10**6)}"], [words[at], f"w{rng.randrange(10**6)}"]])
    return " ".join(words)


def test_near_groups_of_a_family_equal_brute_force(spark):
    # a made-up family of copies with few to many edits: some are linked, many are similar to most but too little
    rng = random.Random(8)
    base = [f"v{rng.randrange(10**6)}" for _ in range(120)]
    texts = [_edited(rng, base, rng.randrange(9)) for _ in range(130)]
    texts += [_edited(rng, t.split(), 1) for t in texts[:25]]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 20 and Counter(group).most_common(1)[0][1] > 40
    found = near_dedup.near_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_similarity_estimate():
    whole = np.unique(np.random.default_rng(1).integers(0, 2**63, 1500).astype(np.uint64))
    a, b = whole[:1200], whole[300:]
    got = near_dedup.estimate_similarity(near_dedup.sketch(a)[None], near_dedup.sketch(b)[None], *np.array([[1200.0], [1200.0]]))
    assert abs(got[0] - 900 / 1500) < 0.12


def test_tree_codec_equals_one_go(docs):
    codec = byte_bpe.TreeCodec({t: r for r, t in byte_bpe.load_codec(RANK_FILE).vocabulary.items()}, leaf=3)
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices("ab'sl \n\t12!?\x85é日\x1c", k=rng.randint(0, 40)))
        assert codec.encode(text).tolist() == codec.encoding.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text.encode()
    for r in byte_bpe.encode_texts(docs, RANK_FILE).collect():
        assert r.decoded_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()


def test_text_statistics(docs):
    for r in quality.text_statistics(docs.select("doc_id", "text")).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i, g in enumerate(zip(words, words[1:], words[2:], strict=False)) if seen[g] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def test_quality_rejects_what_differs(spark, none):
    clean = [(i, " ".join(f"{w}{random.Random(i * 99 + k).randint(0, 999)}" for k, w in enumerate(WORDS * 5)), "en", "s")
             for i in range(150)]
    junk = [(500 + i, clean[i][1].replace(" ", "### "), "en", "s") for i in range(10)]
    found = quality.quality_verdicts(spark.createDataFrame([*clean, *junk, (900, None, None, None)],
                                                           "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if r.kept} == {r[0] for r in clean}
    assert quality.quality_verdicts(none).count() == 0


def _lines(seed: int) -> list[str]:
    """Made-up lines of 15 words that no other text has."""
    return [" ".join(f"{w}{random.Random(seed * 99 + k * 9 + j).randint(0, 999)}" for k, w in enumerate(WORDS)) for j in range(8)]


def _kept(spark, texts: list[str]) -> list[bool]:
    table = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)],
                                  "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in quality.quality_verdicts(table).collect()}
    assert not any(r.base_failed for r in found.values())
    return [found[i].kept for i in range(len(texts))]


@pytest.mark.parametrize("rows", [30, 90, 120])
def test_quality_judges_small_tables_alike(spark, rows):
    clean = ["\n".join(_lines(i)) for i in range(rows)]
    assert _kept(spark, [*clean, clean[1].replace(" ", " ### ")]) == [True] * rows + [False]


def test_quality_rejects_repetition_that_passes_the_fixed_rules(spark):
    clean = ["\n".join(_lines(i)) for i in range(400)]
    lines = [*_lines(1000), _lines(1001)[0]]
    junk = "\n".join([*lines, *lines[:2] * 2, *["Read more"] * 3])
    assert _kept(spark, [*clean, junk]) == [True] * 400 + [False]


def test_toxicity_on_held_out_rows(spark, none):
    rng = random.Random(6)  # made-up insults stand for real ones
    rows = [(i, " ".join(rng.choices(WORDS, k=40) + rng.choices(["zornik", "blugfas"], k=2 * (i % 5 == 0))), i % 5 == 0)
            for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows] + [(None, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert all(found[i].predicted == y for i, _, y in rows) and found[999].predicted == 0
    assert {r.doc_id for r in toxicity.without_toxic(docs, labels).collect()} == {i for i, _, y in rows if not y} | {999}
    assert toxicity.toxicity_scores(docs, labels.limit(0)).filter("predicted = 1").count() == 0
    assert toxicity.toxicity_scores(none, labels).count() == 0


def test_toxicity_learns_the_same_without_rare_terms():
    rng = np.random.default_rng(4)
    lists = [np.unique(rng.integers(0, 20000, 60, np.uint64)) for _ in range(1000)]
    labels = (np.arange(1000) % 3 == 0).astype(float)
    lists = [np.unique(np.append(x, np.uint64(20001))) if y else x for x, y in zip(lists, labels, strict=True)]

    def learned(terms):
        return toxicity.fit(np.concatenate(terms), np.repeat(np.arange(1000), [len(x) for x in terms]), labels, 0.1)

    frequent = toxicity.frequent_terms(lists)
    terms, counts = np.unique(np.concatenate(lists), return_counts=True)
    assert set(np.concatenate(frequent)) == set(terms[counts >= toxicity.MIN_DOCS]) != set(terms)
    before, after = learned(lists), learned(frequent)
    assert 20001 in after.terms and np.array_equal(before.terms, after.terms)
    assert np.allclose(before.weights, after.weights)


def test_toxicity_of_two_words_that_are_neutral_alone(spark):
    rng = random.Random(2)  # made-up words: a text is toxic with both or neither
    words, rows = [a + b for a in WORDS for b in WORDS], []
    for i in range(2000):
        one, other = rng.random() < 0.5, rng.random() < 0.5
        text = rng.choices(words, k=40) + ["gorvan"] * one + ["plimtex"] * other
        rows.append((i, " ".join(rng.sample(text, len(text))), int(one == other)))
    found = {r.doc_id: r for r in toxicity.toxicity_scores(
        spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"),
        spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")).collect()}
    scores = {y: [found[i].score for i, _, label in rows if label == y and found[i].held_out] for y in (0, 1)}
    won = np.mean([a > b for a in scores[1] for b in scores[0]])
    assert won > 0.9


def test_languages_of_held_out_rows(spark, none):
    rng = random.Random(7)
    other = ["".join(reversed(w)) + "ó" for w in WORDS]
    rows = [(i, " ".join(rng.choices([WORDS, other][i % 2], k=30)), ["aa", "bb"][i % 2]) for i in range(200)]
    odd = [(900, None, None), (901, "12 !", "aa"), (902, _text(1, 200) + " " + " ".join(other * 3), None)]
    found = {r.doc_id: r for r in language.document_languages(
        spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows) and any(r.held_out for r in found.values())
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "aa"] and found[902].n_switches == 1
    assert language.document_languages(none).count() == 0


def test_linked_chains_equal_one_chain_over_the_text(monkeypatch):
    rng = random.Random(12)  # made-up words; long texts change their language a few times
    other = ["".join(reversed(w)) + "ó" for w in WORDS]
    model = language.fit([" ".join(rng.choices([WORDS, other][i % 2], k=30)) for i in range(80)], ["aa", "bb"] * 40)
    texts = [" ".join(w for _ in range(5) for w in rng.choices([WORDS, other, WORDS + other][rng.randrange(3)], k=n))
             for n in (1, 13, 64, 130)] + ["", None]
    words, got = model.label_words(pa.array(texts, pa.string()))
    scores, step = model.emissions(words).astype(float), np.exp(model.transitions.astype(float))
    for start, end in zip(words.rows[:-1], words.rows[1:], strict=True):
        weights = np.exp(scores[start:end])
        ahead, behind = [np.ones(2)], [np.ones(2)]
        for w in weights[:-1]:
            ahead.append((ahead[-1] * w @ step) / (ahead[-1] * w @ step).sum())
        for w in weights[:0:-1]:
            behind.append((step @ (w * behind[-1])) / (step @ (w * behind[-1])).sum())
        want = np.array([a * w * b for a, w, b in zip(ahead, weights, behind[::-1], strict=False)]).reshape(-1, 2)
        assert np.allclose(got[start:end], want / want.sum(axis=1, keepdims=True), atol=1e-3)
    column = pa.array(texts[3:4], pa.string())
    whole = language._predictions(model, column)
    monkeypatch.setattr(language, "TEXT_BYTES", 700)
    for a, b in zip(whole, language._predictions(model, column), strict=True):
        assert a[0].as_py() == b[0].as_py() or abs(a[0].as_py() - b[0].as_py()) < 1e-4
    assert language._predictions(model, pa.array([" " * 2000]))[0][0].as_py() == "und"


def test_held_out_share(spark):
    rows = spark.range(2000).select(held_out("id").alias("h")).collect()
    assert sum(r.h for r in rows) == sum(zlib.crc32(str(i).encode()) % 4 == 2 for i in range(2000))


PAGE = """<html><head><title>No</title><script>var a="</p>";</script></head><body><nav><a>Menu</a></nav>
<div class="top-banner">Buy</div><article class="post-{0}"><h1>Title &amp; more</h1><p>First  <b>bold</b>
text<br>here<p>Second<div class="comments">Reader</div><form>Name</form></article><footer>End</footer>"""


def test_main_texts(spark):
    want = "Title & more\nFirst bold text here\nSecond"
    rows = [(i, f"http://a.example/{i}", PAGE.format(i)) for i in range(4)]
    rows += [(10, None, None), (11, "x", ""), (12, "http://b.example", "plain <b>words"), (13, "http://a.example/", "<p>Only")]
    found = {r.page_id: r.text for r in extraction.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == want for i in range(4))
    assert (found[10], found[11]) == ("", "") and len(found) == 8


@pytest.mark.parametrize("wrapper", [
    '<body class="has-sidebar">{}', '<body><div id="content-sidebar-wrap">{}</div>', '<body><form id="page">{}</form>',
    '<body><article class="post comments-open">{}</article>', '<body><main><div class="no-comments">{}</div></main>',
])
def test_wrappers_named_after_side_text_keep_their_article(wrapper):
    body = '<h1>Title</h1><p>First long paragraph<p>Second one<div class="sidebar">' + '<p><a href="/">More</a>' * 30 + "</div>"
    page = extraction.parse(wrapper.format(body))
    assert page.vote() and page.text() == "Title\nFirst long paragraph\nSecond one"


def test_long_side_text_is_no_article():
    comments = '<div class="comments">' + "<p>A reader says much" * 9 + "</div>"
    assert extraction.parse(f"<body><article>Short</article>{comments}").text() == "Short"
    links = '<div class="related">' + "<p><a href='/'>Another page</a>" * 9 + "</div>"
    assert extraction.parse(f"<body><div>Short</div>{links}").text() == "Short"


def test_main_texts_keep_what_stands_outside_the_usual_container(spark):
    # made-up pages: long ones with nearly all text in an inner container, a short one, and one with many comments
    page = "<body><div class=post><h1>Title</h1><div class=body>{}</div></div>{}".format
    comments = "<div id=comments>" + "<p>A reader says much" * 20 + "</div>"
    rows = [(i, "http://a.example/", page("<p>" + "long " * 2000, "")) for i in range(5)]
    rows += [(10, "http://a.example/", page("<p>Short", "")), (11, "http://a.example/", page("<p>" + "text " * 20, comments)),
             (12, "http://a.example/", "<body><div class=post><div class=body>Teaser</div></div><div>" + "<p>Main part" * 9 + "</div>")]
    found = {r.page_id: r.text for r in extraction.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "Title\n" + ("long " * 2000).strip() and found[10] == "Title\nShort"
    assert found[11] == "Title\n" + ("text " * 20).strip() and found[12] == "\n".join(["Teaser"] + ["Main part"] * 9)


def test_pages_of_a_host_tell_menus_and_footers_without_names(spark):
    # made-up pages with class names that say nothing, copies of one page, and a host with too few pages to tell
    page = ("<body><div class=x1><a href=/>Home</a> <a href=/n>News</a></div><div class=x2><h1>Title {0}</h1><p>Lead {0}"
            "<ul><li>Point</ul></div><div class=x3>All rights reserved</div>").format
    rows = [(i, "http://a.example/", page(i)) for i in range(20)] + [(i, "http://a.example/", page("copy")) for i in range(20, 60)]
    rows += [(100, "http://b.example/", page("few")), (101, "http://c.example/", None)]
    found = {r.page_id: r.text for r in extraction.main_texts(
        spark.createDataFrame([(*r, "p", 0) for r in rows], "page_id long, url string, html string, path string, repeated int")).collect()}
    assert all(found[i].split("\n")[:2] == [f"Title {i}", f"Lead {i}"] for i in range(20))
    assert all(found[i].startswith("Title copy\nLead copy") and "rights" not in found[i] for i in range(20, 60))
    assert "Home News" not in found[3] and "Home News" in found[100] and found[101] == ""
    assert extraction.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_archives_round_trip(spark):
    long = "é" * 600
    rows = [(1, "http://a", long), (2, None, long), (3, "u", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None),
            (7, "u\r\nX: y", "z" * 300_000)]
    found = {r.page_id: r for r in warc.archive_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [(found[i].record_type, found[i].refers_to) for i in (1, 2, 3)] == [("revisit", 3), ("revisit", 3), ("response", None)]
    for i, _, html in rows:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert {found[i].record_type for i in (4, 5, 6, 7)} == {"response"}
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_records_have_the_headers_that_archive_readers_need():
    record = warc.make_record(5, "http://a", "é\r\n\r\nz".encode(), "2024-01-02T03:04:05Z")
    fields, block = warc.parse_head(record)
    assert record.startswith(b"WARC/1.1\r\n") and fields["WARC-Date"] == "2024-01-02T03:04:05Z"
    assert {"WARC-Record-ID", "WARC-Type", "Content-Type"} <= set(fields) and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    answer, payload = warc.parse_head(block[: int(fields["Content-Length"])])
    assert payload.decode() == "é\r\n\r\nz" and int(answer["Content-Length"]) == len(payload)
    assert warc.parse_head(warc.make_record(6, "u", b"abc", "2024-01-02T03:04:05Z", 5))[0]["WARC-Refers-To"] == fields["WARC-Record-ID"]


@pytest.mark.parametrize("rows", [1, 40])
def test_components_equal_brute_force(spark, rows):
    rng = random.Random(rows)  # a hub, a path and random links, with loops and null ends
    edges = [(0, i) for i in range(100, 100 + rows)] + [(i, i + 1) for i in range(200, 200 + rows)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(rows)]
    least = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in least:
        for a, b in edges:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    table = spark.createDataFrame([*edges, (7, 7), (8, None)], "a long, b long")
    found = components(table, Scratch(spark, "graph-test")).collect()
    assert len(found) == len(least) and {r.node: r.component for r in found} == least


def test_url_verdicts_follow_links(spark):
    rules = [url_filter.Rule("block", "bad.example", "/"), url_filter.Rule("allow", "bad.example", "/ok"),
             url_filter.Rule("allow", "good.example", "/")]
    link = '<link rel="canonical" href="{}">'.format
    rows = [
        (1, "http://BAD.example/a?x", ""), (2, "http://www.bad.example/ok", ""), (3, "http://c.example/1", link("https://bad.example/a")),
        (4, "http://d.example/", '<meta http-equiv="refresh" content="0; url=http://C.example/1#top">'),
        (5, "http://e.example/x", link("http://good.example/y")), (6, "http://good.example/y", link("http://bad.example/a2")),
        (7, "http://f.example/", None), (8, None, None), (9, "no host", ""),
    ]
    found = {r.page_id: r for r in url_filter.url_verdicts(
        spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert [found[i].verdict for i in range(1, 10)] == ["block", "allow", "block", "block", "allow", "allow", "allow", "allow", "allow"]
    assert (found[1].host, found[1].path, found[1].rule, found[8].host) == ("bad.example", "/a", "bad.example/", "")


def test_similar_addresses_are_independent_without_a_link(spark):
    rules = [url_filter.Rule("block", "m.de", "/")]
    link = '<link rel="canonical" href="http://m.de/x">'
    rows = [(1, "http://m.de/x", "", "h"), (2, "http://www.de/x", "", "h"), (3, "http://n.de/x", link, "h"), (4, "http://n.de/x?q", "", "h"),
            (3, "http://n.de/x", link, "h")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = url_filter.url_verdicts(table, rules).collect()
    assert sorted((r.page_id, r.verdict) for r in found) == [(1, "block"), (2, "allow"), (3, "block"), (3, "block"), (4, "allow")]
    assert url_filter.url_verdicts(table.limit(0), rules).count() == 0


def test_url_verdicts_judge_link_targets_without_a_page(spark):
    rules = [url_filter.Rule("block", "bad.example", "/"), url_filter.Rule("allow", "good.example", "/")]
    link = '<link href="{}" rel="canonical">'.format
    refresh = '<meta content="0; url={}" http-equiv="refresh">'.format
    rows = [
        (1, "http://a.example/", link("http://bad.example/x")), (2, "http://b.example/", refresh("http://www.bad.example/y")),
        (3, "http://c.example/", link("http://c.example/own") + refresh("http://bad.example/z")),
        (4, "http://d.example/", link("http://bad.example/q") + refresh("http://good.example/")),
        (5, None, link("http://e.example/") + refresh("http://bad.example/w")), (6, "http://e.example/", ""),
        (7, "http://f.example/", link("/other")),
    ]
    found = {r.page_id: r.verdict for r in url_filter.url_verdicts(
        spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert [found[i] for i in range(1, 8)] == ["block", "block", "block", "allow", "block", "block", "allow"]


def test_words_split_at_text_ends():
    from encore.llm.flat import Words

    texts = ["a b", None, "", "c", " d ", "e"]
    words = Words.of(pa.array(texts))
    assert np.diff(words.rows).tolist() == [2, 0, 0, 1, 1, 1]
    assert [bytes(words.data[a:b]) for a, b in zip(words.starts, words.ends, strict=True)] == [b"a", b"b", b"c", b"d", b"e"]
