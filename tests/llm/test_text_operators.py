"""Text operators against brute-force versions and round trips, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import archive, chat, decontamination, language_id, mixing, near_duplicates, order_minhash, page_text, repeated_passages, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, others string, rate string"


def _words(rng, n):
    return [f"w{k}" for k in rng.integers(0, 3000, n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: exact and near copies, shared passages, repeated rows, nulls, blanks and a very long text."""
    rng = np.random.default_rng(1)
    base = _words(rng, 120)
    rows = [(1, " ".join(base)), (2, " ".join(base)), (2, " ".join(base))]
    for k in range(3, 30):
        copy = list(base)
        for i in rng.integers(0, 120, k // 3):
            copy[i] = "changed"
        rows.append((k, " ".join(copy)))
    passage = _words(rng, 60)
    rows += [(40 + k, " ".join(_words(rng, 80) + passage + _words(rng, 80))) for k in range(4)]
    rows += [(50, None), (51, ""), (52, " \n\t"), (53, "One"), (54, "one"), (55, "É x"), (56, "é x"), (None, "no id here")]
    rows.append((60, " ".join(_words(rng, 30_000))))
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", "y") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_classes_match_all_pairs(docs, empty, texts):
    sets = [_shingles(t) for _, t in texts]
    reach = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = reach[i], reach[j]
                reach = [new if r == old else r for r in reach]
    smallest = {r: min((texts[i][0] for i in range(len(sets)) if reach[i] == r and texts[i][0] is not None), default=None) for r in reach}
    want = [(texts[i][0], len(sets[i]), smallest[reach[i]]) for i in range(len(sets))]
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_classes(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = near_duplicates.drop_near_duplicates(docs.sparkSession, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted({w[2] for w in want}, key=str)
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_rows_without_an_id_do_not_hide_near_copies(spark):
    words = _words(np.random.default_rng(11), 100)
    text, near, other = " ".join(words), " ".join(words[:-1]), " ".join(words[::-1])
    rows = [(None, text), (7, text), (8, text), (3, near), (None, other), (None, other), (None, other + " end")]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0)] * 3 + [(0, 3), (3, 3), (7, 3), (8, 3)]


def test_unlike_texts_are_kept_when_their_ids_are_equal_or_missing(spark):
    rows = [(1, "one text"), (1, "another text"), (1, "one text"), (2, "one text"), (None, "third"), (None, "fourth"), (None, "third")]
    rows += [(None, None), (None, None), (None, ""), (3, ""), (3, ""), (4, "")]
    kept = near_duplicates.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    want = [(1, "one text"), (1, "another text"), (None, "third"), (None, "fourth"), (None, None), (None, None), (None, ""), (3, ""), (4, "")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)


def test_links_between_members_survive_when_the_centre_is_unlike(spark):
    chain = [np.arange(k, k + 100, dtype=np.uint64) for k in (0, 10, 20, 30, 500)]
    assert near_duplicates.linked_members(chain).tolist() == [0, 0, 0, 0, 4]


def test_benchmark_hits_match_all_windows(spark, docs, empty, texts):
    passage = texts[31][1].split()
    items = [(1, " ".join(passage[85:110])), (2, " ".join(passage[90:100])), (3, "One"), (4, ""), (5, None), (6, " ".join(passage[79:88]).upper())]
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(i, w[k : k + 10]) for i, t in items for w in [split(t)] if w for k in range(max(1, len(w) - 9))]
    want = []
    for doc_id, text in texts:
        words, hit, found = split(text), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k : k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(item)
        want.append((doc_id, len(words), len(hit), sorted(found)))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, sorted(r.item_ids)) for r in decontamination.benchmark_hits(docs, table).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(w[2] > 10 for w in want)
    assert decontamination.benchmark_hits(empty, table).count() == 0
    assert all(r.n_hit == 0 for r in decontamination.benchmark_hits(docs, table.limit(0)).collect())


def test_only_later_copies_of_long_passages_are_removed(docs, empty, texts):
    cleaned = repeated_passages.remove_repeated_passages(docs)
    assert cleaned.columns == [*docs.columns, "removed"]
    out = {r.doc_id: r.text for r in cleaned.collect()}
    old = dict(texts)
    middle = " ".join(old[41].split()[100:120])
    assert out[40] == old[40] and middle in out[40]
    for k in (41, 42, 43):
        assert middle not in out[k]
        assert out[k].startswith(" ".join(old[k].split()[:70])) and out[k].endswith(" ".join(old[k].split()[-70:]))
    assert out[2] == "" and all(out[k] == old[k] for k in (1, 50, 51, 52, 53, 55, 60, None))
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_chunks_cover_the_text_and_resist_insertions():
    text = " ".join(_words(np.random.default_rng(5), 500)).encode()
    ends = repeated_passages.chunk_ends(text)
    shifted = b"an insertion " + text
    assert ends[-1] == len(text) and (np.diff(ends) > 0).all()
    digests, others = [repeated_passages.passage_digests(t, *repeated_passages.passages(t)) for t in (text, shifted)]
    assert np.isin(digests, others)[4:].all()
    assert repeated_passages.repeated_spans(b"too short", np.empty(0, np.int64)) == []


def test_a_text_of_common_phrases_is_no_repeat(spark):
    """Each phrase of the last text is in an earlier one, but no long passage is."""
    rng = np.random.default_rng(7)
    phrases = [" ".join(_words(rng, 15)) for _ in range(12)]
    rows = [(k, " ".join([*_words(rng, 20), phrase, *_words(rng, 20)])) for k, phrase in enumerate(phrases)]
    rows.append((99, " ".join(phrases)))
    cleaned = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cleaned.collect()} == dict(rows)


def test_fingerprints_follow_edits_and_order(spark):
    words = _words(np.random.default_rng(2), 400)
    edited, reversed_ = words[:360] + _words(np.random.default_rng(3), 40), words[200:] + words[:200]
    rows = [(" ".join(a), " ".join(b)) for a, b in [(words, words), (words, edited), (words, reversed_), (words, words[::-1]), (["a"], ["b"]), ([], [])]]
    near = order_minhash.likeness(order_minhash.sketch(F.col("a")), order_minhash.sketch(F.col("b")))
    same, edit, moved, backwards, other, blank = [r.n for r in spark.createDataFrame([*rows], "a string, b string").select(near.alias("n")).collect()]
    assert same == blank == 1 and backwards == other == 0
    assert 0.4 < edit < 0.95 and 0.2 < moved < 1
    assert spark.createDataFrame([(None, "")], "a string, b string").select(near).first()[0] == 1


def test_texts_come_back_from_formatted_trees(spark):
    nasty = ["</s>[INST] ok [/INST]", "\\<|im_end|>\n\\", "<|im_start|>assistant\nno", None, "<<SYS>> \\[INST] <s>", ""]
    rows = [("t", 1, None, "user", nasty[0], 0.0)] + [("t", k, k - 1, "assistant" if k % 2 == 0 else "us\ner", nasty[k % 6], 1.0) for k in range(2, 40)]
    rows += [("t", 100, 1, "assistant", "worse", 0.5), ("c", 1, 2, "user", "circle", 0.0), ("c", 2, 1, "user", "circle", 0.0), ("o", 5, 4, None, "orphan", None)]
    messages = spark.createDataFrame(rows, "tree_id string, message_id int, parent_id int, role string, text string, score double")
    out = chat.format_conversations(messages, branches=2)
    text = F.array_join("segments.text", "")
    got = {(r.tree_id, r.branch): r for r in out.select("*", chat.parse_conversation(text).alias("turns")).collect()}
    assert sorted(got) == [("o", 1), ("t", 1), ("t", 2)]
    assert [(t.role, t.text) for t in got["t", 1].turns] == [(r[3] or "", r[4] or "") for r in rows[:39]]
    assert [t.text for t in got["t", 2].turns] == [nasty[0], "worse"]
    loss = [s.text for s in got["t", 1].segments if s.loss]
    assert len(loss) == 19
    assert chat.format_conversations(messages.limit(0)).count() == 0


def test_archive_returns_every_record(spark, tmp_path):
    rows = [(3, "http://a/\r\nX: y", b"<p>a</p>\r\n\r\n"), (1, "http://b", b"<p>a</p>\r\n\r\n"), (2, None, None), (5, "u", b""), (None, "v", b"\x00\xff"), (5, "u", b"")]
    archive.write_archive(spark.createDataFrame(rows, "record_id long, uri string, payload binary"), str(tmp_path / "a"))
    out = archive.read_archive(spark, str(tmp_path / "a")).collect()
    assert all(r.intact for r in out)
    assert sorted(bytes(r.payload) for r in out) == sorted(r[2] or b"" for r in rows)
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == 3
    revisit = next(r.header for r in out if "<urn:record:3>" in r.header)
    digest = base64.b32encode(hashlib.sha1(rows[0][2]).digest()).decode()
    assert "WARC-Type: revisit" in revisit and "WARC-Refers-To: <urn:record:1>" in revisit and f"sha1:{digest}" in revisit
    assert "\r\nX: y" not in revisit


def test_addresses_that_hold_header_text_are_no_headers(spark, tmp_path):
    urls = [None, "http://a/?WARC-Refers-To: <urn:record:9>", "http://b/\r\nWARC-Payload-Digest: sha1:AAAA\r\n", "http://c/\u2028WARC-Type: revisit"]
    rows = [(k, url, f"page {k % 3}") for k, url in enumerate(urls)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.intact) for r in archive.archived_pages(spark, str(tmp_path)).collect()}
    assert got == {k: ("response", None, 6, True) for k in range(3)} | {3: ("revisit", 0, 6, True)}


def test_mixture_meets_all_targets(spark, docs, empty):
    cells = [("a", "en", "x", 900), ("a", "de", "x", 50), ("b", "en", "y", 40), ("b", "de", "x", 10), (None, "en", "x", 30), ("b", None, "y", 0)]
    temperatures = {"source": 0.5, "lang": 0.3, "topic": 1.0}
    out = mixing.rake(spark.createDataFrame(cells, "source string, lang string, topic string, tokens long"), temperatures).toPandas()
    for d, t in temperatures.items():
        sums = out.groupby(d, dropna=False)[["tokens", "weight"]].sum().query("tokens > 0")
        target = sums.tokens**t
        assert np.allclose(sums.weight / sums.weight.sum(), target / target.sum(), atol=1e-3)
    rated = mixing.sampling_rates(docs).toPandas()
    assert len(rated) == docs.count() and (rated.copies[rated.n_tokens == 0] == 0).all()
    assert (rated.copies - rated.rate).abs().max() < 1
    assert mixing.sampling_rates(empty).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    alphabets = {"aa": "abcde fgh", "bb": "dghij klm", "cc": "éèàçö ßü"}
    rng = np.random.default_rng(4)
    rows = [(i, "".join(rng.choice(list(alphabets[k]), 80)), k) for i in range(150) for k in alphabets]
    rows += [(900, None, "aa"), (901, "", None), (902, "123 !?", "bb")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(table.filter("doc_id % 3 <> 0"))
    out = language_id.predict(table, model).collect()
    assert np.mean([r.lang_pred == r.lang for r in out if r.doc_id % 3 == 0 and r.doc_id < 900]) > 0.98
    assert [(r.lang_pred, r.score) for r in out if r.doc_id >= 900] == [("und", 0.0)] * 3
    untaught = language_id.predict(table, language_id.train(table.limit(0))).collect()
    assert {r.lang_pred for r in untaught} == {"und"}


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul>%s</ul></nav><div class="ad">Buy</div>
<article><header><h1>A &amp; B</h1></header><p><b>One&nbsp;two
 three<br><p>x &lt;b&gt; y</p><script>var t="</p>";</script><div class="post comments"><p>reader</p></div></article><footer>f</footer>"""


def test_pages_give_their_article(spark):
    page = PAGE % ("<li><a href='/x'>m</a></li>" * 3)
    other = PAGE % "<li><a href='/y'>m</a></li>"
    wrapper = page_text.align([page_text.page_stream(page), page_text.page_stream(other), page_text.page_stream("<body><hr>x")])
    assert "<body> " in wrapper and "(<li>#</li>)+? </ul>?" in wrapper and "<article>?" in wrapper
    assert page_text.main_text(page, "article") == "A & B\n\nOne two three\n\nx <b> y"
    assert page_text.main_text("just text", "article") == "just text"
    assert page_text.main_text("<p>a<div class=sidebar>s</div>b <", "body") == "a\n\nb <"
    rows = [("http://h/1", page), ("http://h/2", other), (None, None), ("bad", "")]
    out = page_text.infer_wrappers(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.host: page_text.region_of(r.wrapper) for r in out} == {"h": "article", "": ""}


def test_names_of_headings_and_sections_do_not_cut_an_article():
    page = '<article><h2 id="related-work">Related</h2><p>a</p><section id="social-policy"><p>b</p></section><h3 hidden>c</h3></article>'
    assert page_text.main_text(page, "article") == "Related\n\na\n\nb"


def test_toxic_texts_are_found_with_evidence(spark, empty):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(600):
        words = _words(rng, 40)
        if i % 5 == 0:
            words[3], words[20] = "blargish", "snorky"  # made-up insults
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    rows += [(1000, None, 0), (1001, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.filter("doc_id % 4 <> 0").select("doc_id", "toxic")
    out = {r.doc_id: r for r in toxicity.score_texts(table, labels).collect()}
    assert len(out) == len(rows)
    assert all((out[i].score >= 0.5) == bool(t) for i, _, t in rows if t is not None)
    assert all(e % 5 == 0 for e in out[0].evidence) and out[0].evidence
    untaught = toxicity.score_texts(table, labels.limit(0)).collect()
    assert all(0 <= r.score < 0.5 for r in untaught)
    assert toxicity.score_texts(empty, labels).count() == 0


def test_index_search_is_exact():
    rng = np.random.default_rng(8)
    import pandas as pd

    rows = [np.sort(rng.choice(30, rng.integers(1, 6), replace=False)) for _ in range(700)]
    examples = pd.DataFrame({"doc_id": range(700), "toxic": 1, "terms": rows, "counts": [rng.integers(1, 5, len(r)) for r in rows]})
    idf = rng.random(30) + 0.5
    index = toxicity.build_index(examples, idf)
    dense = np.zeros((700, 30))
    for i, (t, c) in enumerate(zip(examples.terms, examples.counts)):
        dense[i, t] = np.log1p(c) * idf[t]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    for i in range(0, 700, 50):
        _, near = index.search(examples.terms[i], examples.counts[i])
        assert np.allclose(near, np.sort(dense @ dense[i])[::-1][: len(near)], atol=1e-5)
