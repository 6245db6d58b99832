"""Corpus operators on small tables with nulls, empty and long texts, repeated rows and extra columns.

All texts, addresses and numbers are made up for these tests.
"""

import random
from collections import Counter

import pytest

from pricescope.llm.components import components
from pricescope.llm.decontamination import benchmark_hits
from pricescope.llm.language import learn_languages, predict_languages
from pricescope.llm.mixing import fitted_exponent, mixed_sources, source_shares
from pricescope.llm.near_duplicates import near_duplicates
from pricescope.llm.personal_data import personal_data, redacted
from pricescope.llm.quality import quality_verdicts
from pricescope.llm.repeated_lines import without_repeated_lines
from pricescope.llm.repeated_passages import without_repeated_passages
from pricescope.llm.sharding import shard_of, shuffled_shards
from pricescope.llm.url_filters import Rule, url_verdicts
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, shard int, lost string, component string, host string"


def corpus():
    """Texts that share words, lines and passages in many ways."""
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("Ka", "lo", "mé", "ti", "ру") for b in ("na", "so", "RI", "ß", "pe", "du")]
    base = [rng.choice(vocabulary) for _ in range(160)]
    texts = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "One", 5: "word " * 4000}
    for key in range(6, 40):
        words = list(base) if key % 3 else [rng.choice(vocabulary) for _ in range(rng.randrange(3, 200))]
        for _ in range(rng.randrange(12)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if key % 4 == 0:
            words = words[30:] + base[:70]
        shared = "\n  This Line stands in many documents\n" if key % 2 else "\n"
        texts[key] = " ".join(words[:50]) + shared + "  ".join(words[50:])
    texts[40] = texts[7]
    return texts


def table(spark, texts):
    return spark.createDataFrame([(k, t, "en", f"s{k % 3}", 9, "x", "y", None) for k, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts).cache()


def test_components(spark):
    links = [(5, 4), (4, 3), (3, 2), (9, 8), (7, 7), (None, 1)] + [(100, i) for i in range(101, 140)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {2: 2, 3: 2, 4: 2, 5: 2, 8: 8, 9: 8} | {i: 100 for i in range(100, 140)}


def test_near_duplicates(docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == plain.near_groups(texts)


def test_benchmark_hits(spark, docs, texts):
    items = {1: " ".join(texts[7].split()[20:60]), 2: "la du", 3: "lona", 4: None, 5: texts[9]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = plain.benchmark_hits(texts, items)
    for block_bytes in (1 << 20, 400):
        got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in benchmark_hits(docs, benchmark, block_bytes=block_bytes).collect()}
        assert got == want


def test_repeated_passages(docs, texts):
    got = {r.doc_id: r.text for r in without_repeated_passages(docs, shard_bytes=4000).collect()}
    assert got == plain.without_passages(texts)


def test_repeated_lines(docs, texts):
    got = {r.doc_id: r.text for r in without_repeated_lines(docs, shard_lines=10, task_probes=5).collect()}
    assert got == plain.without_lines(texts)


@pytest.mark.parametrize("min_docs, dropped", [(300, 399), (401, 0)])
def test_lines_in_very_many_documents(spark, min_docs, dropped):
    docs = spark.createDataFrame([(i, "this line stands everywhere") for i in range(400)], "doc_id long, text string")
    assert without_repeated_lines(docs, min_docs=min_docs).agg({"n_dropped": "sum"}).first()[0] == dropped


def test_shards(docs, texts):
    rows = shuffled_shards(docs, 4, bucket_bytes=2000).collect()
    assert {r.doc_id: r.text for r in rows} == texts and len(rows) == len(texts)
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    grown = {r.doc_id: r.s for r in docs.select("doc_id", shard_of(docs.doc_id, 5).alias("s")).collect()}
    assert all(grown[r.doc_id] in (r.shard, 4) for r in rows)


def test_mixture(spark):
    rows = [(i, "some words here", "big" if i < 160 else "small" if i < 190 else None) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    seen = Counter(r.doc_id for r in mixed_sources(docs, max_repeats=2.0).collect())
    assert set(seen) == set(range(200)) and all(seen[i] == 1 for i in range(160)) and all(seen[i] == 2 for i in range(190, 200))
    shares = source_shares(docs.selectExpr("source", "3L as tokens"))
    assert fitted_exponent(shares, max_repeats=1e9) == pytest.approx(0, abs=1e-5)
    assert fitted_exponent(shares, min_entropy=0.0) == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("rate", [1.4, 1.6])
def test_mixture_keeps_weights_over_many_blocks(spark, rate):
    rows = [(i if i % 2 else None, "some words here", "small" if i < 1000 else "big") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixed_sources(docs, max_repeats=rate, block_tokens=5).cache()
    assert mixed.where("source = 'small'").count() / 1000 == pytest.approx(rate, abs=0.06)
    assert mixed.where("source = 'big'").count() == 4000
    assert mixed.groupBy("block").count().agg({"count": "max"}).first()[0] < 20


def test_personal_data(spark):
    text = "é write to a.b@c.example.org or 10.0.0.255, 10.0.0.256; card 4111 1111 1111 1111 +1 (555) 123-4567 iban GB82 WEST 1234 5698 7654 32 end"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "9" * 50_000 + "a" * 50_000)], "doc_id long, text string")
    found = personal_data(docs).cache()
    got = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in found.collect()}
    assert got[1] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert got[2] == got[3] == []
    clean = {r.doc_id: r.text for r in redacted(found).collect()}
    assert clean[1] == "é write to [email] or [ip], 10.0.0.256; card [card] [phone] iban [iban] end"


def test_quality_uses_the_host(spark):
    good, noisy = " ".join(f"word{i}" for i in range(40)), " ".join(f"a{i}#$" for i in range(40))
    rows = [(i, noisy, "bad") for i in range(60)] + [(100 + i, good, "fine") for i in range(60)]
    rows += [(200, good, "bad"), (201, noisy, "fine"), (202, None, None), (203, "w " * 40, "fine")]
    got = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(got[i] for i in range(60)) and all(got[100 + i] for i in range(60))
    assert (got[200], got[201], got[202], got[203]) == (True, True, False, False)


def test_quality_rejects_soft_failures_at_ordinary_rates(spark):
    good = " ".join(f"word{i}" for i in range(40))
    noisy, slightly_noisy = good.replace("word", "wo#rd"), good.replace("word1", "wor#d1")
    rows = [(1000 * host + i, noisy if i < 15 else good, f"usual{host}") for host in range(8) for i in range(100)]
    rows += [(9000 + i, slightly_noisy if i < 1 else good, "clean") for i in range(400)] + [(9999, slightly_noisy, "usual0")]
    got = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {key for key, kept in got.items() if not kept} == {key for key, text, _ in rows if text == noisy} | {9999}


def test_quality_is_stricter_with_bad_hosts(spark):
    words = [f"word{i}" for i in range(40)]
    good, noisy, passable = (" ".join([f"#{w}" for w in words[:n]] + words[n:]) for n in (0, 40, 6))
    hosts = {f"usual{h}": [noisy] * 10 + [good] * 90 for h in range(12)} | {"bad": [noisy] * 90 + [good] * 10, "small": [noisy]}
    rows = [(None, text, host) for host, texts in hosts.items() for text in texts]
    rows += [(1, passable, "usual3"), (2, passable, "bad"), (3, passable, "small"), (4, good, "bad")]
    got = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("doc_id is not null")
    assert {r.doc_id: r.kept for r in got.collect()} == {1: True, 2: False, 3: True, 4: True}


def test_languages(spark):
    rng = random.Random(1)
    parts = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["schö", "rün", "pfa", "eß"]}
    rows = [(lang, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(8))) for lang in parts for _ in range(60)]
    labelled = spark.createDataFrame(rows[:50] + rows[60:110] + [(None, "ka"), ("xx", None)], "lang string, text string")
    tested = [(i, text, lang) for i, (lang, text) in enumerate(rows[50:60] + rows[110:])] + [(98, None, "und"), (99, "12 !", "und")]
    docs = spark.createDataFrame(tested, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in predict_languages(docs, learn_languages(labelled)).collect()}
    assert got == {i: lang for i, _, lang in tested}
    assert {r.lang_pred for r in predict_languages(docs, learn_languages(labelled.limit(0))).collect()} == {"und"}


def test_url_verdicts_follow_aliases(spark):
    canonical = '<link rel="canonical" href="/blocked/page">'
    pages = [
        (1, "http://a.example/blocked/page", None), (2, "https://www.a.example/blocked/page.html?x=1", None), (3, "http://b.example/x", None),
        (4, "http://a.example/copy", canonical), (5, "http://ok.example/", None), (6, None, None), (7, "no address", "x"),
    ]
    redirects = spark.createDataFrame([("http://b.example/x", "http://a.example/copy"), ("http://c.example/y", "http://ok.example/")], "url string, target string")
    rules = [Rule("block", "example", "/blocked/page"), Rule("allow", "ok.example"), Rule("block", "c.example")]
    docs = spark.createDataFrame(pages + [(8, "http://c.example/y", None), (9, "http://ok.example", None)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_verdicts(docs, rules, redirects).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow", 8: "block", 9: "allow"}


def test_empty_tables_and_missing_ids(spark, docs):
    operators = [near_duplicates, without_repeated_passages, without_repeated_lines, shuffled_shards, mixed_sources, personal_data, quality_verdicts]
    odd = spark.createDataFrame([(None, "some text", None), (1, None, None), (1, "some text", "a"), (1, "some text", "a")], "doc_id long, text string, source string")
    for operator in operators:
        assert operator(docs.limit(0)).count() == 0
        rows = operator(odd).where("repeat = 0" if operator is mixed_sources else "true")
        assert rows.count() == 4
