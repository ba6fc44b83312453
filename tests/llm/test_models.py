"""Trained and search operators on small invented rows: held-out accuracy and brute force."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pagelake.llm import language, main_text, quality, secrets, vector_search


def invented(rng: random.Random, syllables: str, words: int) -> str:
    return " ".join("".join(rng.choice(syllables.split()) for _ in range(rng.randint(1, 3))) for _ in range(words))


SPEECH = {"aa": "the and ing tion er", "bb": "ung sch ein ß ich", "cc": "eau ment é qui oi"}


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, invented(rng, SPEECH[lang], rng.randint(8, 60)), lang, "x") for i, lang in enumerate([*SPEECH] * 60)]
    odd = [(900, None, "aa", "x"), (901, "", None, "x"), (902, "123 --", "bb", "x"), (None, invented(rng, SPEECH["bb"], 20), None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, lang_pred string")
    model = language.fit(docs, F.col("doc_id") % 4 < 3)
    found = {r["doc_id"]: r for r in language.detect(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang and 0 <= found[i]["lang_score"] <= 1 for i, _, lang, _ in rows)
    assert [found[i]["lang_pred"] for i in (900, 901, 902, None)] == ["und", "und", "und", "bb"]
    nothing = language.fit(docs.where("false"), F.lit(True))
    assert {r["lang_pred"] for r in language.detect(docs, nothing).collect()} == {"und"}


def test_documents_in_foreign_languages_are_dropped(spark):
    rng = random.Random(5)
    rows = [(i, invented(rng, SPEECH[lang], rng.randint(20, 60)), lang) for i, lang in enumerate([*SPEECH] * 60)]
    # Invented words in other scripts and from other syllables, without a label.
    foreign = ["это не тот язык", "ovo kuzu jyv wux", "これは別の言葉です"]
    rows += [(900 + i, invented(rng, words, 40), None) for i, words in enumerate(foreign)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == set(range(180))


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(240):
        good = i % 3 > 0
        content = invented(rng, SPEECH["aa"], rng.randint(10, 60))
        rows.append((i, content if good else " ".join(f"{w.upper()}!!" for w in content.split()), f"src{i % 4}", "aa", 5))
    rows += [(900, None, None, None, 5), (901, "", "src1", "aa", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, label int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(None, 1), (5, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in quality.quality(docs, quality.fit(docs, labels)).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    assert sum((found[i] >= 0.5) == (i % 3 > 0) for i in range(120, 240)) >= 117
    unlabelled = quality.fit(docs, labels.where("false"))
    assert {r["score"] for r in quality.quality(docs, unlabelled).collect()} == {0.5}


def test_pseudo_labels_come_from_the_whole_corpus(spark):
    rng = random.Random(5)
    rows = [(i, invented(rng, SPEECH["aa"], rng.randint(3, 40)) + "!" * rng.randint(0, 30), f"src{i % 5}", None) for i in range(300)]
    rows += [(1000 + i, rows[7][1], "src2", None) for i in range(50)] + [(2000, None, None, None), (2001, "", "src1", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").withColumn("label", F.lit(0)).repartition(5)
    weights = [np.random.default_rng(1).normal(0, 9, quality.CONTENT_SLOTS + 2), np.random.default_rng(2).normal(0, 3, quality.PAGE_SLOTS + 1)]
    views, _, keys = quality._sampled(docs)
    for view, own in zip(views, weights):
        own[-1] -= np.mean(view @ own)
        own *= 6 / np.std(view @ own)  # so that both labels occur
    taken = [keys[:40], keys[100:110]]
    found = quality.surest(docs, weights, taken, (6, 14)).collect()
    for teacher in (0, 1):
        odds = views[teacher] @ weights[teacher]
        for label, wanted in ((0, 6), (1, 14)):
            best = {}
            for key, sure in zip(keys.tolist(), (odds if label else -odds).tolist()):
                if sure > quality.SURE and key not in taken[teacher]:
                    best[key] = max(sure, best.get(key, sure))
            expected = sorted((-round(sure, 6), key) for key, sure in best.items())[:wanted]
            own = sorted((-round(r["odds"], 6), r["text_key"]) for r in found if (r["teacher"], r["label"]) == (teacher, label))
            assert own == expected and expected


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(0, 0.2, 8).round(1).tolist() for i in range(700)}  # rounded, so that scores tie
    odd = [(900, None, 1), (901, [0.1, None] + [0.0] * 6, 1), (902, [float("nan")] * 8, 1), (903, [], 1), (904, [9.0, 9.0], 1), (None, [1.0] * 8, 1)]
    rows = spark.createDataFrame([(i, v, 1) for i, v in vectors.items()] + odd, "vec_id long, embedding array<double>, score int")
    found = [tuple(r) for r in vector_search.nearest(rows, F.col("vec_id") % 50 == 0, k=10).collect()]
    whole = {i: np.floor(1024 * np.array(v)).astype(np.int64) for i, v in vectors.items()}
    expected = []
    for query in range(0, 700, 50):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, start=1)]
    assert sorted(found) == expected
    assert vector_search.nearest(rows.where("false"), F.lit(True)).count() == 0
    shuffled = vector_search.nearest(rows.repartition(3), F.col("vec_id") % 50 == 0, k=10, broadcast_blocks=0)
    assert sorted(map(tuple, shuffled.collect())) == sorted(found)


def test_large_components_take_part(spark):
    rows = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)] + [(9, [70_000.0, 70_000.0])], "vec_id long, embedding array<double>")
    found = vector_search.nearest(rows, F.col("vec_id") == 1, k=2).collect()
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [(9, 2 * 1024 * 70_000 * 1024), (4, 1024 * 1024 * 5)]


def test_main_text_of_labelled_and_plain_pages(spark):
    long = "Some long sentence that goes on for a while, with a few more words. "
    page = "<html><head><title>T</title></head><body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>T{0}</h1><p>{1}&amp; x<b>y</b>\n z<p>b</article><div class=ad>Buy</div><footer>(c)</footer></body></html>"
    rows = [(i, "u", page.format(i, long), "x") for i in range(40)]
    # An invented page without an article element, with comments by readers.
    plain = f'<body><div id="top-nav"><a href=x>Home</a></div><div class="post"><p>{long}</p></div><div class="comments"><p>{long}</p></div></body>'
    rows += [(100, None, plain, "x"), (101, "u", None, "x"), (102, "u", "", "x"), (103, "u", "<p>a < b <", "x"), (104, "u", '<article><p title="a>b">cut <scr', "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["page_id"]: r for r in main_text.main_text(pages, main_text.fit(pages)).collect()}
    assert all(found[i]["text"] == f"T{i} {long}& xy z b" for i in range(40))
    assert [found[i]["text"] for i in range(100, 105)] == [long.strip(), "", "", "a < b <", "cut"]
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())


def test_names_do_not_decide_alone_what_is_content(spark):
    long = "Some long sentence that goes on for a while, with a few more words."
    menu = "<div class=menu><a href=/>Home</a></div>"
    bodies = [
        f'<div class="content has-sidebar"><article><p>{long}</p></article></div>',
        f'<article class="post tag-social"><p>{long}</p></article>',
        f'<div class="sidebar-layout"><main><p>{long}</p></main></div>',
        f'<form><article><p>{long}</p><div class="ad">Buy</div></article></form>',
        f'<div class="content has-sidebar"><p>{long}</p></div>',
    ]
    pages = spark.createDataFrame([(i, "u", f"<body>{menu}{b}</body>") for i, b in enumerate(bodies)], "page_id long, url string, html string")
    for learned in (pages, pages.where("page_id = 4")):  # the last page has no article to learn from
        found = {r["page_id"]: r["text"] for r in main_text.main_text(pages, main_text.fit(learned)).collect()}
        assert found == dict.fromkeys(range(5), long)


#: A page like those of most sites, from which the model learns in the next test.
TEMPLATE = (
    "<html><head><title>T</title></head><body><nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav><div class=ad>Buy this now, it is cheap.</div>"
    "<article><h1>A title</h1><p>{0}</p><p>Short one.</p><p>{0}{0}</p><p>{0}</p></article><footer>(c) somebody, all rights reserved</footer></body></html>"
)


def test_main_text_on_other_templates(spark):
    long = "Some long sentence that goes on for a while, with a few more words. "
    text, article = long.strip(), f"<article><h1>T</h1><p>{long}</p></article>"
    whole = f"T {text}"
    menu, foot = "<nav><a href=/>Home</a></nav>", "<footer>(c)</footer>"
    cases = [
        (f"{menu}{article}<div class='right-rail'><p>{long}</p></div>{foot}", whole),
        (f"{menu}{article}<div class='legal'>{long}</div>", whole),
        (f"{article}<section><h3>Readers say</h3><div><p>{long}</p></div><div><p>{long}</p></div></section>", whole),
        (f"<main>{article}<div><p>{long}</p></div></main>", whole),
        (f"{article}<div class='comments'><article><p>{long}</p></article></div>", whole),
        (f"<div>{menu}<div><h1>T</h1><p>{long}</p><h2>More</h2><ul><li>A point<li>Two</ul><p>{long}</p></div>{foot}</div>", f"{whole} More A point Two {text}"),
        (f"<p>{long}</p><h2>More</h2><ul><li>A point</ul><p>{long}</p>", f"{text} More A point {text}"),
        (f"<form action=/all>{menu}<div><h1>T</h1><p>{long}</p></div><input name=q>{foot}</form>", whole),
        (f"<div><p>{long}</p><form><p>Your name</p><button>Send</button></form><p>{long}</p></div>", f"{text} {text}"),
        (f"<div><p>{long}</p><div class='newsletter'><p>{long}</p></div><p>{long}</p></div>", f"{text} {text}"),
    ]
    learned = spark.createDataFrame([(i, "u", TEMPLATE.format(long)) for i in range(20)], "page_id long, url string, html string")
    pages = spark.createDataFrame([(i, "u", f"<body>{body}</body>") for i, (body, _) in enumerate(cases)], learned.schema)
    found = {r["page_id"]: r["text"] for r in main_text.main_text(pages, main_text.fit(learned)).collect()}
    assert found == {i: expected for i, (_, expected) in enumerate(cases)}
    assert main_text.main_text(pages.limit(0), main_text.fit(pages.limit(0))).collect() == []


def test_marginals_equal_enumeration():
    rng = random.Random(3)
    model = main_text.ContentModel({})
    for _ in range(30):
        size = rng.randint(1, 8)
        parents = [-1] + [rng.randrange(x) for x in range(1, size)]
        own = [np.exp(rng.uniform(-3, 3)) for _ in parents]
        sums = np.zeros((size, 2))
        for labels in itertools.product((0, 1), repeat=size):
            weight = np.prod([o if y else 1 for o, y in zip(own, labels)]) * np.prod([model.child[labels[p]][y] for p, y in zip(parents[1:], labels[1:])])
            for x, label in enumerate(labels):
                sums[x, label] += weight
        assert np.allclose(model.marginals(parents, own), sums[:, 1] / sums[:, 0])


#: Credentials made up for the test.
KEYS = [f"{random.Random(i).getrandbits(160):040x}" for i in range(60)]


@pytest.fixture(scope="module")
def leaky(spark):
    rows = [(i, f"é some text token = \"{k}\" and {k[::-1]} more", 9, "x") for i, k in enumerate(KEYS)]
    rows += [(100, None, None, "x"), (101, "", 0, "x"), (102, "Password: abc12 secret=longenough AKIA" + "A1" * 9, 3, "x"), (103, "plain words only", 16, "x"), (103, "plain words only", 16, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_chars int, word string")


def test_secret_spans(leaky):
    patterns = [
        ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I), lambda m: len(m[2]) >= 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    ]
    found = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"]] for r in secrets.secret_spans(leaky).collect()}
    for row in leaky.collect():
        expected = [(m.start(), order, kind, m.end()) for order, (kind, p, good) in enumerate(patterns) for m in p.finditer(row["text"] or "") if good(m)]
        assert [s for s in found[row["doc_id"]] if s[1] != "random"] == [(s, kind, e) for s, _, kind, e in sorted(expected)]
    assert sum(any(s[1] == "random" for s in spans) for spans in found.values()) > 50
    assert secrets.secret_spans(leaky.where("false")).count() == 0


def test_redaction_leaves_clean_rows_alone(leaky):
    leaky = leaky.withColumns({"words": F.lit(1), "text_code": F.lit(None).cast("string")})  # names of inner columns
    cleaned = secrets.redact(leaky)
    assert cleaned.columns == leaky.columns and cleaned.count() == leaky.count()
    rows = cleaned.collect()
    assert not any(k in (r["text"] or "") for r in rows for k in KEYS)
    assert [tuple(r) for r in rows if r["doc_id"] == 103] == [(103, "plain words only", 16, "x", 1, None)] * 2
    assert all(r["n_chars"] == len(r["text"]) for r in rows if r["doc_id"] < 100)
