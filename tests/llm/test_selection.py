"""The filter audit, the main text of pages and hard negatives, against plain versions on small rows."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from agentlens.llm import filter_audit, hard_negatives, main_text
from tests.llm.corpora import ODD_TEXTS, documents, prose

VECTORS = "vec_id bigint, label int, embedding array<float>, vector string, row int, limits int, score int"


def failed(texts: list[str | None]) -> list[str]:
    """The letters of the filters that each text fails, the ids being their places."""
    out, seen = [], set()
    for text in (x or "" for x in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": text in seen,
        }
        seen.add(text)
        out.append("".join(x for x, fails in checks.items() if fails))
    return out


def test_filter_audit_counts_as_a_run_of_every_order_would(spark):
    draw = random.Random(3)
    texts = [*ODD_TEXTS, *ODD_TEXTS, "A B c", "#", "%&"]
    texts += [prose(draw, draw.choice([5, 300]), "abcdefgh" if draw.random() < 0.5 else "ab") for _ in range(60)]
    texts += [x and x + draw.choice(["", "", " #", " ABCDEFGHIJ" * 9]) for x in draw.choices(texts, k=60)]
    parts = [draw.choice(["en", "de", None]) for _ in texts]
    good, toxic = ([draw.choice([True, False, None]) for _ in texts] for _ in range(2))
    docs = spark.createDataFrame(
        list(zip(range(len(texts)), texts, parts, good, toxic, texts, strict=True)),
        "doc_id bigint, text string, part string, good boolean, toxic boolean, Rows string",
    )
    found = filter_audit.with_failed_filters(docs.repartition(5), filter_audit.text_filters(), "E")
    fails = failed(texts)
    assert {r.doc_id: r.fails for r in found.collect()} == {i: sum(1 << "ABCDE".index(x) for x in f) for i, f in enumerate(fails)}
    assert [x for x in found.columns if x != "fails"] == [x for x in docs.columns if x != "text"]

    want, removals = {}, Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for part in set(parts):
            here = [i for i, x in enumerate(parts) if x == part]
            left = set(here)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in fails[i]}
                again = sum(letter in fails[i] for i in here) - len(gone)
                left -= gone
                removals[part, letter] += len(gone)
                lost = [sum(bool(x[i]) for i in gone) for x in (good, toxic)]
                want[part, order, step] = (len(left), len(gone), again, sum(fails[i] == letter for i in here), *lost)
    rows = filter_audit.filter_interactions(found, "ABCDE").collect()
    assert len(rows) == len(want) == 3 * 120 * 5
    assert {tuple(r[:3]): tuple(r[3:9]) for r in rows} == want
    assert all(r.shapley == removals[r.part, r.filter_order[r.step - 1]] for r in rows)


def test_filter_audit_of_no_documents(spark):
    found = filter_audit.with_failed_filters(documents(spark, []), filter_audit.text_filters(), "E")
    counted = found.selectExpr("part", "fails", "true as good", "false as toxic")
    assert filter_audit.filter_interactions(counted, "ABCDE").count() == 0


#: A page made up for the tests, with one of each part that is no article.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar no-ads">
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Start</a></li></ul></nav>
<div id="cookie-notice">We store what you do here</div><script>var t = "</p><p>no</p>";</script>
<article><header><h1>Fish &amp; chips</h1></header><p>One<br>two&nbsp; <a href="x>y">link</a>,
three &lt;b&gt; &#233;.<p>Next <!-- <p>no --> one <aside>beside the point</aside></p>
<form>Your mail <input name=mail></form><p class="ad">Buy now</p><ul><li>first thing<li>second thing</ul><p>a < b, the end</p></article>
<section class="comments"><p>I like this very much indeed</p></section><div class="sidebar">Other things to read today</div>
<footer>&copy; us</footer>"""
TEXT = "Fish & chips|One two link, three <b> é.|Next one|first thing|second thing|a < b, the end".replace("|", "\n\n")


def labelled_pages(draw: random.Random, count: int) -> list[str]:
    """Invented pages that mark their article, with an advert before it that nothing but its place tells."""
    return [
        f"<html><body><div>{prose(draw, 9)}</div><article><h1>{prose(draw, 4)}</h1>"
        + "".join(f"<p>{prose(draw, draw.randint(1, 60))} <a href='x'>{prose(draw, 1)}</a></p>" for _ in range(draw.randint(1, 9)))
        + f"</article><div><a href='/'>{prose(draw, 3)}</a></div></body></html>"
        for _ in range(count)
    ]


def test_main_text_of_pages(spark):
    draw = random.Random(4)
    pages = labelled_pages(draw, 60)
    others = [x.replace("article>", "div>") for x in labelled_pages(draw, 60)]
    odd = [None, "", "no tags", "<", "<p", "a <b", "<!-- open", "<p>" + "x " * 200_000, "<a '" * 5000, "</p>" * 5000, PAGE]
    table = spark.createDataFrame([(i, x) for i, x in enumerate([*pages, *odd, *others, *odd])], "page_id int, html string")
    text = main_text.main_text_column(main_text.learned_scores(table))
    found = [r[0] for r in table.orderBy("page_id").select(text("html")).collect()]
    texts = ["\n\n".join(re.findall("<(?:h1|p)>(.*?)</(?:h1|p)>", re.sub("</?a.*?>", "", x))) for x in [*pages, *others]]
    assert np.mean([a == b for a, b in zip([*found[:60], *found[71:131]], texts, strict=True)]) > 0.95
    assert found[60:71] == found[131:] == ["", "", "no tags", "<", "", "a", "", " ".join("x" * 200_000), "", "", TEXT]


def test_main_text_without_labelled_pages(spark):
    table = spark.createDataFrame([("<p>Some words here</p>",)], "html string")
    text = main_text.main_text_column(main_text.learned_scores(table.limit(0)))
    assert table.select(text("html")).first()[0] == "Some words here"


def test_best_region():
    assert main_text.best_region([]) == main_text.best_region([-1.0, 0.0]) == (0, 0)
    assert main_text.best_region([1, -2, 3, -1, 2, -9, 3]) == (2, 5)


def mined(vectors: dict[int, tuple[int, np.ndarray]], anchors: list[int]) -> set[tuple[int, ...]]:
    """Every score of every pair, by the rules alone."""
    out = set()
    for a in anchors:
        scores = sorted((-int(x @ vectors[a][1]), i) for i, (_, x) in vectors.items() if i != a)
        for top, positive in [x for x in scores if vectors[x[1]][0] == vectors[a][0]][:5]:
            near = [x for x in scores if vectors[x[1]][0] != vectors[a][0] and -80 * top <= -100 * x[0] <= -100 * top]
            out |= {(a, positive, k, i, -top, -score) for k, (score, i) in enumerate(near[:5], 1)}
    return out


@pytest.mark.parametrize("pack, bucket", [(64, 16), (8192, 1024)])
def test_hard_negatives_are_those_of_all_pairs(spark, monkeypatch, pack, bucket):
    monkeypatch.setattr(hard_negatives, "PACK_ROWS", pack)
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 12))
    values = [(centres[draw.integers(6)] + draw.normal(size=12) * 0.5) * draw.choice([0.1, 1, 3]) for _ in range(400)]
    values += [values[7]] * 30 + [np.zeros(12)] * 3
    labels = [int(x) for x in draw.integers(0, 4, len(values))]
    rows = [(i, label, [float(np.float32(x)) for x in value]) for i, (label, value) in enumerate(zip(labels, values, strict=True))]
    vectors = {i: (label, np.floor(256 * np.array(value)).astype(int)) for i, label, value in rows}
    odd = [(900, None, [1.0] * 12), (901, 1, None), (902, 1, [1.0, None]), (903, 1, [math.nan]), (904, 2, [-math.inf]), (None, 1, [1.0])]
    table = spark.createDataFrame([(*x, "v", 1, 2, 3) for x in [*rows, *odd, rows[0], rows[10]]], VECTORS)
    usable = hard_negatives.scaled_vectors(table, "embedding")
    found = hard_negatives.hard_negatives(usable, F.col("vec_id") % 10 == 0).collect()
    want = mined(vectors, [i for i in vectors if i % 10 == 0])
    assert len(found) == len(want) > 300
    assert {tuple(r) for r in found} == want


def test_anchors_are_not_copied_for_each_pack(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PACK_ROWS", 10)
    draw = np.random.default_rng(4)
    rows = [(i, i % 3, draw.normal(size=256).tolist()) for i in range(1000)]
    usable = hard_negatives.scaled_vectors(spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>"), "embedding")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "5m")  # the anchors take 0.1 MB
    try:
        found = hard_negatives.hard_negatives(usable, F.col("vec_id") % 10 == 0).select("anchor_id").distinct().count()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert found == 100


def test_hard_negatives_of_odd_vectors(spark):
    rows = [(0, 1, [1.0, 2.0]), (1, 1, [1.0]), (2, 2, [1.0, 0.0, 5.0]), (3, 2, []), (4, 1, [3e38, 3e38]), (5, 2, [3e38, 3e38])]
    table = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>")
    usable = hard_negatives.scaled_vectors(table, "embedding")
    largest, both = hard_negatives.LARGEST, hard_negatives.LARGEST * 768
    found = {tuple(r) for r in hard_negatives.hard_negatives(usable, F.col("vec_id") < 5).collect()}
    assert (0, 4, 1, 5, both, both) in found and (0, 1, 1, 2, 65536, 65536) in found
    assert all(abs(x) <= 2 * largest**2 for r in found for x in r)
    assert hard_negatives.hard_negatives(usable.limit(0), F.col("vec_id") < 5).count() == 0
