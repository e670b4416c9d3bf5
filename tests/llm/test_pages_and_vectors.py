"""Main text of pages, whitened vectors and hard negatives against plain versions.

All pages and vectors are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keeptally.llm import hard_negatives, main_text, whitening

SCHEMA = "vec_id long, embedding array<double>, label int"
ODD = [(9001, None, 1), (9002, [1.0, None], 1), (9003, [float("nan")] * 8, 1),
       (9004, [float("inf")] * 8, 1)]


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    long = "Words of a sentence that goes on for a while, as those of articles do. " * 2
    page = (
        "<!doctype html><html><head><title>No</title><style>p{}</style></head><body class='has-sidebar'>"
        "<header><h1>Site</h1></header><nav><ul><li><a href='/'>Home</a><li><a href='/x'>News</a></ul></nav>"
        "<script>var a = '</p><p>no';</script><div class=\"cookie-notice\">We use cookies, more than you think."
        "</div><article><header><h1>A &lt;title&gt;</h1></header><p>One&nbsp;two \n three<br>four"
        f"<p>Short.<p><b>{long}</b> with <a href='>'>a link</a> inside &amp; out</p><!-- no --> <ul><li>Point</ul>"
        "<div class=ad>Buy now, buy more, buy all there is.</div><p>5 < 6</p><form>Name <input></form>"
        "<section id='comments'><p>A reader says that this is all wrong, and at length.</p></section></article>"
        "<aside>Elsewhere on this site</aside><footer>&copy; Nobody")
    plain = (f"<div><a href=1>Home</a></div><div><a href=2>News</a></div><div>{long}</div><div>{long}</div>"
             "<div><a href=3>Terms</a></div><div><a href=4>Imprint</a></div>")
    rows = [(1, page), (2, None), (3, ""), (4, "<p>"), (5, plain), (5, plain), (6, "<article>" + "word " * 300_000)]
    df = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("clash"))
    found = {r.page_id: r.text for r in main_text.extract(df).collect()}
    once = long.strip()
    assert found[1].split("\n") == ["A <title>", "One two three four", "Short.",
                                    f"{once} with a link inside & out", "Point", "5 < 6"]
    assert found[2] == found[3] == found[4] == ""
    assert found[5] == f"{once}\n{once}"
    assert len(found[6]) == 5 * 300_000 - 1
    assert main_text.extract(df.limit(0)).count() == 0


def test_tree_agrees_with_its_labelled_blocks():
    blocks, main = main_text.labelled_blocks()
    assert (main_text.grow(blocks, main).judge(blocks) == main).all()


def whitened(spark, rows, components):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("whitened", F.lit("clash")).repartition(3)
    return {r.vec_id: r for r in whitening.whiten(df, components).collect()}


def test_whitened_vectors_equal_those_of_an_eigenvalue_solver(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(900, 12)) @ rng.normal(size=(12, 12)) * 40) + 1_000_000
    x[300:400] = x[300]
    found = whitened(spark, [(i, v.tolist(), 0) for i, v in enumerate(x)] + ODD, 5)
    assert set(found) == set(range(900))
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / 900)
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    got = np.array([found[i].whitened for i in range(900)])
    expected = centred @ axes / np.sqrt(values)
    assert np.abs(got - expected * np.sign((got * expected).sum(0))).max() < 1e-9
    whole = x.astype(np.int64)
    for i in (0, 300, 899):
        assert found[i].deviation == sum(int(d) ** 2 for d in 900 * whole[i] - whole.sum(0))
        assert found[i].n == 900 and found[i].identity_error < 1e-9
        assert np.allclose(found[i].explained, values / np.trace(centred.T @ centred / 900))


def test_whitening_without_variance_has_no_components(spark):
    same = whitened(spark, [(i, [3.0, 4.0], 0) for i in range(5)], 2)
    assert [(r.whitened, r.explained, int(r.deviation)) for r in same.values()] == [([], [], 0)] * 5
    assert whitened(spark, ODD[:1], 2) == {}
    line = whitened(spark, [(i, [float(i), 2.0 * i, 0.0], 0) for i in range(5)] + [(5, [], 0)], 3)
    assert {len(r.whitened) for r in line.values()} == {1}


@pytest.mark.parametrize("spread", [1.0, 1e-3])
def test_eigenvalues_that_lie_close_are_all_found(spread):
    rng = np.random.default_rng(3)
    axes = np.linalg.qr(rng.normal(size=(60, 60)))[0]
    values = np.sort(np.concatenate((np.full(15, 2.0), 1 + spread * rng.random(25), np.zeros(20))))[::-1]
    found, vectors = whitening.principal_components(axes * values @ axes.T, 32)
    assert np.allclose(found, values[:32], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(32), atol=1e-12)


def brute_force_negatives(rows, positives=5, negatives=5):
    rows = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows]
    out = set()
    for anchor, a, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(a @ v), i, other) for i, v, other in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -80 * minus <= -100 * s[0] <= -100 * minus]
            out |= {(anchor, positive, rank + 1, i, -minus, -score)
                    for rank, (score, i, _) in enumerate(fits[:negatives])}
    return out


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(500, 4)) * rng.choice([0.2, 1, 3], size=(500, 1))
    vectors[50:90] = vectors[50]  # copies, which tie
    vectors[90:100] = 0
    rows = [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    rows += [(500, [-1.0, 0.0, 0.0, 0.0], 7), (501, [1.0, 0.0, 0.0, 0.0], 7), (510, [1.0] * 4, 8)]
    df = spark.createDataFrame(rows + rows[:60] + ODD + [(9010, [1.0] * 4, None)], SCHEMA).repartition(4)
    found = hard_negatives.mine(df.withColumn("score", F.lit("clash")), F.col("vec_id") % 10 == 0)
    expected = brute_force_negatives(rows)
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
