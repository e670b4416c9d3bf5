"""Repeats, near duplicates, search, URL rules and the language model against brute force.

All texts and addresses are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keeptally.llm import language_model, passage_dedup, retrieval, simhash, substring_dedup, url_filter


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Texts with copied parts, long runs of one word and periodic parts, and odd rows."""
    rng = random.Random(5)
    out: dict[int, str | None] = {}
    for i in range(600):
        words: list[str] = []
        for _ in range(rng.randint(0, 6)):
            kind = rng.random()
            if kind < .4 and out:
                source = out[rng.randrange(len(out))].split()
                at = rng.randint(0, len(source))
                words += source[at:at + rng.randint(1, 60)]
            elif kind < .6:
                words += [rng.choice("ab")] * rng.randint(1, 50)
            elif kind < .8:
                words += (rng.choices("abcdefgh", k=rng.randint(1, 9)) * 30)[:rng.randint(5, 90)]
            else:
                words += rng.choices("abcdefghijk", k=rng.randint(1, 40))
        out[i] = " ".join(words)
    return out | {600: None, 601: "", 602: " \n ", 603: "word " * 5000}


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)


def without_repeats(texts, length, units, within):
    split = {i: units(t or "") for i, t in sorted(texts.items())}
    first: dict = {}
    for i, u in split.items():
        for x in range(len(u) - length + 1):
            first.setdefault(tuple(u[x:x + length]), (i, x))
    kept = {}
    for i, u in split.items():
        removed = set()
        for x in range(len(u) - length + 1):
            where = first[tuple(u[x:x + length])]
            if where < (i, x) if within else where[0] < i:
                removed.update(range(x, x + length))
        kept[i] = [u[j] for j in range(len(u)) if j not in removed]
    return kept


def test_repeated_passages_equal_brute_force(documents, texts):
    found = {r.doc_id: r.kept for r in passage_dedup.remove_repeated_passages(documents).collect()}
    expected = without_repeats(texts, 20, str.split, within=True)
    assert found == {i: " ".join(k) for i, k in expected.items()}
    assert passage_dedup.remove_repeated_passages(documents.limit(0)).count() == 0


def test_repeated_strings_equal_brute_force(documents, texts):
    found = {r.doc_id: bytes(r.kept) for r in substring_dedup.remove_repeated_strings(documents).collect()}
    expected = without_repeats(texts, 50, str.encode, within=False)
    assert found == {i: bytes(k) for i, k in expected.items()}


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(400)]
    rows: list[tuple] = [(1, None), (2, ""), (3, "One"), (4, "one")]
    for i in range(10, 250):
        words = list(base) if i % 2 else [rng.choice("qrstuvw") * 2 for _ in range(30)]
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    prints = {}
    for i, text in rows:
        words = (text or "").lower().encode().split()
        parts = [b" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(p, 42) for p in parts]
        prints[i] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    group = {i: i for i in prints}
    for _ in prints:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == group:
            break
        group = new
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id)
             for r in simhash.near_duplicate_groups(df).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}
    assert len(set(group.values())) < len(group) - 50
    assert simhash.drop_near_duplicates(df).count() == len(set(group.values()))


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 8)) * rng.choice([0.1, 1, 5], size=(700, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(800, None), (820, [1.0, None] * 4), (840, [float("nan")] * 8), (860, [float("inf")] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(64 * vectors).astype(np.int64)
    expected = set()
    for q in range(0, 700, 20):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:20]
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    found = retrieval.nearest(df, F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == expected


def test_rules_decide_before_the_spelling(spark):
    urls = ["http://www.EXAMPLE.com/en/1?x", "https://example.com/en/2", "https://a.com/en/", "ftp://b.net/es/#f",
            "https://c.net/de/", "https://notexample.com", "no url", None, "", "x://"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge(df).collect()}
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(4)] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("example.com", "/en/2", "example.com/en/", "block"), ("a.com", "/en/", "com/", "allow"),
        ("b.net", "/es/", "net/es/", "block")]
    assert all(found[i].rule is None and found[i].verdict in ("allow", "block") for i in range(4, 10))
    assert all((found[i].host, found[i].path) == ("", "") for i in range(6, 10))


def test_spelling_tells_accepted_from_rejected_addresses(spark):
    rng = random.Random(6)
    word = lambda parts: "".join(rng.choice(parts) for _ in range(4))
    good, bad = ["lib", "news", "doc"], ["win", "spin", "bet"]
    rows = [(i, f"http://{word(p)}.{end}/en/{i}") for i, (p, end) in enumerate(
        [(good, "com"), (bad, "net"), (good, "org"), (bad, "org")] * 200)]
    rules = [("allow", "com/"), ("block", "net/")]
    found = url_filter.judge(spark.createDataFrame(rows, "page_id long, url string"), rules=rules)
    right = sum((r.verdict == "allow") == (r.page_id % 4 == 2) for r in found.where("rule is null").collect())
    assert right >= 0.9 * 400


def test_language_model_beats_single_word_counts_on_held_out_texts(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(["the", "ing", "er", "on", "sh"]) for _ in range(rng.choice([1, 1, 2, 3, 5])))
    rows = [(i, " ".join(word() for _ in range(40))) for i in range(300)] + [(300, None), (301, "Zz " * 3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score(df, F.col("doc_id") % 7 != 2).collect()}
    split = {i: (t or "").lower().split() + [" "] for i, t in rows}
    counts = Counter(w for i, words in split.items() if i % 7 != 2 for w in words)
    total = sum(counts.values())
    for i, words in split.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i % 7 == 2, len(words), total)
        assert r.n_known == sum(w in counts for w in words)
        assert math.isclose(r.base_score, sum(
            math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
    held_out = [r for r in found.values() if r.held_out]
    # The base score has one outcome for all words that training never met; the model spells each.
    unmet = [w for r in held_out for w in split[r.doc_id] if w not in counts]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) - len(unmet) * math.log10(len(set(unmet)))


def test_language_model_tells_word_order(spark):
    rng = random.Random(8)
    after = {w: rng.sample("abcdefghijklmnopqrst", 3) for w in "abcdefghijklmnopqrst"}
    rows = []
    for i in range(0, 600, 2):
        words = ["a"]
        while len(words) < 40:
            words.append(rng.choice(after[words[-1]]))
        rows += [(i, i % 10 == 0, " ".join(words)), (i + 1, True, " ".join(rng.sample(words, 40)))]
    df = spark.createDataFrame(rows, "doc_id long, apart boolean, text string").repartition(3)
    found = {r.doc_id: r for r in language_model.score(df, ~F.col("apart")).collect()}
    assert len(found) == 600
    for i in range(0, 600, 10):
        assert math.isclose(found[i].base_score, found[i + 1].base_score)
        assert found[i].score > found[i + 1].score + 5
    assert language_model.score(df.limit(0), ~F.col("apart")).count() == 0
    assert language_model.score(df, F.lit(False)).where("score is null and n_known = 0").count() == 600


def test_language_model_spells_words_that_training_never_met(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice(["ba", "du", "ki", "lo"]) for _ in range(rng.choice([2, 3, 4])))
    rows = [(i, False, " ".join(word() for _ in range(30))) for i in range(200)]
    rows += [(200, True, "bakilodukiba"), (201, True, "xqzvwxjjqzvw"), (202, True, "bakilodukibabakilodukiba")]
    df = spark.createDataFrame(rows, "doc_id long, apart boolean, text string")
    found = {r.doc_id: r for r in language_model.score(df, ~F.col("apart")).collect()}
    assert [found[i].n_known for i in (200, 201, 202)] == [1, 1, 1]
    assert found[200].score > found[201].score + 3
    assert found[200].score > found[202].score + 1


def test_language_model_seats_word_pairs_anew_in_every_sweep():
    keys = np.arange(1, 2001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    customers, weight = np.full(2000, 5.0), np.full(2000, 1.0)
    seated = [language_model.open_tables(customers, weight, 0.8, language_model.by_hash(keys, sweep))
              for sweep in (0, 1, 1)]
    assert (seated[0] != seated[1]).any() and (seated[1] == seated[2]).all()
    assert abs(seated[0].mean() - seated[1].mean()) < 0.2


def test_characters_are_counted_over_many_words_at_a_time(spark, monkeypatch):
    sizes = []
    find = language_model.frequent_characters

    def noted(words):
        sizes.append(int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")))
        return find(words)

    monkeypatch.setattr(language_model, "frequent_characters", noted)
    language_model.score(spark.createDataFrame([(1, "a b a"), (2, "b c")], "doc_id long, text string"), F.lit(True))
    assert sizes == [10_000]


def test_sweeps_join_what_slices_know_without_moving_it(spark, monkeypatch):
    plans = []

    def noted(pairs, *more, count=language_model.count_tables):
        plans.append(pairs._jdf.queryExecution().executedPlan().toString())
        return count(pairs, *more)

    monkeypatch.setattr(language_model, "count_tables", noted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [(1, "a b a"), (1, "a b a"), (None, "b c"), (3, None), (4, "")]
        found = language_model.score(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 3), (1, 4), (1, 4), (3, 1), (4, 1)]
    assert len(plans) == language_model.SWEEPS and not any("Exchange" in plan for plan in plans)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
