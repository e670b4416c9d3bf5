"""The corpus pipeline on small tables with odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keeptally.llm import language_id

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "Anna has 12 red apples and gives 5 of them to Ben, so how many red apples does Anna keep?"


def sentence(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(words))


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline_keeps_clean_documents_whatever_the_table_holds(spark, tmp_path, labelled):
    texts = {i: sentence(i) for i in range(40)}
    texts |= {50: texts[0], 51: texts[0].upper(), 52: None, 53: "", 54: "12 34 !!", 55: sentence(55) + " " + QUESTION,
              56: sentence(56, 40_000), 57: sentence(57) + " write to ann@example.com", 58: "7 8 9 " * 3_000 + "numbers"}
    rows = [(i, t, "en" if labelled and i % 3 else None, "s", len(t or "")) for i, t in texts.items()]
    documents = spark.createDataFrame(rows, SCHEMA)
    # Names that the stages could use themselves.
    for name in ("count", "identified", "_identified", "fingerprint", "spans", "id", "found"):
        documents = documents.withColumn(name, F.lit("kept"))
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(40), 56, 57, 58}
    assert found[3].text == texts[3] and found[3].n_tokens == len(found[3].ids) > 0
    assert found[56].text == texts[56]
    assert "ann@example.com" not in found[57].text
    assert found[3]["count"] == found[3].found == "kept"


def test_a_long_text_is_predicted_like_its_windows():
    texts = [sentence(i, 30) for i in range(20)]
    net = language_id.train(texts, ["a", "b"] * 10, passes=1)
    data, _ = language_id.windows([sentence(99, 30_000)])
    whole = language_id._largest_in_block(net, data)
    before, language_id.WINDOWS_AT_ONCE = language_id.WINDOWS_AT_ONCE, 100
    try:
        assert np.allclose(language_id.largest_responses(net, data), whole, atol=1e-5)
    finally:
        language_id.WINDOWS_AT_ONCE = before
