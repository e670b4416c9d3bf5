"""Token encoding, personal data, language identification and benchmark questions in texts.

All texts, names and numbers are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from keeptally.llm import decontamination, language_id, pii, sentencepiece

ODD_TEXTS = [None, "", " ", "   x", "a  b   c" + " " * 40, "\n\n a \n", "▁x ▁▁y", "a" * 3000, " " * 2000,
             "日本語 🎉 \x00 é", "<s> </s> <0x0A>", "\t\tx\r\n", "plain words here", "plain words here"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_encoding_and_decoding_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("abcdesthern  \n1é▁-=") for _ in range(rng.randint(0, 60)))
                         for _ in range(3000)]
    model = SentencePieceProcessor(model_file=sentencepiece.model_path(None))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn(
        "ids", F.lit("a clashing column"))
    rows = sentencepiece.decode(sentencepiece.encode(df)).collect()
    for r in rows:
        expected = model.encode(texts[r.doc_id] or "")
        assert r.ids == expected
        assert r.decoded == model.decode(expected)
    assert len(rows) == len(texts)
    assert sentencepiece.encode(df.limit(0)).count() == 0


def test_plain_and_disguised_identifiers_map_back_to_the_source(spark):
    texts = ["write to jo.doe@mail.example.com or 10.0.0.256 and 10.0.0.25",
             "card 4111 1111 1111 1111, phone +44 (20) 7946-0958",
             "jane (at) corp [dot] com", "ring plus four four two zero seven nine four six zero nine",
             "look at example.com", "9" * 50_000, "@" * 5_000, "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: [(s.kind, texts[r.id][s.start:s.end], s.plain) for s in r.spans]
             for r in pii.personal_data(df).collect()}
    assert found[0] == [("email", "jo.doe@mail.example.com", True), ("ip", "10.0.0.25", True)]
    assert found[1] == [("card", "4111 1111 1111 1111", True), ("phone", "+44 (20) 7946-0958", True)]
    assert found[2] == [("email", "jane (at) corp [dot] com", False)]
    assert found[3] == [("phone", texts[3][5:], False)]
    assert not any(found[i] for i in range(4, 9))
    redacted = {r.id: r.text for r in pii.redact(df).collect()}
    assert redacted[2] == "[email]" and redacted[4] == texts[4] and redacted[8] is None


@pytest.mark.parametrize("kind, hidden", [
    ("email", "ann@example[dot]com"), ("email", "ann(at)example.com"), ("email", "ann@example dot com"),
    ("email", "ann at example dot com"), ("email", "аnn@example.com"), ("ip", "192[.]168[.]0[.]1"),
    ("phone", "plus 44 20 7946 0958"), ("phone", "+44 20 7946 095 eight")])
def test_each_disguise_is_seen_when_it_is_the_only_one(kind, hidden):
    text = f"Reach us: {hidden}, any day"
    assert (kind, hidden) in [(s["kind"], text[s["start"]:s["end"]]) for s in pii.find(text)]
    assert pii.redact_text(text) == f"Reach us: [{kind}], any day"
    assert pii.redact_text(text + " ſix") == f"Reach us: [{kind}], any day ſix"


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(2)
    syllables = {"aa": "the ing and ou er", "bb": "ung ß sch ei en", "cc": "ción ñ os que la"}
    rows = [(i, "".join(rng.choice(s.split()) + rng.choice(["", " "]) for _ in range(60)), x)
            for i, (x, s) in enumerate(list(syllables.items()) * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language_id.fit(df.where("doc_id div 3 % 3 > 0"))
    right = language_id.identify(df.where("doc_id div 3 % 3 = 0"), net).where("language.lang = lang").count()
    assert right >= 0.95 * df.where("doc_id div 3 % 3 = 0").count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "the " * 9000)], "id long, text string")
    found = {r.id: r.language for r in language_id.identify(odd, net).collect()}
    assert [found[i].lang for i in (1, 2, 3)] == ["und"] * 3 and found[4].lang == "aa"
    assert language_id.fit(df.limit(0)) is None
    assert language_id.identify(odd, None).where("language.lang = 'und'").count() == 4


def test_reparameterised_questions_are_found_if_their_slots_agree(spark):
    question = ("Anna has 12 apples and gives 5 apples to Ben. How many of the 12 apples does Anna "
                "keep after 3 days if Ben eats 5 of them every day?")
    asked_again = (question.replace("Anna", "Carla").replace("Ben", "Dora").replace("12", "20")
                   .replace("5", "7"))
    mixed = asked_again.replace("of the 20", "of the 21").replace("does Carla", "does Emil").replace(
        "if Dora eats 7", "if Gus eats 8")
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "")], "item_id long, text string")
    texts = [question, "Words before. " + asked_again + " And after.", mixed, "Nothing of it.", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.contaminated(df, benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 7), (1, 7)]
    assert decontamination.contaminated(df, benchmark.limit(0)).count() == 0
    assert decontamination.drop_contaminated(df, benchmark).count() == 4


def test_names_that_start_sentences_can_be_changed(spark):
    question = "Tom has 5 pens. Tom buys 3 more. How many pens does Tom have?"
    once = "Mia bakes 12 small cakes and sells 7 of them. How many cakes are left for the party?"
    texts = [question, question.replace("Tom", "Ann"), "So " + once.replace("Mia", "Leo"),
             question.replace("Tom has", "Ann has").replace("Tom buys", "Zoe buys"), question.lower()]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, question), (2, once)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity
             for r in decontamination.contaminated(df, benchmark).collect()}
    # In lower case, the two windows that hold the name inside the last sentence differ.
    assert found == {(0, 1): 1.0, (1, 1): 1.0, (2, 2): 1.0, (4, 1): 0.8}


def test_copies_of_a_question_may_have_different_values(spark):
    asked = ("{3} has {0} apples and gives {1} apples to {2}. How many of the {0} apples does {3} "
             "keep after {4} days if {2} eats {1} of them every day?")
    copies = [asked.format(20, 7, "Zed", "Carla", 8), asked.format(100, 9, "Dora", "Zoe", 6)]
    longer = [c.replace("apples does", "red apples does") for c in copies]
    texts = [" ".join(copies), " Then: ".join(copies * 3), " ".join(longer),
             asked.format(20, 7, "Zed", "Carla", 8).replace("of the 20", "of the 21").replace(
                 "does Carla", "does Emil").replace("if Zed eats 7", "if Gus eats 8")]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, asked.format(12, 5, "Ben", "Anna", 3))], "item_id long, text string")
    found = {r.doc_id: r.similarity for r in decontamination.contaminated(df, benchmark).collect()}
    assert found == {0: 1.0, 1: 1.0, 2: 22 / 26}
