"""Personal data, quality, toxicity and benchmark search. All data in the texts is made up."""

import random
import re

import numpy as np
import pytest

from nodal.llm import decontamination, personal_data, quality_classifier, toxicity
from tests.llm.samples import documents, odd_rows

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 16 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((kind, *m.span()))
    return out


def test_well_formed_spans_equal_the_plain_patterns():
    rng = random.Random(3)
    bits = ["a@b.com", "_x%y+z@q-r.de.", "@", "1.2.3.4", ".5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (444) 555-4984", "+", "7", " ", "é", "x", "-", ".", "+49 30 1234567", "00"]
    for _ in range(3000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(1, 9)))
        assert personal_data.well_formed(text) == plain_spans(text), text


def test_disguised_personal_data_is_added_and_other_numbers_are_left(spark):
    texts = ["please call 555-123-4567 today", "write to jane (at) example (dot) org now", "order 555-123-4567-99 was sent", "version 10.2.33.4 mail a@b.co", "born 1999-12-31 in 1200 places"]
    found = {r["doc_id"]: r for r in personal_data.span_report(documents(spark, texts)).collect()}
    assert found[0]["spans"] == "phone:12:24" and found[0]["n_phone"] == 0
    assert found[7]["spans"] == "email:9:36"
    assert found[14]["spans"] == "" and found[28]["spans"] == ""
    assert found[21]["spans"].startswith("email:23:29,ip:8:17")
    assert personal_data.span_report(odd_rows(spark)).count() == 8
    assert personal_data.span_report(odd_rows(spark).limit(0)).count() == 0


@pytest.mark.parametrize(
    "numbers",
    [["555-123-4567", "555-987-6543"], ["(555) 123-4567", "(555) 222-3333"], ["030 1234 5678", "030 8765 4321", "040 1111 2222"]],
)
@pytest.mark.parametrize("before", ["", "call ", "Ann Smith "])
def test_each_phone_number_of_a_list_is_found(numbers, before):
    text = before + " ".join(numbers)
    assert [text[a:b] for kind, a, b, _ in personal_data.find_spans([text])[0] if kind == "phone"] == numbers


def labelled(spark, good, bad, column, n=240):
    rng = random.Random(11)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    prose = lambda: [rng.choice(words) for _ in range(rng.randint(20, 60))]
    rows = [(bad if i % 3 == 0 else good)(prose(), rng) for i in range(n)]
    docs = documents(spark, [" ".join(r) for r in rows])
    labels = spark.createDataFrame([(7 * i % 1009, int((i % 3 == 0) == (column == "toxic")), "x") for i in range(n)] + [(9999, None, None)], f"doc_id bigint, {column} int, text string")
    return docs, labels


def held_out_accuracy(scored, labels, column):
    truth = {r["doc_id"]: r[column] for r in labels.collect()}
    rows = [r for r in scored.collect() if r["held_out"]]
    assert all(0 <= r["score"] <= 1 for r in rows)
    return np.mean([r["predicted"] == truth[r["doc_id"]] for r in rows])


@pytest.mark.parametrize("spoil", [lambda w, rng: [x.upper() + "!!" for x in w], lambda w, rng: [x for x in w[:10] for _ in range(5)]])
def test_quality_is_learned(spark, spoil):
    docs, labels = labelled(spark, lambda w, rng: w, spoil, "quality")
    assert held_out_accuracy(quality_classifier.score_quality(docs, labels), labels, "quality") > 0.95


def test_disguised_toxic_words_are_restored_and_scored(spark):
    insults = ["blorgnak", "snivtrop", "grumfeld"]

    def insult(words, rng):
        return words[:5] + rng.sample(insults, 2) + words[5:]

    docs, labels = labelled(spark, lambda w, rng: w, insult, "toxic")
    assert held_out_accuracy(toxicity.score_toxicity(docs, labels), labels, "toxic") > 0.95
    disguised = documents(spark, ["so bl0rgn4k it is", "a b l o r g n a k too", "oh snivtroooop then", "what gru.mfeld here", "calm words only"])
    model = toxicity.character_model(docs)
    weights, prior = toxicity.learn_marks(docs.join(labels.select("doc_id", labels["toxic"].alias("label")), "doc_id"), model)
    words = toxicity.ToxicWords(weights, prior, model)
    scores = [words.score(r["text"]) >= toxicity.THRESHOLD for r in disguised.orderBy("doc_id").collect()]
    assert scores == [True, True, True, True, False]


def test_spaced_toxic_words_are_found_after_other_spaced_words(spark):
    docs = documents(spark, ["you are here and see what we do all day with them"] * 3)
    words = toxicity.ToxicWords({"blorgn": 6.0}, -2.0, toxicity.character_model(docs))
    spaced = ["y o u b l o r g n a k", "a t b l o r g n a k", "w e s e e b l 0 r g n 4 k s", "y o u s e e a l l d a y"]
    assert [words.score(text) >= toxicity.THRESHOLD for text in spaced] == [True, True, True, False]


def test_long_disguised_words_are_restored(spark):
    docs = documents(spark, ["you are here and see what we do all day with the blorgnak"] * 3)
    words = toxicity.ToxicWords({"blorgn": 6.0}, -2.0, toxicity.character_model(docs))
    long = ["bl0rgn4k" + "k" * 80, "b" + "l" * 100 + "orgnak", "bl.org.nak-" + "-".join(["see"] * 30), "b " + "l " * 90 + "o r g n a k", "s33-" + "-".join(["what"] * 30)]
    assert [words.score(text) >= toxicity.THRESHOLD for text in long] == [True, True, True, True, False]


def test_classifiers_accept_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None)], "doc_id bigint, quality int, toxic int")
    for score in (quality_classifier.score_quality, toxicity.score_toxicity):
        assert score(odd_rows(spark), labels).count() == 8
        assert score(odd_rows(spark).limit(0), labels.limit(0)).count() == 0


def test_benchmark_items_are_found_with_small_edits(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(1, 9))) for _ in range(n))
    items = [prose(40) for _ in range(12)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, "tiny"), (99, None)], "item_id bigint, text string")
    edited = items[1][:50] + items[1][51:120] + "x" + items[1][120:]
    half = items[2][: len(items[2]) * 2 // 3]
    texts = [prose(80) + " " + items[0].upper().replace(" ", "\n") + " end", edited, half, prose(400), items[3] + " " + items[4], None, "", "tiny", items[5][:40]]
    found = {r["doc_id"]: r["item_ids"] for r in decontamination.find_benchmark_items(documents(spark, texts), benchmark).collect()}
    assert [found[7 * i] for i in range(9)] == [[0], [1], [2], [], [3, 4], [], [], [], []]
    clean = decontamination.drop_contaminated(documents(spark, texts), benchmark)
    assert sorted(r["doc_id"] for r in clean.collect()) == [21, 35, 42, 49, 56]
    assert decontamination.find_benchmark_items(odd_rows(spark), benchmark.limit(0)).count() == 8


def test_passages_may_start_and_end_anywhere_in_an_item():
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 7))) for _ in range(n))
    short, long = prose(14), prose(300)
    index = decontamination.BenchmarkIndex([(1, short), (2, long)])
    inside = lambda passage: f"{prose(30)} {passage} {prose(30)}"
    part = long[700:790]
    texts = [inside(short[5:-5]), inside(part), inside(part[:40] + "#" + part[41:]), inside(long[700:740]), long[900:935], long[935:970]]
    assert index.search(texts) == [[1], [2], [2], [], [], []]


def test_short_items_are_found_as_whole_lines_or_sentences():
    index = decontamination.BenchmarkIndex([(1, "日本の首都はどこ？"), (2, "What is pi?"), (3, "tiny")])
    texts = ["質問。日本の首都はどこ？東京。", "Next:\nwhat is  PI?\n3.14", "日本の首都はどこかと聞いた", "so what is pi in this", "tiny", None]
    assert decontamination._search_batch(index, texts) == [[1], [2], [], [], [], []]
