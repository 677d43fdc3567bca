"""Quality rules, the source mix and the two token operators."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from nodal.llm import mixing, quality_rules, token_counts, token_files
from tests.llm.samples import documents, odd_rows, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    phrases = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    uses = Counter(phrases)
    covered = {j for i, p in enumerate(phrases) if uses[p] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_brute_force(spark):
    rows = [r["text"] for r in documents(spark).collect()] + ["a|b <c> #1 $$$ 5% & *", "x y\nx y\n\n \nx y\r\nz", "p q r s t p q r s t u"]
    docs = documents(spark, rows)
    found = {r["doc_id"]: r for r in quality_rules.judge_documents(docs).collect()}
    for row in docs.collect():
        got = found[row["doc_id"]]
        expected = plain_counts(row["text"])
        assert tuple(got[c] for c in quality_rules.COUNTS[1:]) == expected, row["text"]
        assert got["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert got["kept"] == (not got["base_failed"])


def test_documents_of_boilerplate_are_rejected_but_the_first(spark):
    line = "all rights of this page are reserved by its many owners"
    own = " ".join(f"word{i}" for i in range(12))
    docs = documents(spark, [line] * 6 + [f"{own}\n{line}"] + [f"{line}\n{n}" for n in range(20, 50)])
    verdicts = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(docs, max_line_texts=3).collect()}
    sources = {r["doc_id"]: r["source"] for r in docs.collect()}
    kept_by_source = Counter(sources[i] for i, kept in verdicts.items() if kept)
    assert verdicts[42] and kept_by_source == {"a": 1, "b": 2, "c": 1, None: 1}
    cleaned = {r["doc_id"]: r for r in quality_rules.keep_good_documents(docs, max_line_texts=3).collect()}
    assert set(cleaned) == {i for i, kept in verdicts.items() if kept}
    assert cleaned[42]["text"] == own and cleaned[42]["n_chars"] == len(own) and cleaned[42]["row"] == "y"
    assert cleaned[0]["text"] == line
    kept = quality_rules.keep_good_documents(documents(spark))
    assert kept.columns == documents(spark).columns and 0 < kept.count() < documents(spark).count()


def test_boilerplate_depends_on_the_share_of_documents(spark):
    line = "all rights of this page are reserved by its many owners"
    own = lambda i: " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(12))
    footers = lambda n, of: documents(spark, [f"{own(i)}\n{line}" if i < n else own(i) for i in range(of)]).withColumn("source", F.lit("a"))
    removed = lambda docs: quality_rules.judge_documents(docs).filter("n_boilerplate_words > 0").count()
    assert removed(footers(12, 120)) == 11
    assert removed(footers(6, 240)) == 0
    copies = documents(spark, [line] * 8 + [own(i) for i in range(20)]).withColumn("source", F.lit("a"))
    assert [r["doc_id"] for r in quality_rules.judge_documents(copies).filter("not kept").orderBy("doc_id").collect()] == [7 * i for i in range(1, 8)]


def test_rules_accept_odd_rows(spark):
    assert quality_rules.judge_documents(odd_rows(spark)).count() == 8
    assert quality_rules.judge_documents(odd_rows(spark).limit(0)).count() == 0


def test_targets_share_what_full_sources_cannot_take():
    assert mixing.target_words([100, 100, 100]) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.target_words([10, 1000, 0]) == pytest.approx([20, 1495, 0])
    assert mixing.target_words([]) == []


@pytest.mark.parametrize("words,target,block", [(1000, 1500, 64), (1000, 700.4, 64), (5, 7, 512), (1, 2, 512), (640, 1280, 64), (641, 1, 64), (999, 1997, 10)])
def test_slots_of_a_source_take_the_target(words, target, block):
    for seed in range(20):
        plan = mixing.plan_source(words, target, block, seed)
        order = [mixing.permuted(j, plan.blocks, plan.rounds) for j in range(plan.blocks)]
        assert sorted(order) == list(range(plan.blocks))
        size = lambda b: min(block, words - b * block)
        taken = [size(order[j % plan.blocks]) for j in range(plan.slots)]
        taken[-1] = min(taken[-1], plan.last_words)
        assert sum(taken) == round(target)


def test_blocks_are_taken_in_no_regular_order(spark):
    plan = mixing.plan_source(1_000_000, 1_000_000, 512, 1)
    order = [mixing.permuted(j, plan.blocks, plan.rounds) for j in range(plan.blocks)]
    assert [mixing.permuted(b, plan.blocks, reversed(plan.rounds)) for b in order] == list(range(plan.blocks))
    strides = np.diff(order) % plan.blocks
    assert len(set(strides.tolist())) > plan.blocks / 2
    assert abs(np.corrcoef(order, range(plan.blocks))[0, 1]) < 0.1
    rows = spark.createDataFrame([(j, plan.blocks, plan.rounds) for j in range(plan.blocks)], "j bigint, blocks bigint, rounds array<struct<pivot: bigint, mask: bigint>>")
    assert [r[0] for r in rows.orderBy("j").select(mixing._permuted(rows["j"])).collect()] == order


def test_shards_add_up():
    drawn = mixing.draw_shards([5, 0, 1000, 77], 7, 3)
    assert drawn.sum(axis=0).tolist() == [5, 0, 1000, 77] and np.ptp(drawn.sum(axis=1)) <= 7


def test_mix_takes_the_targets(spark, monkeypatch):
    docs = documents(spark)
    found = mixing.mix_report(docs).collect()
    sizes, targets, taken = defaultdict(int), {}, defaultdict(int)
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    for r in found:
        s = source[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        targets[s] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    order = ["a", "b", "c", None]
    assert [targets[s] for s in order] == pytest.approx(mixing.target_words([sizes[s] for s in order]))
    assert all(abs(taken[s] - targets[s]) <= 1 for s in order)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_report(docs).collect()))
    mixed = mixing.mix_documents(docs)
    assert mixed.schema.simpleString() == docs.schema.simpleString()
    assert {(r["size"], r["row"], r["start"]) for r in mixed.collect()} == {("x", "y", "z")}
    words = defaultdict(int)
    for r in mixed.collect():
        words[r["doc_id"]] += len(WORD.findall(r["text"]))
    assert words == {r["doc_id"]: r["taken"] for r in found if r["taken"]}


def test_repeated_rows_take_their_source_to_its_target(spark):
    rows = documents(spark, texts(n=24)).filter("doc_id % 2 = 0")
    docs = rows.unionByName(rows).unionByName(documents(spark, texts(n=24)))
    found = mixing.mix_report(docs).collect()
    assert len(found) == docs.count()
    assert sum(r["taken"] for r in found) == pytest.approx(1.5 * sum(r["size"] for r in found), abs=4)
    assert all(r["taken"] <= 2 * r["size"] for r in found)
    words = sum(len(WORD.findall(r["text"])) for r in mixing.mix_documents(docs).collect())
    assert words == sum(r["taken"] for r in found)


def test_mix_accepts_odd_rows(spark):
    assert mixing.mix_report(odd_rows(spark)).count() == 8
    assert mixing.mix_report(odd_rows(spark).limit(0)).count() == 0
    assert mixing.mix_documents(odd_rows(spark).limit(0)).count() == 0


def test_ranks_survive_the_round_trip():
    rng = np.random.default_rng(5)
    for n in (0, 1, 3, 4, 5, 1000):
        ranks = (rng.integers(0, 1 << 32, n, dtype=np.uint64) >> rng.integers(0, 32, n, dtype=np.uint64)).astype(np.uint32)
        control, data = token_files.pack_ranks(ranks)
        assert len(control) == -(-n // 4)
        assert token_files.unpack_ranks(control, data, n).tolist() == ranks.tolist()


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = documents(spark, [r["text"] for r in documents(spark).collect()] + ["İstanbul ÀÉ éte ǅ Σας ΣΑΣ", "it's we'LL", "a..b. c!., ,d", "x\ty z", "東京 2024年"])
    token_files.write_token_files(docs, path, str(tmp_path / "tokens"))
    start = 0
    found = {r["doc_id"]: r for r in token_files.read_token_files(spark, str(tmp_path / "tokens")).collect()}
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        got = found[row["doc_id"]]
        assert np.frombuffer(got["ids"], "<u4").tolist() == ids
        assert (got["start"], got["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_token_files_accept_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_files.token_file_report(odd_rows(spark), path).count() == 8
    assert token_files.token_file_report(odd_rows(spark).limit(0), path).count() == 0


def test_token_counts_equal_the_model(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = [" a", "a ", " ", "  ", "a\n b", "▁", "x▁▁y ", "<s> </s> <unk>", "tab\tand more", "　", "    code  ", "ünï 東京"]
    docs = documents(spark, [r["text"] for r in documents(spark).collect()] + odd)
    found = {r["doc_id"]: r for r in token_counts.count_tokens(docs, path, limit=100).collect()}
    for row in docs.collect():
        text = row["text"] or ""
        n = len(model.encode(text))
        assert tuple(found[row["doc_id"]])[1:] == (len(text.encode()), n, n > 100), text


def test_tokenizers_that_keep_spaces_are_refused():
    with pytest.raises(ValueError, match="white space"):
        token_files.WordIds(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read())


def test_shuffled_token_files_mix_the_sources(spark):
    rows = [(i, f"word{i} " * 20, None, "abc"[i // 200], None, None, None, None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, row string, start string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = {r["doc_id"]: r for r in token_files.token_file_report(docs, path).collect()}
    found = sorted(token_files.token_file_report(docs, path, shuffled=True).collect(), key=lambda r: r["start"])
    assert [r["start"] for r in found] == [0, *np.cumsum([r["n_tokens"] for r in found])[:-1].tolist()]
    assert all(plain[r["doc_id"]]["ids_crc32"] == r["ids_crc32"] for r in found)
    for part in range(0, 600, 100):
        uses = Counter(r["doc_id"] // 200 for r in found[part : part + 100])
        assert min(uses[k] for k in range(3)) > 15
