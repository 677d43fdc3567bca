"""SimHash groups and repeated passages against brute force."""

from collections import defaultdict
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from nodal.llm import simhash, substring_dedup
from nodal.llm.components import connected_components
from tests.llm.samples import documents, odd_rows, texts


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_groups_equal_brute_force(spark):
    docs = documents(spark)
    marks = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.collect()}
    linked = [(a, b) for a, b in combinations(marks, 2) if bin(marks[a] ^ marks[b]).count("1") <= 2]
    expected = plain_groups(linked, marks)
    found = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in found} == marks
    assert {r["doc_id"]: r["component_id"] for r in found} == expected


def test_crowded_signatures_keep_every_link(spark):
    base = 0x0123456789ABCDEF
    chain = [base ^ ((1 << k) - 1) for k in range(0, 40, 2)]
    cluster = [0x7777000011112222 ^ (1 << a) ^ (1 << b) for a, b in combinations(range(0, 60, 7), 2)]
    far = [0x5555555555555555, 0x5555555555555555 ^ 0b111]
    marks = [m - (1 << 64) if m >> 63 else m for m in chain + cluster + far]
    rows = spark.createDataFrame([(m,) for m in marks], "fingerprint bigint")
    found = {r["node"]: r["root"] for r in connected_components(simhash._links(rows)).collect()}
    linked = [(a, b) for a, b in combinations(marks, 2) if bin((a ^ b) % (1 << 64)).count("1") <= 2]
    assert {m: found.get(m, m) for m in marks} == plain_groups(linked, marks)


def test_odd_rows_are_grouped(spark):
    found = simhash.near_duplicates(odd_rows(spark)).collect()
    assert len(found) == 8
    assert sorted(str(r["component_id"]) for r in found) == ["1", "1", "1", "2", "3", "3", "3", "None"]
    assert simhash.near_duplicates(odd_rows(spark).limit(0)).count() == 0


def plain_removal(rows, window):
    rows = sorted(rows, key=lambda r: r[0])
    first = {}
    for i, text in rows:
        words = (text or "").encode().split()
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k : k + window]), (i, k))
    out = {}
    for i, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] != (i, k):
                gone.update(range(k, k + window))
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone))
    return out


@pytest.mark.parametrize("window,crowded", [(20, 1000), (20, 2), (6, 3), (3, 1000)])
def test_removed_passages_equal_brute_force(spark, monkeypatch, window, crowded):
    monkeypatch.setattr(substring_dedup, "_CROWDED", crowded)
    monkeypatch.setattr(substring_dedup, "_BUCKET_RUNS", 7)
    docs = documents(spark, texts(window) + [texts(window)[8] + " " + texts(window)[8]])
    expected = plain_removal([(r["doc_id"], r["text"]) for r in docs.collect()], window)
    found = substring_dedup.remove_repeated_passages(docs, window).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], bytes(r["kept"])) for r in found} == expected
    assert sum(r["n_removed"] for r in found) > 0


def test_repeated_rows_are_one_document(spark):
    found = defaultdict(list)
    for r in substring_dedup.remove_repeated_passages(odd_rows(spark)).collect():
        found[r["doc_id"]].append((r["n_words"], r["n_removed"]))
    assert found[1] == [(50, 49)] * 2
    assert sorted(found[2]) == [(2, 0), (50, 50)]
    assert sorted(found[None]) == [(0, 0), (3, 0)]
    assert substring_dedup.kept_digest(substring_dedup.remove_repeated_passages(odd_rows(spark).filter(F.lit(False)))).count() == 0


def test_one_word_repeated_is_packed_in_pieces(spark):
    found = substring_dedup.remove_repeated_passages(documents(spark, ["word " * 300_000, "word " * 19, "word " * 25])).collect()
    # Only the first window of twenty words is no repetition; every word of it but the first lies in a later one.
    assert [(r["n_words"], r["n_removed"]) for r in sorted(found, key=lambda r: r["doc_id"])] == [(300_000, 299_999), (19, 0), (25, 25)]
