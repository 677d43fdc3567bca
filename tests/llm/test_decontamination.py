"""Benchmark items in documents against plain alignment, and items that share sentences. All texts are made up."""

import random

from nodal.llm import decontamination as d

SHARED = "Which of the following statements about the passage above is correct?"


def prose(rng, n):
    return "".join(rng.choice("abcdefghijklmnop      ") for _ in range(n)).strip()


def plain_search(item, text):
    """Whether a long enough part of the item aligns with some part of the text within its edits, by full alignment."""
    item, text = d.plain(item), d.plain(text)
    least = min(len(item), max(d.SHORT_PASSAGE_CHARS, min(len(item) // 2, d.PASSAGE_CHARS)))
    for start in range(len(item) - least + 1):
        row = [0] * (len(text) + 1)
        for i, letter in enumerate(item[start:], 1):
            new = [i]
            for j, other in enumerate(text, 1):
                new.append(min(row[j - 1] + (letter != other), row[j] + 1, new[j - 1] + 1))
            row = new
            if i >= least and min(row) <= min(i // 16, (i - d.GRAM) // d.GRAM):
                return True
    return False


def damaged(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "z", "zz"]) + text[at + rng.randint(0, 1) :]
    return text


def test_search_equals_full_alignment():
    rng = random.Random(5)
    items = [prose(rng, n) for n in (90, 75, 61, 40, 33, 20)]
    index = d.BenchmarkIndex(list(enumerate(items)))
    texts = []
    for k in range(36):
        item = items[k % len(items)]
        start = rng.randrange(max(1, len(item) // 3))
        texts.append(f"{prose(rng, 15)} {damaged(rng, item[start : start + rng.randint(15, 90)], rng.randint(0, 5))} {prose(rng, 15)}")
    found = index.search([d.plain(t) for t in texts])
    expected = [[i for i, item in enumerate(items) if plain_search(item, text)] for text in texts]
    assert found == expected
    assert 8 < sum(map(bool, expected)) < 30


def test_shared_sentences_are_no_leak():
    rng = random.Random(6)
    entries = {}
    for n in (500, 5000):
        items = [(i, f"{SHARED} {prose(rng, 90)}") for i in range(n)]
        index = d.BenchmarkIndex([*items, (n, SHARED), (n + 1, items[7][1].upper())])
        texts = [SHARED, f"{prose(rng, 50)} {SHARED} {prose(rng, 50)}", f"{SHARED} {items[3][1]}", items[7][1][70:150]]
        found = d._search_batch(index, texts)
        assert found[2][:1] == [3] and sorted(found[3]) == [7, n + 1]
        assert found[:2] == [[n], []], "only the item that is nothing but the shared sentence, where it is the whole text"
        entries[n] = int(index.count.max())
    assert max(entries.values()) <= d.COMMON_ITEMS


def test_repeated_items_are_still_found():
    rng = random.Random(7)
    text = prose(rng, 120)
    index = d.BenchmarkIndex([(i, text) for i in range(40)])
    assert d._search_batch(index, [f"{prose(rng, 30)} {text}", prose(rng, 200)]) == [list(range(40)), []]
