"""Near duplicates by shared word runs against a plain comparison of all pairs."""

import numpy as np
import pytest

from lapselab.llm import minhash, overlaps

SCHEMA = "doc_id long, text string, key string, digest int"


def plain_groups(documents: list[tuple]) -> dict:
    """Compare all pairs of texts and follow the links."""
    sets = []
    for _, text in documents:
        words = (text or "").encode().lower().split()
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    smallest = [k for k, _ in documents]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and smallest[i] != smallest[j] and 100 * len(a & b) >= 85 * len(a | b):
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
                    changed = True
    return {k: (len(s), m, k == m) for (k, _), s, m in zip(documents, sets, smallest)}


def made_up_documents() -> list[tuple]:
    """Copies, chains of edits, texts around a common passage, short and empty texts."""
    random = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(400)])
    common = random.choice(words, 40).tolist()
    texts = [None, "", " \n", "one two", "One TWO", "one two three", "é É ñ x y"]
    for i in range(12):
        text = random.choice(words, 150).tolist()
        for j in range(8):  # each edit is made to the text before, so a group's ends differ much
            texts.append(" ".join(text))
            text = text.copy()
            text[random.integers(len(text))] = f"new{i}.{j}"
    texts += [" ".join([*common, *random.choice(words, 25)]) for _ in range(30)]
    base = random.choice(words, 120)
    for j in range(60):  # many near copies of one text
        text = base.astype(object)
        text[random.integers(len(text), size=1 + j % 3)] = f"other{j}"
        texts.append(" ".join(text))
    order = random.permutation(len(texts))
    return [(int(k) * 5, texts[i]) for k, i in enumerate(order)]


@pytest.mark.parametrize("cell_items", [1 << 20, 4000])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, cell_items):
    monkeypatch.setattr(overlaps, "CELL_ITEMS", cell_items)
    documents = made_up_documents()
    given = spark.createDataFrame([(*d, "x", 1) for d in documents], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(given).collect()}
    assert got == plain_groups(documents)


def test_missing_and_repeated_keys(spark):
    text = "these six words stand here twice"
    rows = [(None, text, "x", 1), (4, text, "x", 1), (4, text, "x", 1), (None, "quite another text of some words", "x", 1), (2, None, "x", 1)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id or 0, r.component_id or 0, r.kept) for r in got)) == [(0, 0, True), (0, 4, False), (2, 2, True), (4, 4, True), (4, 4, True)]
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_split_groups_are_connected_like_whole_ones():
    random = np.random.default_rng(0)
    sets = [np.unique(random.integers(0, 60, 20)) for _ in range(300)]
    home, joined = np.ones(300, bool), np.zeros(300, bool)
    labels = overlaps.connect(sets, joined, home, lambda shared, size, sizes: shared >= 11)
    plain = np.arange(300)
    for i in range(300):
        for j in range(i):
            if len(np.intersect1d(sets[i], sets[j])) >= 11:
                plain[plain == plain[i]] = plain[j]
    assert len({*zip(labels.tolist(), plain.tolist())}) == len(set(labels.tolist())) == len(set(plain.tolist()))
