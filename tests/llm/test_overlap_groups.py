"""Groups of documents with nearly equal shingle sets, against brute force on made-up texts."""

import re

import numpy as np
import pytest

from cardsettle.llm import overlap_groups as og

DOCS = "doc_id long, text string, point string, root string"


def brute_force(rows):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    root = {doc_id: doc_id for doc_id, *_ in rows}
    for a, (id_a, *_) in enumerate(rows):
        for b, (id_b, *_) in enumerate(rows[:a]):
            if None not in (id_a, id_b) and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and root[id_a] != root[id_b]:
                old, new = max(root[id_a], root[id_b]), min(root[id_a], root[id_b])
                root = {doc_id: new if found == old else found for doc_id, found in root.items()}
    return sorted(((doc_id, len(found), root[doc_id]) for (doc_id, *_), found in zip(rows, sets, strict=True)), key=str)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(12)
    vocabulary = ["".join(rng.choice(list("aeinorst"), 4)) for _ in range(300)]
    original, texts = rng.choice(vocabulary, 150).tolist(), []
    for i in range(90):
        # Copies with up to six edits, most of which are too many for a link with one another.
        copy = original.copy()
        for at in rng.choice(150, i % 7, replace=False):
            copy[at] = f"edit{i}at{at}"
        texts += [" ".join(copy), " ".join(rng.choice(vocabulary, rng.integers(1, 60)))]
    chain = rng.choice(vocabulary, 400).tolist()
    texts += [" ".join(chain[k : k + 300]) for k in range(0, 100, 12)]
    texts += [None, "", " \t\n", "one two", "ONE\ttwo", "one two one", "x " * 50, "x x x", "É ß", "é ß", texts[0], texts[0].upper(), " ".join(rng.choice(vocabulary, 9000))]
    rows = [(i, text, "extra", "extra") for i, text in enumerate(texts)]
    return rows + [(None, texts[0], "", ""), (None, None, "", ""), (3, texts[5], "", ""), (3, texts[5], "", "")]


def test_groups_equal_brute_force(spark, rows):
    got = og.overlap_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows)


def test_groups_over_many_pages_and_levels(spark, rows, monkeypatch):
    monkeypatch.setattr(og, "PAGE_BYTES", 3000)
    monkeypatch.setattr(og, "NODE_BYTES", 150)
    got = og.overlap_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows)


def test_bounds_never_lose_a_pair(monkeypatch):
    monkeypatch.setattr(og, "_ROWS_AT_ONCE", 5)
    monkeypatch.setattr(og, "_COLUMNS_AT_ONCE", 7)
    monkeypatch.setattr(og, "_COUNTS_AT_ONCE", 200)
    rng = np.random.default_rng(4)
    groups = rng.integers(0, 3, (60, og.FIRST_WORD_GROUPS))
    fine = np.stack([np.bincount(rng.integers(0, 64, row.sum()), minlength=64) for row in groups])
    fine[30:] = fine[:30]
    groups[30:] = groups[:30]
    points = np.concatenate([groups.sum(1)[:, None], groups, fine], 1).astype(np.uint32)
    got = {(i, j) for some in og.point_pairs(points, points[::-1], 80) for i, j in zip(*some, strict=True)}
    shared = lambda a, b: min(np.minimum(a[1:9], b[1:9]).sum(), np.minimum(a[9:], b[9:]).sum())
    assert got == {(i, j) for i, a in enumerate(points) for j, b in enumerate(points[::-1]) if 180 * shared(a, b) >= 80 * (a[0] + b[0])}
    wide = np.concatenate([points[:, :9], fine // 2, fine - fine // 2], 1).astype(np.uint32)
    assert got == {(i, j) for some in og.point_pairs(wide, points[::-1], 80) for i, j in zip(*some, strict=True)}
    boxes = og._box_pairs((points, points), (points[::-1], points[::-1]), 80)
    assert all(boxes[i, j] for i, j in got)


def test_every_point_gets_a_partner():
    i, j = np.array([0, 0, 0, 1, 2]), np.array([3, 4, 5, 5, 5])
    done = np.zeros(6, bool)
    kept = og.most_central(i, j, done)
    assert set(zip(i[kept].tolist(), j[kept].tolist(), strict=True)) == {(0, 5), (1, 5), (2, 5), (0, 3), (0, 4)}
    assert done.tolist() == [False, False, False, True, True, True]


def test_no_documents(spark):
    assert og.overlap_groups(spark.createDataFrame([], DOCS)).count() == 0
