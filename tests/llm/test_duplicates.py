"""Repeated passages, similar texts and near vectors against brute force over small made-up rows."""

import random

import numpy as np
import pytest

from rostersync.llm.components import components
from rostersync.llm.passages import drop_repeated_passages
from rostersync.llm.shingles import _SLOT_SHIFT, _SLOTS, family, shingle_sets, similar_texts
from rostersync.llm.vectors import block_links, block_pairs, near_vectors


def made_up_texts():
    """Random words with shared passages, a family of edited copies, exact copies and odd rows."""
    draw = random.Random(3)
    text = lambda n: [draw.choice("abcdefgh") + str(draw.randint(0, 400)) for _ in range(n)]
    passage, origin = text(60), text(120)
    rows = [text(40) + passage + text(draw.randint(0, 300)) for _ in range(40)] + [text(n) for n in (1, 3, 4, 5, 49, 50, 51)]
    for _ in range(60):
        copy = list(origin)
        for _ in range(draw.randint(0, 4)):
            copy[draw.randrange(len(copy))] = "edited" + str(draw.random())
        rows.append(copy)
    rows += [origin, origin, ["One", "two"], ["oNE", "TWO"], []]
    draw.shuffle(rows)
    return [(i, " \n".join(x) if x else None, "own") for i, x in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


def smallest_reachable(n, links):
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_similar_texts_equal_all_pairs(spark, rows):
    sets = []
    for _, text, _ in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    root = smallest_reachable(len(sets), links)
    found = {r.doc_id: r for r in similar_texts(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()}
    assert len(links) > 500
    for i, own in enumerate(sets):
        assert (found[i].n_shingles, found[i].component_id) == (len(own), root[i])
        assert found[i].n_links == sum(i in pair for pair in links)


@pytest.mark.parametrize("origin", "wxyz")
def test_near_copies_fall_into_few_families(origin):
    # Made-up words; each copy has another word replaced.
    words = [f"{origin}{i}" for i in range(200)]
    sets = shingle_sets([" ".join(words[:i] + [f"other{i}"] + words[i + 1:]).encode() for i in range(200)], 5)
    levels = np.bincount((np.concatenate(sets) >> _SLOT_SHIFT).astype(np.int64), minlength=_SLOTS).astype(np.uint8)
    assert len({family(x, levels) for x in sets}) < 10


def test_repeated_passages_equal_all_windows(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    found = {r.doc_id: r for r in drop_repeated_passages(table).collect()}
    first = {}
    for i, text, _ in rows:
        words = (text or "").split()
        covered = set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at:at + 50]), i) < i:
                covered.update(range(at, at + 50))
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(covered))
        assert found[i].kept == " ".join(x for at, x in enumerate(words) if at not in covered)
        assert found[i].text == text


def test_texts_without_id_and_empty_tables(spark):
    long = " ".join(map(str, range(80)))
    table = spark.createDataFrame([(None, long), (1, long), (1, long), (2, long)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_passages(table).collect()) == [(0, 0), (1, 0), (1, 0), (2, 80)]
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in similar_texts(table).collect()) == [(0, 0), (1, 1), (1, 1), (2, 1)]
    assert drop_repeated_passages(table.limit(0)).count() == similar_texts(table.limit(0)).count() == 0


def test_near_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 16))
    vectors = centres[draw.integers(0, 12, 300)] + draw.normal(size=(300, 16)) * draw.choice([0.05, 0.3], (300, 1))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    links = [(int(i), int(j)) for i, j in zip(*np.nonzero(np.tril(near, -1)))]
    root = smallest_reachable(300, links)
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] + [1.0] * 15), (304, [])]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_vectors(table, block=64).collect()}
    for i in range(300):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[i].sum() - 1, root[i], root[i] == i)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, _ in odd)
    assert near_vectors(table.limit(0)).count() == 0


def test_blocks_of_vectors_are_paired_without_a_shuffle(spark):
    stacked = spark.createDataFrame([(i, size, b"", b"") for i in range(5) for size in (2, 3)], "block int, size int, ids binary, vectors binary")
    pairs = block_pairs(stacked)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan
    assert sorted((r.a, r.b, r.size) for r in pairs.collect()) == [(a, b, size) for a in range(5) for b in range(a, 5) for size in (2, 3)]


@pytest.mark.parametrize("same", [True, False])
def test_links_of_large_blocks_are_summed_up_in_parts(same):
    draw = np.random.default_rng(6)
    unit = draw.normal(size=(9, 8))[draw.integers(0, 9, 150)] + draw.normal(size=(150, 8)) * 0.1
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    left, right = (unit, unit) if same else (unit[:70], unit[70:])
    count, roots = block_links(left, right, 0.9, same, step=32)
    near = np.triu(unit @ unit.T >= 0.9, 1)
    if not same:
        near[:70, :70] = near[70:, 70:] = False
    assert count.tolist() == (near.sum(axis=0) + near.sum(axis=1)).tolist()
    assert roots.tolist() == smallest_reachable(150, list(zip(*np.nonzero(near))))


def test_components_of_long_chains(spark):
    order = list(range(200))
    random.Random(5).shuffle(order)
    links = [(a, b) for a, b in zip(order, order[1:]) if order.index(a) != 99]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert {found[x] for x in order[:100]} == {min(order[:100])} and {found[x] for x in order[100:]} == {min(order[100:])}
