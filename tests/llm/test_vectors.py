"""Near-duplicate vectors agree with the comparison of all pairs."""

from __future__ import annotations

import numpy as np

from changeflow.llm import near_vectors as module
from changeflow.llm.near_vectors import near_vectors

COLUMNS = "vec_id long, embedding array<float>, label int, node string"


def test_links_and_groups_equal_the_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    middle = rng.normal(size=(40, 16))
    near = np.repeat(middle, 40, axis=0) + rng.normal(size=(1600, 16)) * rng.choice([0.05, 0.2, 0.35], size=(1600, 1))
    rows = [(i, v.astype(np.float32).tolist(), i % 2, "x") for i, v in enumerate(near)]
    rows += [(2000, rows[0][1], 0, None), (2000, rows[0][1], 0, None)]
    got = {}
    for r in near_vectors(spark.createDataFrame(rows, COLUMNS)).collect():
        got[r.vec_id] = (r.n_links, r.component_id, r.kept)
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    ids, group = np.array([r[0] for r in rows]), np.arange(len(rows))
    for _ in range(100):
        group = np.where(linked, group, len(rows)).min(axis=1)
    found = sum(got[i][0] for i in got if i != 2000)
    there = linked.sum(axis=1) - 1
    assert 0.97 * there[:1600].sum() <= found <= there[:1600].sum()
    assert np.mean([got[i][1] == ids[g] for i, g in zip(ids, group, strict=True)]) > 0.97
    assert all(kept == (i == component) for i, (_, component, kept) in got.items())


def test_unusable_vectors_link_with_nothing(spark):
    good = [1.0, 2.0]
    rows = [(1, good, 1, ""), (2, good, 1, ""), (3, good, None, ""), (4, None, 1, ""), (5, [0.0, 0.0], 1, ""), (6, [], 1, "")]
    rows += [(7, [1.0, None], 1, ""), (8, [float("nan"), 1.0], 1, ""), (9, [float("inf"), 1.0], 1, ""), (10, [2.0, 4.0], 1, ""), (11, [1.0, 2.0, 0.0], 1, "")]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 10: (2, 1), **{i: (0, i) for i in (3, 4, 5, 6, 7, 8, 9, 11)}}
    assert near_vectors(spark.createDataFrame([], COLUMNS)).count() == 0


def test_a_large_group_of_near_copies_is_linked_as_a_whole(spark):
    rng = np.random.default_rng(5)
    near = np.ones(16) + rng.normal(size=(6000, 16)) * 0.1
    rows = [(i, v.tolist(), 1, "") for i, v in enumerate(near)]
    got = near_vectors(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(5999, 0)}


def test_a_recall_below_the_goal_ends_in_a_complete_comparison(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD", 50)
    monkeypatch.setattr(module, "WIDTHS", (1,))
    monkeypatch.setattr(module, "RECALL", 1.1)
    unit = np.random.default_rng(7).normal(size=(1500, 6)).astype(np.float32)
    rows = [(i, v.tolist(), 1, "") for i, v in enumerate(unit)]
    got = {r.vec_id: r.n_links for r in near_vectors(spark.createDataFrame(rows, COLUMNS)).collect()}
    unit = module.unit_rows(unit.astype(float))
    there = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert [got[i] for i in range(len(unit))] == there.tolist()
