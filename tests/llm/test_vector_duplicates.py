from __future__ import annotations

import math

import numpy as np
import pytest

from orderlake.llm.vector_duplicates import Settings, vector_duplicates


def _brute_force(rows, cosine=0.93):
    """Number of links and smallest reachable id of every vector."""
    units = {}
    for i, vector, label in rows:
        usable = vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector) and any(vector)
        if usable:
            units[i] = (label, np.array(vector) / np.linalg.norm(vector))
    near = {i: [j for j in units if j != i and units[i][0] == units[j][0] and len(units[i][1]) == len(units[j][1])
                and units[i][1] @ units[j][1] >= cosine] for i in units}
    found = {}
    for i, _, _ in rows:
        group, reach = {i}, [i]
        while reach:
            new = set(near.get(reach.pop(), [])) - group
            group |= new
            reach += new
        found[i] = len(near.get(i, [])), min(group)
    return found


@pytest.mark.parametrize("block", [1000, 8])
def test_links_equal_a_brute_force_search(spark, block):
    # Small blocks split the buckets into several tasks' worth.
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 32))
    rows = [(i, (centres[i % 12] + 0.12 * draw.normal(size=32)).tolist(), i % 3) for i in range(240)]
    rows += [(300 + i, rows[7][1], 1) for i in range(5)] + [(310, rows[7][1], 2)]
    rows += [(400, None, 1), (401, [0.0] * 32, 1), (402, [float("nan")] * 32, 1), (403, [None] + [1.0] * 31, 1)]
    rows += [(404, rows[7][1], None), (405, [1.0, 2.0], 1), (406, [1.0, 2.0], 1), (407, [], 1), (408, [float("inf")] * 32, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_duplicates(table, Settings(block=block)).collect()}
    expected = _brute_force(rows)
    assert found.keys() == expected.keys()
    links, missing = sum(n for n, _ in expected.values()), sum(abs(expected[i][0] - found[i][0]) for i in found)
    assert missing <= 0.02 * links
    assert all(found[i][0] <= expected[i][0] for i in found)
    assert sum(found[i][1] != expected[i][1] for i in found) <= 2
    assert all(found[i] == expected[i] for i in found if i >= 400)


def test_empty_table(spark):
    assert vector_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


@pytest.mark.parametrize("length", [16, 32, 64])
def test_links_near_the_limit_are_found_at_any_length(spark, length):
    draw, rows = np.random.default_rng(length), []
    for i in range(600):
        a, b = np.linalg.qr(draw.normal(size=(length, 2)))[0].T
        cosine = draw.uniform(0.9301, 0.95)
        rows += [(2 * i, a.tolist(), i % 20), (2 * i + 1, (cosine * a + math.sqrt(1 - cosine**2) * b).tolist(), i % 20)]
    found = vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert found.where("vec_id % 2 = 1 and component_id = vec_id - 1").count() >= 0.97 * 600
