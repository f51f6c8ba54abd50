import numpy as np

from citylake.llm import vectors
from citylake.llm.vectors import near_vectors


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node string, links string")


def brute_force(rows):
    ok = {i: np.array(v, np.float32).astype(float) for i, v, label, *_ in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    labels = {row[0]: row[2] for row in rows}
    links = {row[0]: set() for row in rows}
    for i, a in ok.items():
        for j, b in ok.items():
            if i != j and labels[i] == labels[j] and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                links[i].add(j)
    group = {}
    for i in sorted(links):
        todo = [i] if i not in group else []
        while todo:
            at = todo.pop()
            if at not in group:
                group[at] = i
                todo += links[at]
    return {i: (len(links[i]), group[i], group[i] == i) for i in links}


def test_links_equal_a_comparison_of_all_vectors(spark):
    rng = np.random.default_rng(51)
    rows = []
    for _ in range(150):
        centre = rng.normal(size=24)
        for _ in range(rng.integers(1, 8)):
            rows.append((len(rows), (centre + rng.normal(scale=0.1, size=24)).tolist(), int(rng.integers(0, 3)), "", ""))
    same = rows[5][1]
    odd = [None, [], [0.0] * 24, [None] + same[1:], [float("nan")] * 24, [float("inf")] * 24, same[:12]]
    rows += [(1000 + i, v, 1, "", "") for i, v in enumerate(odd)]
    rows += [(2000 + i, same, rows[5][2], "", "") for i in range(30)] + [(3000, same, None, "", "")]
    out = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(table(spark, rows)).collect()}
    want = brute_force(rows)
    assert len(out) == len(rows)
    assert sum(out[i][0] for i in want) >= 0.95 * sum(w[0] for w in want.values())
    assert all(out[i][0] <= want[i][0] for i in want)
    assert np.mean([out[i] == want[i] for i in want]) > 0.95


def test_a_dense_group_over_many_shards_is_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 50)
    rng = np.random.default_rng(52)
    group = rng.normal(size=64) + rng.normal(scale=0.1, size=(3000, 64))
    unit = group.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    rows = [(i, v, 1, "", "") for i, v in enumerate(group.tolist())]
    out = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(table(spark, rows)).collect()}
    found = np.array([out[i][0] for i in range(len(rows))])
    assert want.mean() > 2000 and (found <= want).all()
    assert found.sum() >= 0.95 * want.sum()
    assert {component for _, component in out.values()} == {0}


def test_a_walk_through_the_graph_finds_the_links_of_vectors_outside_it():
    rng = np.random.default_rng(53)
    centres = rng.normal(size=(700, 32))
    unit = np.repeat(centres, 5, axis=0) + rng.normal(scale=0.08, size=(3500, 32))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    asked = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    near, entries = vectors.pruned_neighbours(unit), vectors.medoids(unit)
    assert near.shape == (3500, vectors.DEGREE) and len(set(entries)) == len(entries) < 100
    found = vectors.range_search(asked, np.full(700, -1), unit, near, entries, 0.98, 16)
    true = asked @ unit.T
    reached = found > -np.inf
    assert np.allclose(found[reached], true[reached]) and reached.mean() < 0.5
    assert (found >= 0.98).sum() >= 0.9 * (true >= 0.98).sum() > 3000


def test_large_clusters_are_cut_without_losing_links(spark, monkeypatch):
    for name, value in {"MEMBERS": 90, "QUERIES": 70}.items():
        monkeypatch.setattr(vectors, name, value)
    rng = np.random.default_rng(54)
    rows = [(i, v, 1, "", "") for i, v in enumerate((rng.normal(size=16) + rng.normal(scale=0.13, size=(400, 16))).tolist())]
    want = brute_force(rows)
    points = table(spark, rows).selectExpr("vec_id as node", "1L as part", "embedding as vector", "1L as copies")
    exact = {r["node"]: r["others"] for r in vectors.link_counts(vectors.vector_links(points)).collect()}
    assert {i: exact.get(i, 0) for i in want} == {i: w[0] for i, w in want.items()}
    walked = {r["node"]: r["others"] for r in vectors.link_counts(vectors.vector_links(points, width=8)).collect()}
    assert all(walked.get(i, 0) <= w[0] for i, w in want.items())
    assert sum(walked.values()) >= 0.95 * sum(w[0] for w in want.values()) > 0


def test_no_rows_and_missing_ids(spark):
    assert near_vectors(table(spark, [])).count() == 0
    rows = [(None, [1.0, 2.0], 1, "", ""), (4, [1.0, 2.0], 1, "", ""), (5, None, None, "", "")]
    out = sorted((str(r["vec_id"]), r["n_links"], r["kept"]) for r in near_vectors(table(spark, rows)).collect())
    assert out == [("4", 0, True), ("5", 0, True), ("None", 0, True)]
