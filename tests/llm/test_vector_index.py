"""Linked vectors against all pairs, on made-up vectors."""

import numpy as np

from reelscope.llm.vector_index import Grid, link_vectors, unit

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, cosine=0.98):
    good = [(i, np.array(v, float), lab) for i, v, lab in rows
            if v and lab is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: set() for i, *_ in rows}
    for i, v, a in good:
        for j, w, b in good:
            if i != j and a == b and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= cosine:
                links[i].add(j)
    out = {}
    for i in sorted(links):
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        out[i] = (len(links[i]), min(reached), min(reached) == i)
    return out


def made_up(n=600, size=16):
    rng = np.random.default_rng(6)
    rows = []
    for k in range(n):
        if rows and rng.random() < 0.6:
            near = np.array(rows[rng.integers(len(rows))][1])
            v = near if rng.random() < 0.4 else near + rng.normal(0, 0.04, size)
        else:
            v = rng.normal(0, 1, size)
        rows.append((k, np.float32(v).tolist(), int(rng.integers(2))))
    return rows


def found(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


def test_recall_and_precision(spark):
    rows = made_up()
    want = brute_force(rows)
    for block in (4000, 7):
        got = found(link_vectors(spark.createDataFrame(rows, SCHEMA), block=block))
        assert got.keys() == want.keys()
        assert all(got[k][0] <= want[k][0] for k in want)
        assert sum(x[0] for x in got.values()) >= 0.98 * sum(x[0] for x in want.values())
        assert sum(got[k] == want[k] for k in want) >= 0.97 * len(want)


def test_rare_partners_across_cells(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(6000, 64))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    aside = rng.normal(size=(40, 64))
    aside -= (aside * v[:40]).sum(1, keepdims=True) * v[:40]
    near = 0.981 * v[:40] + (1 - 0.981 ** 2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [(k, x.tolist(), 1) for k, x in enumerate(np.concatenate((v, near)))]
    got = found(link_vectors(spark.createDataFrame(rows, SCHEMA)))
    assert sum(got[6000 + k] == (1, k, False) for k in range(40)) >= 39


def test_cells_within_reach_are_visited():
    rng = np.random.default_rng(2)
    v = unit(rng.normal(size=(200, 8)))
    # More codes asked for than vectors to fit them.
    for codes in (12, 71):
        grid = Grid(v[:50], codes, 0.98)
        for grid.reach in (0.0, 0.1, 0.4):
            row, cell = grid.visited(v)
            a, b = grid.detours(v)
            near = np.hypot(a[:, :, None], b[:, None, :]).reshape(len(v), -1) <= grid.reach
            assert set(zip(row.tolist(), cell.tolist(), strict=True)) == set(zip(*(x.tolist() for x in np.nonzero(near)), strict=True))
            assert len(row) == near.sum()
            assert set(enumerate(grid.homes(v).tolist())) <= set(zip(row.tolist(), cell.tolist(), strict=True))


def test_odd_rows(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, None, 1), (2, [0.0, 0.0], 1), (3, [1.0, None], 1), (4, [1.0, float("nan")], 1), (5, [1.0, 2.0], None),
            (6, [1.0, 2.0], 1), (7, [2.0, 4.0], 1), (8, [1.0, 2.0], 1), (9, [1.0, 2.0], 2), (10, [1.0, 2.0, 3.0], 1), (11, [], 1)]
    assert found(link_vectors(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)
