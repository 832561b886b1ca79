"""Vector search, codes and hard negatives against plain loops, with odd rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm.hard_negatives import hard_negatives
from ledgerlens.llm.vector_blocks import packed, paired
from ledgerlens.llm.vantage_trees import FACTOR, Nearest, grow, lifted, nearest_vectors
from ledgerlens.llm.vector_codes import SplitTree, encode_vectors, vector_code_report

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score string, block int"


def table(spark, rows):
    """Vectors beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", "y", 1) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors with exact copies, a repeated row and rows that can't take part."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 16))
    vectors = (centres[rng.integers(0, 6, 700)] + 0.4 * rng.normal(size=(700, 16))).astype(np.float32)
    vectors[100:140] = vectors[100]
    good = [(i * 5, v.tolist(), i % 4) for i, v in enumerate(vectors)]
    bad = [None, [], [None] + [1.0] * 15, [math.nan] + [1.0] * 15, [math.inf] + [1.0] * 15]
    return good + [good[7]] + [(9001 + i, v, 1) for i, v in enumerate(bad)] + [(None, [1.0] * 16, 1)]


def whole(rows):
    return [r for r in rows if r[0] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1])]


def test_nearest_vectors_equal_a_full_comparison(spark, rows):
    vectors = table(spark, rows + [(9010, [0.0] * 16, 1)])
    found = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0 OR vec_id > 9000"), k=7, factor=1.0).collect()
    good = whole(rows)
    want = []
    for key, vector in {r[0]: r[1] for r in good if r[0] % 20 == 0}.items():
        scores = [(-(np.array(vector) * np.array(v)).sum(), i) for i, v, _ in good if i != key]
        want += [(key, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:7])]
    assert [tuple(r) for r in sorted(found)] == sorted(want)


def test_fewer_vectors_than_asked_for_and_none(spark):
    few = table(spark, [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (3, [2.0, 0.0], None)])
    assert [tuple(r)[:3] for r in sorted(nearest_vectors(few, few.where("vec_id = 1")).collect())] == [(1, 1, 3), (1, 2, 2)]
    none = few.where("vec_id > 3")
    assert nearest_vectors(few, none).count() == nearest_vectors(none, few).count() == 0
    assert encode_vectors(none, parts=1).count() == hard_negatives(none, none).count() == 0


def test_a_higher_factor_compares_less_and_still_finds_most():
    rng = np.random.default_rng(3)
    centres = 3 * rng.normal(size=(20, 16))
    points = centres[rng.integers(0, 20, 4000)] + 0.3 * rng.normal(size=(4000, 16))
    order, bounds = grow(lifted(points), leaf=64)
    points, ids = points[order], np.arange(4000)
    true = [set(np.argsort(-np.where(ids == q, -np.inf, points @ points[q]), kind="stable")[:10]) for q in range(50)]
    compared = []
    for factor, least in ((1.0, 1.0), (FACTOR, 0.9)):
        search = Nearest(points, ids, bounds, points[:50], ids[:50], 10, factor, leaf=64)
        who, found, _ = search.search()
        assert sum(len(true[q] & set(found[who == q])) for q in range(50)) >= least * 500
        compared.append(search.compared)
    assert compared[1] < compared[0] < 50 * 4000


def test_recall_on_the_given_vectors(spark, medium):
    vectors = spark.read.parquet(f"{medium}/embeddings.parquet")
    asked = vectors.where("vec_id % 20 = 0")
    pairs = lambda factor: {(r["query_id"], r["vec_id"]) for r in nearest_vectors(vectors, asked, factor=factor).collect()}
    exact = pairs(1.0)
    assert len(exact & pairs(FACTOR)) >= 0.9 * len(exact)


def codebooks(vectors, parts, entries, rounds, scale):
    """The same fit with every distance computed."""
    numbers = np.floor(np.array(vectors, float) * scale).astype(int).reshape(len(vectors), parts, -1)
    books = numbers[:entries].transpose(1, 0, 2).copy()
    nearest = lambda p: ((numbers[:, p, None] - books[p]) ** 2).sum(axis=2)
    for _ in range(rounds):
        books = np.array([
            [numbers[own, p].sum(axis=0) // own.sum() if (own := place == e).any() else books[p, e] for e in range(books.shape[1])]
            for p, place in ((p, nearest(p).argmin(axis=1)) for p in range(parts))
        ])
    away = [nearest(p) for p in range(parts)]
    return books, np.column_stack([a.argmin(axis=1) for a in away]), sum(a.min(axis=1) for a in away)


def test_codes_equal_a_full_comparison(spark, rows):
    good = sorted(whole(rows), key=lambda r: r[0])
    books, places, errors = codebooks([r[1] for r in good], parts=4, entries=12, rounds=3, scale=100)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    found = encode_vectors(table(spark, [r for r in rows if r[0] is not None]), parts=4, entries=12, rounds=3, scale=100).collect()
    want = [(r[0], r[2], "".join(f"{x:02x}" for x in p), e, digest) for r, p, e in zip(good, places.tolist(), errors.tolist())]
    assert [tuple(r) for r in sorted(found)] == want


def test_errors_add_up_for_each_label(spark, data_dir):
    found = vector_code_report(spark, f"{data_dir}/odd").collect()
    labels = {r["vec_id"]: r["label"] for r in spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").collect()}
    total = {}
    for row in found:
        total[labels[row["vec_id"]]] = total.get(labels[row["vec_id"]], 0) + row["error"]
    assert None in total
    assert all(row["label_error"] == total[labels[row["vec_id"]]] for row in found)


def test_split_tree_finds_the_first_nearest_entry():
    rng = np.random.default_rng(1)
    for entries in (rng.integers(-3, 4, (60, 3)), rng.integers(-9, 9, (200, 2)), np.zeros((9, 2), int), np.array([[5, 5]])):
        points = rng.integers(-12, 12, (500, entries.shape[1]))
        away = ((points[:, None] - entries) ** 2).sum(axis=2)
        place, best = SplitTree(entries).nearest(points)
        assert (place == away.argmin(axis=1)).all() and (best == away.min(axis=1)).all()


def test_vectors_too_large_for_whole_numbers_are_refused(spark):
    with pytest.raises(Exception, match="beyond"):
        encode_vectors(table(spark, [(1, [1e9, 0.0], 0)]), parts=1).count()


def test_hard_negatives_equal_a_full_comparison(spark, rows):
    vectors = table(spark, rows + [(9020, [1.0] * 16, None)])
    found = hard_negatives(vectors, vectors.where("vec_id % 35 = 0"), positives=3, negatives=4).collect()
    good = [(i, np.floor(np.array(v) * 256), label) for i, v, label in whole(rows)]
    want = []
    for key, anchor, label in {r[0]: r for r in good if r[0] % 35 == 0}.values():
        scored = sorted((-int(v @ anchor), i, of) for i, v, of in good if i != key)
        for near, positive in [(-s, i) for s, i, of in scored if of == label][:3]:
            window = [(-s, i) for s, i, of in scored if of != label and 30 * near <= -100 * s <= 90 * near][:4]
            want += [(key, positive, n + 1, i, near, s) for n, (s, i) in enumerate(window)]
    assert want and [tuple(r) for r in sorted(found)] == sorted(want)


def test_pairs_of_blocks_are_shuffled_and_not_broadcast(spark, rows):
    asking, (stored, blocks) = packed(table(spark, rows), 50)[0], packed(table(spark, rows), 100)
    pairs = paired(asking, stored, blocks, lambda a, b: None, "id long")
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    stored, small = stored.checkpoint(), asking.checkpoint()
    pairs = paired(small, stored, blocks, lambda a, b: pa.RecordBatch.from_pydict({"id": pa.array([len(a) * len(b)])}), "id long")
    assert sum(r.id for r in pairs.collect()) == len(rows) ** 2
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
