"""Dataset manifests, shards and hard negatives against brute force, on small rows made up for the tests."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from caregrid.llm import manifest
from caregrid.llm.hard_negatives import mine_hard_negatives
from caregrid.llm.manifest import dataset_manifest, proof_digest, verify_dataset
from caregrid.llm.ranks import ranked
from caregrid.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, rank string, tree string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(leaves, fanout):
    """Root and every leaf's siblings, level by level."""
    nodes, at, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // fanout * fanout
            siblings[i] += [n for j, n in enumerate(nodes[run : run + fanout], run) if j != place]
            at[i] = place // fanout
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], siblings


@pytest.fixture()
def dataset(spark):
    rng = random.Random(7)
    langs = ["en"] * 300 + ["é"] * 37 + [None] * 5 + ["z"]
    rows = [(i, rng.choice(["a", None]), lang, i % 9 or None, rng.choice(["", None, "tëxt", "long " * 50]), "x", "y") for i, lang in enumerate(langs)]
    rows += [(None, "a", "en", 1, "no id", "x", "y")] * 2 + rows[:3]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA), rows


@pytest.mark.parametrize(("fanout", "block"), [(2, 16), (2, 1024), (3, 9)])
def test_manifest_matches_a_tree_built_in_one_place(dataset, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", block)
    docs, rows = dataset
    place = lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))
    groups = [[leaf(r) for r in g] for _, g in groupby(sorted(rows, key=place), key=lambda r: r[2])]
    trees = [tree(g, fanout) for g in groups]
    root, upper = tree([t[0] for t in trees], fanout)
    expected = Counter()
    for g, (subroot, lower), above in zip(groups, trees, upper, strict=True):
        expected.update((own, subroot, root, digest(*path, *above)) for own, path in zip(g, lower, strict=True))
    got = dataset_manifest(docs, fanout=fanout).select("leaf", "subroot", "root", proof_digest("proof")).collect()
    assert Counter(map(tuple, got)) == expected


def test_changed_missing_and_repeated_rows_are_told_apart(dataset):
    docs, rows = dataset
    copy = docs.filter("doc_id != 8 or doc_id is null").withColumn("text", F.when(F.col("doc_id") == 5, "changed").otherwise(F.col("text")))
    found = verify_dataset(docs, copy).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.verified} == {5, 8}
    assert all((r.folded_root is None) == (r.doc_id == 8) and (r.verified == (r.folded_root == r.root)) for r in found)
    assert verify_dataset(docs.limit(0), copy).count() == 0
    assert not any(r.verified for r in verify_dataset(docs, copy.limit(0)).collect())


def test_ranks_run_without_gaps_in_every_group(spark):
    rows = spark.range(5000).select((F.col("id") % 3 == 0).cast("string").alias("g"), (F.col("id") % 7).alias("v"))
    got = ranked(rows, "g", "v").collect()
    for g, size in Counter(r.g for r in got).items():
        some = sorted((r.rank, r.v) for r in got if r.g == g)
        assert [r for r, _ in some] == list(range(size)) and [v for _, v in some] == sorted(v for _, v in some)
    assert {r.in_group for r in got} == {1667, 3333}


def test_every_shard_has_the_mixture(spark, workdir):
    sources = ["hot"] * 500 + ["b"] * 240 + [None] * 100 + ["rare"]
    rows = [(i, s, None if i % 50 == 0 else f"té{i}", 1, 2) for i, s in enumerate(sources)] + [(1, "hot", "té1", 1, 2)] * 30
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, shard int, rank int")
    got = assign_shards(docs, shards=7).collect()
    by_shard = defaultdict(list)
    for r in got:
        by_shard[r.shard].append(r.slot)
    assert sorted(by_shard) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert {len(s) for s in by_shard.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    of = dict(enumerate(sources))
    mixture = Counter((r.shard, of[r.doc_id]) for r in got)
    for s, n in Counter(r[1] for r in rows).items():
        assert all(abs(mixture[shard, s] - n / 7) < 2 for shard in range(7))
    assert {r.size for r in got if r.doc_id == 50} == {8} and {r.size for r in got if r.doc_id == 1} == {12}
    assert sorted(got) == sorted(assign_shards(docs.repartition(3), shards=7).collect())
    write_shards(docs, f"{workdir}/shards", shards=7)
    back = spark.read.parquet(f"{workdir}/shards")
    assert Counter(map(tuple, back.select(docs.columns).collect())) == Counter(rows)
    assert {r.shard_id: r["count"] for r in back.groupBy("shard_id").count().collect()} == {s: len(v) for s, v in by_shard.items()}
    assert assign_shards(docs.limit(0), shards=7).count() == 0


def mined(rows, anchors):
    """Hard negatives by scoring all pairs."""
    vectors = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    found = set()
    for a in filter(anchors, vectors):
        label, own = vectors[a]
        score = {i: sum(x * y for x, y in zip(own, v, strict=False)) for i, (_, v) in vectors.items()}
        order = sorted((i for i in vectors if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in order if vectors[i][0] == label][:5]:
            near = [i for i in order if vectors[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(near[:10], 1)}
    return found


def test_hard_negatives_match_scoring_all_pairs(spark):
    rng = random.Random(11)
    rows = [(i, [rng.gauss(0.02, 0.1) for _ in range(19)], rng.choice([1, 1, 1, 2, 3])) for i in range(400)]
    rows += [(i, rows[i % 5][1], i % 3) for i in range(400, 460)] + [(460, [], 1), (461, [0.5], 2), (462, [40.0] * 19, 3)]
    odd = [(500, None, 1), (501, [0.1] * 19, None), (502, [0.1, None], 1), (503, [float("nan")], 1), (504, [float("inf")], 1), (None, [0.1], 1)]
    schema = "vec_id long, embedding array<double>, label int"
    table = spark.createDataFrame(rows + odd + rows[:9], schema).withColumn("score", F.lit("clash"))
    expected = mined(rows, lambda i: i % 20 == 0)
    for block in (8192, 7):
        got = mine_hard_negatives(table, F.col("vec_id") % 20 == 0, block=block, task_rows=100).collect()
        assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
