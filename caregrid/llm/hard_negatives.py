"""Hard negatives for contrastive training, scored exactly with the method of Four Russians.

Vector components are whole numbers. For every group of eight dimensions of an
anchor there is a table of the sums of all 256 subsets of its components. A
candidate is packed into bit planes: one byte holds one bit of its eight components
of a group and is the index into that table. Looked-up sums of a plane are added
and planes are combined by shifts, which gives the full inner product.

Anchors are broadcast in blocks of fixed size, so each block meets all candidates
without a shuffle, and only the best of every task go on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.llm.ranks import ranked
from caregrid.llm.storage import shared_folder, stored

#: Anchors scored at once, so that their tables stay in a core's cache.
TOGETHER = 64


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``parts``, the components times ``scale`` rounded down; incomplete rows are left out.

    Left out are rows with a null id, label or vector, or with a component that is null or not finite.
    Of rows with the same id, the one with the smallest label, then components counts.
    """
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    complete = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & finite)
    parts = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    one = complete.groupBy("vec_id").agg(F.min(F.struct("label", parts.alias("parts"))).alias("row"))
    return one.select("vec_id", "row.*")


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row per vector; shorter ones end in zeros, and the width is a multiple of eight."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(np.asarray(vectors.offsets))
    width = -(-int(lengths.max(initial=1)) // 8) * 8
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(vectors.flatten())
    return matrix


def bit_planes(parts: np.ndarray) -> np.ndarray:
    """Packed planes (plane, group of eight, row) in two's complement; the last plane holds the signs."""
    planes = int(max(parts.max(initial=0), -1 - parts.min(initial=0))).bit_length() + 1
    bits = [np.packbits((parts >> p).astype(np.uint8) & 1, axis=1, bitorder="little").T for p in range(planes)]
    return np.ascontiguousarray(bits)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Table (group of eight, subset, anchor) of the sums of all subsets of each group's components."""
    grouped = anchors.T.reshape(-1, 8, len(anchors))
    table = np.zeros((len(grouped), 256, len(anchors)), np.int64)
    for i in range(8):
        table[:, 1 << i : 2 << i] = table[:, : 1 << i] + grouped[:, i, None]
    return table


def scores(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (row, anchor)."""
    total = None
    for plane in planes[::-1]:
        found = table[0][plane[0]]
        for sums, subset in zip(table[1:], plane[1:], strict=False):
            found += sums[subset]
        # The sign plane comes first and counts negative.
        total = -found if total is None else (total << 1) + found
    return total


def _integers_for(vectors: np.ndarray, planes: np.ndarray) -> type:
    """The smallest integers that hold every score."""
    largest = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0))) * vectors.shape[1] << len(planes)
    if largest >= 1 << 42:
        raise ValueError("vector components are too large for exact scores: scale them down")
    return np.int32 if largest < 1 << 31 else np.int64


class Ordered:
    """Candidates of a task, each anchor's scores of them as keys that sort from high to low score, then by id."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("vec_id")
        self.ids, self.labels, self.parts = np.asarray(rows["vec_id"]), np.asarray(rows["label"]), as_matrix(rows["parts"])

    def keys(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        width = min(self.parts.shape[1], vectors.shape[1])
        planes, order = bit_planes(self.parts[:, :width]), np.arange(len(self.ids))
        small = _integers_for(vectors, planes)
        for start in range(0, len(vectors), TOGETHER):
            table = subset_sums(vectors[start : start + TOGETHER, :width]).astype(small)
            found = [scores(table, planes[:, :, at : at + 2048]) for at in range(0, len(order), 2048)]
            for score in np.ascontiguousarray(np.concatenate(found).T):
                yield (-score.astype(np.int64) << 20) + order

    def rows(self, keys: np.ndarray) -> dict[str, np.ndarray]:
        return {"vec_id": self.ids[keys & 0xFFFFF], "score": -(keys >> 20)}


def _search(anchors: dict[str, np.ndarray], choose: Callable) -> Callable:
    """A ``mapInArrow`` function: what ``choose`` takes for each anchor from the candidates of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        whole = pa.Table.from_batches(held) if held else []
        for at in range(0, len(whole), 1 << 20):
            candidates = Ordered(whole.slice(at, 1 << 20))
            chosen = []
            for i, keys in enumerate(candidates.keys(anchors["parts"])):
                chosen += choose(i, candidates, keys)
                if chosen and (len(chosen) >= 4096 or i + 1 == len(anchors["vec_id"])):
                    yield pa.record_batch({name: np.concatenate([c[name] for c in chosen]) for name in chosen[0]})
                    chosen = []

    return run


def _positives(anchors: dict[str, np.ndarray], most: int) -> Callable:
    def choose(i: int, candidates: Ordered, keys: np.ndarray) -> list[dict[str, np.ndarray]]:
        anchor = anchors["vec_id"][i]
        best = np.sort(keys[(candidates.labels == anchors["label"][i]) & (candidates.ids != anchor)])[:most]
        return [{"anchor_id": np.full(len(best), anchor), **candidates.rows(best)}]

    return _search(anchors, choose)


def _negatives(anchors: dict[str, np.ndarray], pairs: dict[int, list], most: int, least: int, greatest: int) -> Callable:
    def choose(i: int, candidates: Ordered, keys: np.ndarray) -> list[dict[str, np.ndarray]]:
        anchor, chosen = anchors["vec_id"][i], []
        others = np.sort(keys[candidates.labels != anchors["label"][i]])
        falling = 100 * (others >> 20)
        for positive, score in pairs.get(anchor, ()):
            # The band is one run of the order, or none for a negative score.
            first, last = np.searchsorted(falling, [-greatest * score, 1 - least * score])
            best = others[first : max(first, min(last, first + most))]
            pair = {"anchor_id": np.full(len(best), anchor), "positive_id": np.full(len(best), positive)}
            chosen.append({**pair, **candidates.rows(best)})
        return chosen

    return _search(anchors, choose)


def _first(rows: DataFrame, most: int, *group: str) -> DataFrame:
    """The ``most`` highest scores of each group, numbered by ``rank``; ties by smaller id."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", place).filter(F.col("rank") <= most)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    vector: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    block: int = 8192,
    task_rows: int = 65_536,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    An anchor's positives are the ``positives`` highest-scored other vectors of its
    label. For each, the ``negatives`` highest-scored vectors of other labels
    follow whose score is within ``band``, in percent of the positive's; a pair
    without any has no row. Ties go to the smaller id. See :func:`whole_vectors`
    for rows that take no part; missing components of shorter vectors count as zero.

    ``block`` bounds the anchors that are broadcast at once, and ``task_rows`` the vectors that a task holds.
    """
    spark = embeddings.sparkSession
    rows = stored(whole_vectors(embeddings, vector, scale))
    count = rows.count()
    tasks = max(-(-count // task_rows), min(spark.sparkContext.defaultParallelism, count // 2048), 1)
    rows = stored(rows.repartition(tasks, "vec_id"))
    queries = ranked(rows.filter(is_anchor).withColumn("all", F.lit(0)), "all", "vec_id")
    path = shared_folder(spark)
    for start in range(0, max(queries.count(), 1), block):
        some = queries.filter(F.col("rank").between(start, start + block - 1)).select("vec_id", "label", "parts").toArrow()
        anchors = {"vec_id": np.asarray(some["vec_id"]), "label": np.asarray(some["label"]), "parts": as_matrix(some["parts"])}
        near = rows.mapInArrow(_positives(anchors, positives), "anchor_id bigint, vec_id bigint, score bigint")
        near = stored(_first(near, positives, "anchor_id"))
        pairs: dict[int, list] = {}
        for r in near.collect():
            pairs.setdefault(r.anchor_id, []).append((r.vec_id, r.score))
        schema = "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint"
        far = _first(rows.mapInArrow(_negatives(anchors, pairs, negatives, *band), schema), negatives, "anchor_id", "positive_id")
        scored = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        found = far.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(scored, ["anchor_id", "positive_id"])
        found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(path)
    return spark.read.parquet(path)
