"""Near-duplicate documents by SimHash, found with a Gray-order hierarchical index.

Distinct fingerprints are sorted by their rank in the reflected Gray code, so
neighbours share most of their leading bits, and cut into segments. The bits
that all members of a segment share form the segment's mask and pattern: a
fingerprint goes only to segments from which its masked bits differ little
enough. Inside a segment the same test prunes whole blocks of members before any
member is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.llm.components import connected_components
from caregrid.llm.storage import stored

BITS = np.arange(64, dtype=np.uint64)
LEADING = np.int64(-(2**32))


def fingerprint_of(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(last)]
    counts = np.zeros(64, np.int64)
    for start in range(0, last, 65_536):
        some = np.array(hashes[start : start + 65_536], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(((2 * counts > last).astype(np.uint64) << BITS).sum())


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fp``, the 64-bit SimHash (as a signed bigint) of every document's whole text.

    Only A-Z are lower-cased; words end at ASCII white space; a text with fewer
    words than a shingle is one shingle; a text without words, or null, gives zero.
    """

    @F.arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [fingerprint_of((text.as_py() or "").encode(), shingle) for text in texts]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint("text").alias("fp"))


def gray_rank(fp: str) -> F.Column:
    """Rank of a fingerprint in the reflected Gray code, as a bigint in unsigned order."""
    rank = F.col(fp)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return rank.bitwiseXOR(F.lit(-(2**63)))


def _blocks(members: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, shared-bit mask and pattern of consecutive blocks of ``size`` members."""
    starts = np.arange(0, len(members), size)
    every, some = np.bitwise_and.reduceat(members, starts), np.bitwise_or.reduceat(members, starts)
    return starts, ~(every ^ some), every


def _differing(bits: np.ndarray) -> np.ndarray:
    """Number of set bits; signed integers would count those of their absolute value."""
    return np.bitwise_count(bits.view(np.uint64))


def _links_in_segment(members: np.ndarray, probes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For probes and sorted members at most ``bits`` apart, links that connect the same fingerprints as all such pairs.

    Levels of blocks of 1024, 32 and 1 members are tested in turn; only
    survivors of a level reach the next.
    """
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    levels = [_blocks(members, size) for size in (1024, 32, 1)]
    for at in range(0, len(probes), 4096):
        some = probes[at : at + 4096]
        starts, mask, pattern = levels[0]
        who, block = np.nonzero(_differing((some[:, None] ^ pattern) & mask) <= bits)
        for (_, mask, pattern), ratio in zip(levels[1:], (32, 32), strict=True):
            for_each = np.arange(ratio)
            child = (block[:, None] * ratio + for_each).ravel()
            who = np.repeat(who, ratio)[child < len(mask)]
            child = child[child < len(mask)]
            near = _differing((some[who] ^ pattern[child]) & mask[child]) <= bits
            who, block = who[near], child[near]
        a, b = some[who], members[block]
        for x, y in zip(a[a != b].tolist(), b[a != b].tolist(), strict=True):
            x, y = root(x), root(y)
            if x != y:
                parent[max(x, y)] = min(x, y)
    nodes = [x for x in parent if parent[x] != x]
    return np.array(nodes, np.int64), np.array([root(x) for x in nodes], np.int64)


def _half_turn(fp: str) -> F.Column:
    return F.shiftleft(fp, 32).bitwiseOR(F.shiftrightunsigned(fp, 32))


def near_fingerprints(distinct: DataFrame, bits: int, segment_rows: int = 8192, most_segments: int = 16_384) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints ``fp`` at most ``bits`` apart.

    Two such fingerprints differ in at most half of those bits in one of their
    halves. So there are two indexes, one sorted by either half first, and a
    fingerprint need only go to segments that near in the leading half.

    ``segment_rows`` is the aimed size of a segment. There are never more than
    ``most_segments``, which bounds the broadcast list of their masks.
    """
    segments = min(most_segments, max(1, -(-distinct.count() // segment_rows)))
    turned = distinct.select(_half_turn("fp").alias("fp"))
    links = _near_by_leading_half(turned, bits, segments).select(_half_turn("a").alias("a"), _half_turn("b").alias("b"))
    return links.union(_near_by_leading_half(distinct, bits, segments))


def _near_by_leading_half(distinct: DataFrame, bits: int, segments: int) -> DataFrame:
    spark = distinct.sparkSession
    ranked = distinct.select("fp", gray_rank("fp").alias("rank"))
    members = stored(ranked.repartitionByRange(segments, "rank").select("fp", F.spark_partition_id().alias("segment")))
    roots = members.groupBy("segment").agg(F.bit_and("fp").alias("every"), F.bit_or("fp").alias("some"))
    roots = roots.toPandas()
    numbers, every = roots["segment"].to_numpy(np.int32), roots["every"].to_numpy(np.int64)
    mask = ~(every ^ roots["some"].to_numpy(np.int64))
    index = spark.sparkContext.broadcast((numbers, mask, every))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, mask, pattern = index.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                fp, own = (np.asarray(batch[c][at : at + 1024]) for c in ("fp", "segment"))
                apart = (fp[:, None] ^ pattern) & mask
                near = (_differing(apart) <= bits) & (_differing(apart & LEADING) <= bits // 2)
                # A pair in two segments is found once, from the side of the later segment.
                who, to = np.nonzero(near & (numbers <= own[:, None]))
                yield pa.record_batch({"segment": numbers[to], "fp": fp[who], "member": numbers[to] == own[who]})

    def link(group: pd.DataFrame) -> pd.DataFrame:
        fp = group["fp"].to_numpy(np.int64)
        members = fp[group["member"].to_numpy(bool)]
        rank = members.view(np.uint64)
        for shift in (1, 2, 4, 8, 16, 32):
            rank = rank ^ (rank >> np.uint64(shift))
        a, b = _links_in_segment(members[np.argsort(rank)], fp, bits)
        return pd.DataFrame({"a": a, "b": b})

    routed = members.mapInArrow(route, "segment int, fp bigint, member boolean")
    return routed.groupBy("segment").applyInPandas(link, "a bigint, b bigint")


def _grouped(docs: DataFrame, shingle: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """All documents' fingerprints, and per fingerprint its group's smallest ``doc_id`` and first document (``keep``)."""
    found = stored(fingerprints(docs, shingle))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    classes = stored(found.groupBy("fp").agg(F.min("doc_id").alias("first"), F.min(place).alias("place")))
    groups = connected_components(near_fingerprints(classes, bits))
    linked = classes.join(groups, classes["fp"] == groups["node"], "left").select("fp", "first", "place", F.coalesce("root", "fp").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"), F.min("place").alias("keep"))
    return found, linked.select("fp", "root").join(smallest, "root")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Equal
    fingerprints count once, so copies are never paired. Repeated rows keep
    their number; a null ``doc_id`` never names a component unless all its ids are null.
    """
    found, classes = _grouped(docs, shingle, bits)
    return found.join(classes.select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """One document, unchanged, of each group of near-duplicates: the one with the smallest ``doc_id``, then text hash."""
    _, classes = _grouped(docs, shingle, bits)
    keep = classes.select("keep.*").distinct().select(F.col("doc_id").alias("id"), "text_hash")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("hash"))
    kept = rows.join(keep, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash")), "left_semi")
    return kept.dropDuplicates(["doc_id", "hash"]).select("row.*")
