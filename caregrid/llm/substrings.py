"""Removal of word passages that occur more than once in a corpus.

A passage of ``window`` words is repeated if the same words start anywhere else.
Comparing all passages would move the corpus many times over, so a first pass
finds where repeats can be at all. Each window names an anchor, the short word
group inside it with the smallest hash: equal windows have equal anchors, and one
anchor serves many neighbouring windows, a segment. Only windows whose anchor
occurs twice are then counted exactly, by hash: first whole segments, which
copies of a passage share, then the windows of segments that occur once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.llm.storage import stored
from caregrid.llm.tokens import by_bytes

ANCHOR = 8
#: An odd base and its inverse modulo 2**64 turn running sums into hashes of any stretch.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BYTE_VALUES = np.frombuffer(b"".join(hashlib.blake2b(bytes([b]), digest_size=8).digest() for b in range(256)), "<u8")
SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of unsigned 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for every pair of ends."""
    with np.errstate(over="ignore"):
        up = np.cumprod(np.full(len(values), BASE, np.uint64))
        down = np.cumprod(np.full(len(values), INVERSE, np.uint64))
        sums = np.append(np.uint64(0), np.cumsum(values * up))
        return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(texts: list[str], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all windows of the texts: text number, word number, window hash and the place of its anchor; and anchor hashes by place."""
    flat = np.frombuffer(b"".join(text.encode() + b" " for text in texts), np.uint8)
    inside = np.concatenate([[False], ~SPACE[flat], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    bounds = np.cumsum([len(text.encode()) + 1 for text in texts])
    owner = np.searchsorted(bounds, starts, "right")
    nothing = np.empty(0, np.int64)
    if len(starts) < window:
        return nothing, nothing, nothing, nothing, nothing
    words = stretch_hashes(BYTE_VALUES[flat], starts, ends)
    at = np.arange(len(words) - window + 1)
    whole = owner[at] == owner[at + window - 1]
    places = np.arange(len(words) - ANCHOR + 1)
    anchors = stretch_hashes(words, places, places + ANCHOR)
    best = at + np.lib.stride_tricks.sliding_window_view(anchors, window - ANCHOR + 1).argmin(1)
    first_word = np.searchsorted(owner, np.arange(len(texts)))
    at, best = at[whole], best[whole]
    hashes = stretch_hashes(words, at, at + window).view(np.int64)
    return owner[at], at - first_word[owner[at]], hashes, best, anchors.view(np.int64)


def _batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    for batch in batches:
        start = 0
        for texts in by_bytes(text.as_py() or "" for text in batch["text"]):
            yield batch.slice(start, len(texts)), *window_hashes(texts, window)
            start += len(texts)


def _possible_anchors(docs: DataFrame, window: int, filter_bits: int) -> np.ndarray:
    """A Bloom filter of all anchors that occur at more than one place; its size is fixed, whatever the corpus."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, _, best, hashes in _batches(batches, window):
            yield pa.record_batch({"anchor": hashes[np.unique(best)]})

    repeated = docs.select("text").mapInArrow(anchors, "anchor bigint").groupBy("anchor").count().filter("count > 1")
    slot = F.shiftrightunsigned("anchor", 64 - filter_bits)
    words = repeated.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(anchor, {64 - filter_bits}) & 63 AS INT))")).alias("bits"))
    table = np.zeros(1 << filter_bits - 6, np.int64)
    found = words.toPandas()
    table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return table


def repeated_windows(docs: DataFrame, window: int = 35, filter_bits: int = 26) -> DataFrame:
    """First word numbers (``starts``) of all repeated windows per ``doc_id`` and ``text_hash``."""
    table = docs.sparkSession.sparkContext.broadcast(_possible_anchors(docs, window, filter_bits))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, owner, at, hashes, best, anchors in _batches(batches, window):
            slot = anchors[best].view(np.uint64) >> np.uint64(64 - filter_bits)
            known = (table.value[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)).astype(np.int64)) & 1 == 1
            # Neighbouring windows with one anchor travel as one row: where the first starts, and their hashes.
            owner, at, hashes, best = owner[known], at[known], hashes[known], best[known]
            cut = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(best, prepend=-1) != 0))
            for a in range(0, len(cut), 50_000):
                some = cut[a : a + 50_000]
                end = cut[a + 50_000] if a + 50_000 < len(cut) else len(at)
                row = pa.array(owner[some])
                runs = pa.ListArray.from_arrays(pa.array(np.append(some, end) - some[0], pa.int32()), pa.array(hashes[some[0] : end]))
                yield pa.record_batch({"doc_id": rows["doc_id"].take(row), "text_hash": rows["text_hash"].take(row), "start": pa.array(at[some], pa.int32()), "hashes": runs})

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Read twice, because computing the rows again is cheaper than the disk that they would take.
    segments = texts.mapInArrow(windows, f"doc_id {kind}, text_hash bigint, start int, hashes array<bigint>")
    # Inside a shared passage all its copies have equal segments: each is counted and searched once.
    counted = stored(segments.groupBy("hashes").agg(F.count(F.lit(1)).alias("n")))
    windows_of = counted.select(F.explode("hashes").alias("hash"), "n").groupBy("hash")
    repeated = stored(windows_of.agg(F.sum("n").alias("n")).filter("n > 1").select("hash"))
    segment = F.xxhash64("hashes").alias("segment")
    whole = counted.filter("n > 1").select(segment, F.sequence(F.lit(0), F.size("hashes") - 1).alias("places"))
    single = counted.filter("n = 1").select(segment, F.posexplode("hashes").alias("place", "hash"))
    partly = single.join(repeated, "hash").groupBy("segment").agg(F.collect_list("place").alias("places"))
    found = segments.select("doc_id", "text_hash", "start", segment).join(whole.union(partly), "segment")
    starts = F.transform("places", lambda place: place + F.col("start"))
    return found.groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list(starts)).alias("starts"))


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words (joined by one space) of every document.

    Removes each word covered by a window of words that also starts anywhere
    else in the corpus, the same document included. Words end at ASCII white
    space and are compared unchanged. Null and empty texts keep nothing.
    """
    starts = repeated_windows(docs, window)
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), "text")
    joined = texts.join(starts, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                counts, removed, kept = [], [], []
                for text, found in zip(batch["text"], batch["starts"], strict=True):
                    words = (text.as_py() or "").encode().split()
                    change = np.zeros(len(words) + 1, np.int64)
                    if found.is_valid:
                        at = np.asarray(found.values)
                        np.add.at(change, at, 1)
                        np.add.at(change, at + window, -1)
                    covered = np.cumsum(change)[:-1] > 0
                    counts.append(len(words))
                    removed.append(int(covered.sum()))
                    kept.append(b" ".join([w for w, gone in zip(words, covered.tolist(), strict=True) if not gone]).decode())
                yield pa.record_batch({"doc_id": batch["id"], "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("id", "text", "starts").mapInArrow(cut, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string")
