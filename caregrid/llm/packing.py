"""Best-fit packing of documents into fixed-length training sequences.

Every task packs its own pieces best-fit. Sequences that are full or nearly so
are done; the others become items of the next round, where fewer tasks each see
the leftovers of many. Rounds end when one task has seen all leftovers or
another round would hardly save any.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.llm.storage import stored
from caregrid.llm.tokens import encoded


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number of each item, longest first into the fullest bin that holds it, and the bins' fill."""
    bins = np.empty(len(lengths), np.int64)
    fill: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when a bin with room r exists
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(fill)
            fill.append(0)
        bins[item] = chosen
        fill[chosen] += length
        left = room - length
        if left:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins, np.array(fill, np.int64)


def _pack_round(capacity: int, slack: int, window: int):
    def merge(fills: np.ndarray, items: pa.ListArray) -> tuple[np.ndarray, pa.ListArray]:
        bins, fill = best_fit(fills, capacity)
        order = np.argsort(bins, kind="stable")
        counts = np.bincount(bins, np.diff(np.asarray(items.offsets)), len(fill)).astype(np.int64)
        offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
        return fill, pa.ListArray.from_arrays(pa.array(offsets), items.take(pa.array(order)).flatten())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            fill, items = merge(np.asarray(table["fill"]).astype(np.int64), table["items"])
            return pa.record_batch({"fill": pa.array(fill.astype(np.int32)), "items": items})

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) >= window:
                bins = packed()
                done = np.asarray(bins["fill"]) >= capacity - slack
                rest = bins.filter(pa.array(~done))
                if rest.num_rows > window // 2:  # these sizes don't combine: hand them all on
                    yield bins
                    held = []
                else:
                    yield bins.filter(pa.array(done))
                    held = [rest]
        if sum(b.num_rows for b in held):
            yield packed()

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 2048, slack: int = 8, window: int = 200_000, fan_in: int = 8) -> DataFrame:
    """Put pieces (rows with a ``length`` from 1 to ``capacity``) into as few sequences as best-fit can.

    Returns the pieces with ``sequence_id`` and ``offset``; offsets leave no
    gaps. ``slack`` is the room that a finished sequence may keep, ``window``
    the most items that a task packs at once, ``fan_in`` how many tasks' leftovers meet.
    """
    item = F.struct(*pieces.columns)
    bins = pieces.select(F.col("length").cast("int").alias("fill"), F.array(item).alias("items"))
    schema = T.StructType([T.StructField("fill", T.IntegerType()), bins.schema["items"]])
    pack = _pack_round(capacity, slack, window)
    packed = stored(bins.mapInArrow(pack, schema))
    done, left = packed.filter(F.col("fill") >= capacity - slack), packed.filter(F.col("fill") < capacity - slack)
    tasks, waiting = max(1, packed.rdd.getNumPartitions()), left.count()
    while waiting > 1:
        tasks = max(1, -(-tasks // fan_in), -(-waiting // window))
        packed = stored(left.repartition(tasks).mapInArrow(pack, schema))
        done = done.union(packed.filter(F.col("fill") >= capacity - slack))
        left = packed.filter(F.col("fill") < capacity - slack)
        before, waiting = waiting, left.count()
        if tasks == 1 or (waiting > 0.99 * before and tasks <= -(-waiting // window)):
            break
    sequences = done.union(left).select(F.monotonically_increasing_id().alias("sequence_id"), "items")
    lengths = F.transform("items", lambda x: x["length"].cast("bigint"))
    starts = F.aggregate(
        lengths,
        F.array(F.lit(0).cast("bigint")),
        lambda ends, length: F.concat(ends, F.array(F.element_at(ends, -1) + length)),
    )
    placed = sequences.withColumn("starts", starts).select("sequence_id", F.explode(F.arrays_zip("items", "starts")).alias("at"))
    placed = placed.filter(F.col("at.items").isNotNull())
    return placed.select("at.items.*", "sequence_id", F.col("at.starts").alias("offset"))


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Cut every document's ids (with ``end_id`` appended) into pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are cut; the first piece takes the
    remainder. A null text is an empty one and still gives its end id.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
        ]
    )
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], ([], [], [], [])
            for row, ids in enumerate(encoded(tokenizer, batch["text"])):
                ids += end
                count = len(ids) // 4
                cuts = [0, *range(count % capacity or capacity, count + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append(row)
                    for column, value in zip(out, (piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])), strict=True):
                        column.append(value)
            columns = [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(out[0], pa.int32()), *(pa.array(x, pa.int64()) for x in out[1:])]
            yield pa.record_batch(columns, names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``. Repeated rows are packed as
    often as they occur; other columns are ignored; no rows give no rows.
    """
    return pack_pieces(token_pieces(docs, tokenizer, end_id, capacity), capacity)
