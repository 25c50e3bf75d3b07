"""Token ids in ORC files, in document order.

The files keep ids in integer run-length encoded columns, with row indexes and
a Bloom filter on ``doc_id``: readers take stripes in parallel and skip those
whose metadata rule a document out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from caregrid.llm.tokens import encoded

ORC_OPTIONS = {
    "compression": "lz4",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "2000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, partitions: int | None = None) -> None:
    """Encode every whole text, append ``end_id``, and write the ids to ORC files in ascending ``doc_id`` order.

    A null text is an empty one. Null ids come first; rows with equal ids are
    ordered by their text's hash. File parts follow each other in document
    order: ``part`` numbers them and ``part_start`` counts the ids before a
    document in its part. ``path`` must be new.
    """
    by_id_type = docs.schema["doc_id"].dataType
    schema = T.StructType(
        [
            T.StructField("doc_id", by_id_type),
            T.StructField("part", T.IntegerType()),
            T.StructField("part_start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
        ]
    )
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                ids = [x + end for x in encoded(tokenizer, batch["text"])]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.cumsum(counts)
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "part": pa.array(np.full(len(ids), part, np.int32)),
                        "part_start": pa.array(before + ends - counts),
                        "n_tokens": pa.array(counts),
                        "ids": pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), flat),
                    }
                )
                before += int(ends[-1])

    order = ["doc_id", "tie"]
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ranged = texts.repartitionByRange(partitions, *order) if partitions else texts.repartitionByRange(*order)
    ranged.sortWithinPartitions(*order).mapInArrow(encode, schema).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``, the number of ids of all documents before each.

    Filters on ``doc_id`` reach the files' indexes; ``ids`` is read only if selected.
    """
    tokens = spark.read.orc(path)
    # One row per file part, so the running total and the broadcast stay as small as the list of files.
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    running = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("in_part").over(running), F.lit(0)).alias("part_offset"))
    joined = tokens.join(F.broadcast(offsets), "part")
    return joined.select("doc_id", (F.col("part_offset") + F.col("part_start")).alias("start"), "n_tokens", "ids")


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    flat, ends = memoryview(np.asarray(ids.values).astype("<i4", copy=False)).cast("B"), np.asarray(ids.offsets).tolist()
    return pa.array([zlib.crc32(flat[4 * a : 4 * b]) for a, b in zip(ends, ends[1:], strict=False)], pa.int64())
