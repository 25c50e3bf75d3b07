"""Language identification with bit-sliced n-gram filters.

One Bloom filter per language, stored bit-sliced: each slot of a table holds
one bit for each of 64 languages, so one lookup answers for all of them. A
text's n-grams are looked up, hits are counted per language, and each count is
corrected by the false-positive rate of that language's filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.llm.storage import stored

UNDETERMINED = "und"
GRAM = 5
#: Fineness of the sample's cut by text hash.
HASHES = 10**12
#: Odd multipliers that spread an n-gram's bytes over the filter's slots.
SPREAD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All 5-byte n-grams of the lower-cased texts, end to end, and how many each text has."""
    data = [b" " + text.lower().encode() + b"    " for text in texts]
    ends = np.cumsum([len(x) for x in data])
    flat = np.frombuffer(b"".join(data) + b"    ", np.uint8).astype(np.uint64)
    grams = flat[:-4].copy()
    for i in range(1, GRAM):
        grams |= flat[i : i + len(grams)] << np.uint64(8 * i)
    return grams, np.diff(ends, prepend=0)


def _slots(grams: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    for factor in SPREAD:
        yield (grams * np.uint64(factor)) >> np.uint64(64 - bits)


@dataclass
class LanguageFilter:
    """``table[i // 64, slot]`` has bit ``i % 64`` set if an n-gram of ``languages[i]`` uses the slot."""

    languages: list[str]
    table: np.ndarray
    bits: int
    false_positives: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The best language of each whole text and its corrected share of known n-grams among all languages'."""
        found, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        known = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        if not known or not self.languages:
            return found, scores
        grams, counts = _grams([texts[i] for i in known])
        first, second = _slots(grams, self.bits)
        starts, hits = np.cumsum(counts) - counts, []
        for number in range(len(self.languages)):
            if number % 64 == 0:
                masks = self.table[number // 64, first] & self.table[number // 64, second]
            hits.append(np.add.reduceat((masks >> np.uint64(number % 64)) & np.uint64(1), starts))
        hits = np.stack(hits, 1)
        rate = self.false_positives
        true = np.clip((hits / counts[:, None] - rate) / (1 - rate), 1e-9, 1)
        best = true.argmax(1)
        share = true.max(1) / true.sum(1)
        for i, b, score in zip(known, best.tolist(), share.tolist(), strict=True):
            found[i], scores[i] = self.languages[b], float(score)
        return found, scores


def learn_languages(labelled: DataFrame, per_language: int = 2000, grams_per_language: int = 50_000, bits: int = 22) -> LanguageFilter:
    """Build the filter from ``text`` and ``lang`` of labelled documents.

    The sample takes the ``per_language`` documents of each language whose text
    hashes smallest; of their n-grams the ``grams_per_language`` most frequent
    are kept. The filter takes 32 MB for every 64 languages at the default ``bits``.
    Null texts and languages are left out.
    """
    rows = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.select("lang", "text", F.xxhash64("text").alias("by"))
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").collect()
    languages = [r["lang"] for r in sizes]
    # A cut by hash keeps the aimed number on average; no window has to sort a language's documents.
    cuts = [(r["lang"], min(HASHES, HASHES * per_language // r["n"])) for r in sizes]
    cuts = labelled.sparkSession.createDataFrame(cuts, "lang string, cut bigint")
    chosen = rows.join(F.broadcast(cuts), "lang").filter(F.pmod("by", F.lit(HASHES)) < F.col("cut")).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, times = np.unique(_grams(texts.tolist())[0], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": times})

    grams = chosen.mapInPandas(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = stored(grams.withColumn("place", place).filter(F.col("place") <= grams_per_language).select("lang", "gram"))
    table, rates = np.zeros((-(-len(languages) // 64), 1 << bits), np.uint64), []
    for number, lang in enumerate(languages):
        own, bit = table[number // 64], np.uint64(number % 64)
        kept = top.filter(F.col("lang") == lang).select("gram").toPandas()
        for slots in _slots(kept["gram"].to_numpy(np.int64).view(np.uint64), bits):
            own[slots] |= np.uint64(1) << bit
        rates.append(float(((own >> bit) & np.uint64(1)).mean()) ** len(SPREAD))
    return LanguageFilter(languages, table, bits, np.array(rates))


def language_of(text: Column | str, model: DataFrame | LanguageFilter, docs: DataFrame) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for a text column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, scores, some, held = [], [], [], 0
            for text in texts:
                some.append(text.as_py())
                held += len(some[-1] or "")
                if held > 1_000_000:
                    for out, more in zip((found, scores), shared.value.predict(some), strict=True):
                        out += more
                    some, held = [], 0
            for out, more in zip((found, scores), shared.value.predict(some), strict=True):
                out += more
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])
            # Python workers live on between tasks and would keep it.
            pa.default_memory_pool().release_unused()

    return predict(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: one in four, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageFilter | None = None) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document.

    Without ``model``, it is learned from the documents that are not held out.
    A null text or one without a letter gives ``und`` and score 0, as does every
    text when nothing could be learned. Predictions use the text alone.
    """
    model = model or learn_languages(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of("text", model, docs).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_identified(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """The documents, unchanged, whose language can be told with at least ``least_score``."""
    model = learn_languages(docs.filter(~held_out()))
    found = language_of("text", model, docs)
    return docs.filter((found["lang"] != UNDETERMINED) & (found["score"] >= least_score))
