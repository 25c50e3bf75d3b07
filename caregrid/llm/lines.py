"""Fuzzy line deduplication across a corpus.

Lines are normalised. Different lines that are alike enough always share one of
their rarest runs of consecutive words, because few edits can't break all of
them. Runs are dealt by hash, many to a row, so lines that share one meet. If the
run stands at places that so few edits can't have moved it between, the lines don't
match there; the edit similarity of the others is verified. Of every connected
group of lines only the first occurrence stays.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.llm.components import connected_components
from caregrid.llm.storage import stored
from caregrid.llm.substrings import BASE, mixed, stretch_hashes
from caregrid.llm.tokens import by_bytes

PLACE = ("doc_id", "text_hash", "line_no")
#: Keeps products such as 0.2 * 5 from falling just under the whole number they stand for.
TINY = 1e-9
#: Entries of the table of how common runs are. It only sets their order, so runs may share an entry.
BUCKETS = 1 << 20
#: Bits of a run's hash that tell runs apart, and how many of them a row's part number stands for.
RUN_BITS, PART_BITS = 36, 4
#: Lines ordered at once, so that a line's number, a rank and a run's hash fit in 64 bits.
BLOCK = 1 << 20
#: Runs counted for each part that the rare ones are dealt to.
RUNS_A_PART = 1 << 20
#: Rows of runs on their way to the part where lines that share one meet.
DEALT = pa.schema({"part": pa.int32(), "runs": pa.binary(), "ids": pa.binary(), "places": pa.binary()})
#: What comes of lines that share a run: pairs of a small set, pairs with the first line of a large one, and its members.
PAIR, HEAD, MEMBER = 0, 1, 2
MET = pa.schema({"kind": pa.int8(), "a": pa.int64(), "b": pa.int64(), "n": pa.int32()})
#: Sets of up to so many lines are compared pair by pair.
FEW = 32
#: The place of a run that a line has twice, or that is too far from an end: it may be anywhere.
ANYWHERE = -1
#: The most runs of a line whose places are told apart.
PLACES = 1 << 15


@lru_cache(maxsize=1)
def _characters() -> np.ndarray:
    """A random number for every letter and digit, 0 for all other characters."""
    known = np.array([unicodedata.category(chr(c))[0] in "LN" for c in range(0x110000)])
    return np.where(known, mixed(np.arange(1, 0x110001, dtype=np.uint64)), np.uint64(0))


class Lines:
    """The lines of some texts that have a word, where words are lower-case letters and digits.

    ``owner`` and ``number`` place a line, ``ids`` names its words, which are
    ``words[first:first + size]``.
    """

    def __init__(self, texts: list[str]):
        codes = np.frombuffer("\n".join(texts).lower().encode("utf-32-le"), np.uint32)
        values = _characters()[codes]
        inside = np.concatenate([[False], values != 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        self.words = stretch_hashes(values, starts, ends)
        bounds = np.concatenate([[0], np.searchsorted(starts, np.flatnonzero(codes == 10)), [len(starts)]])
        held = np.array([text.count("\n") + 1 for text in texts])
        some = np.flatnonzero(np.diff(bounds))
        self.owner = np.repeat(np.arange(len(texts)), held)[some]
        self.number = some - (np.cumsum(held) - held)[self.owner]
        self.first, self.size = bounds[some], np.diff(bounds)[some]
        self.ids = stretch_hashes(self.words, self.first, self.first + self.size).view(np.int64)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all single words, or of all pairs of neighbours, where both ends count as a neighbour; and runs per line."""
        if size == 1:
            return self.words, self.size
        ended = np.insert(self.words, np.append(self.first, len(self.words)), np.uint64(0))
        return mixed(ended[:-1] * np.uint64(3) + ended[1:]), self.size + 1


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Lines]]:
    """Rows and their lines, a bounded number of characters at a time."""
    for batch in batches:
        start = 0
        for texts in by_bytes((text.as_py() or "" for text in batch["text"]), 400_000):
            yield batch.slice(start, len(texts)), Lines(texts)
            start += len(texts)
        # Python workers live on between tasks and would keep it.
        pa.default_memory_pool().release_unused()


def _lines(docs: DataFrame) -> DataFrame:
    """Place and ``line``, the hash of its words, of every line that has a word."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, lines in _batches(batches):
            of = pa.array(lines.owner)
            yield pa.record_batch([rows["doc_id"].take(of), rows["text_hash"].take(of), pa.array(lines.number, pa.int32()), pa.array(lines.ids)], [*PLACE, "line"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(places, f"doc_id {kind}, text_hash bigint, line_no int, line bigint")


def _how_common(docs: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """Ranks of runs from 0 (rare) to 127, a table of fixed size by their last bits, and the number of all runs."""
    slices = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for _, lines in _batches(batches):
            counts += np.bincount((lines.runs(size)[0] & np.uint64(BUCKETS - 1)).view(np.int64), minlength=BUCKETS)
        yield pa.record_batch({"slice": pa.array(range(slices), pa.int32()), "counts": pa.array([c.tobytes() for c in np.split(counts, slices)])})

    def add(tables: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in tables["counts"])
        ranks = np.minimum(4 * np.log2(total + 1), 127).astype(np.uint8)
        return pa.table({"slice": tables["slice"][:1], "ranks": pa.array([ranks.tobytes()]), "n": [int(total.sum())]})

    counted = docs.select("text").mapInArrow(count, "slice int, counts binary")
    found = sorted(counted.groupBy("slice").applyInArrow(add, "slice int, ranks binary, n bigint").collect())
    return np.frombuffer(b"".join(r.ranks for r in found) or bytes(BUCKETS), np.uint8), sum(r.n for r in found)


def _rare_runs(lines: Lines, ranks: np.ndarray, size: int, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of which two lines that are alike share at least ``size``, the lines that hold them, and where.

    A place is the number of runs before it, times 65536, and of those after it.

    An edit breaks at most ``size`` runs, so at most ``size * (1 - similarity)``
    runs a word are missing from a line's match. With all runs in one order, that
    many and ``size`` more hold the first ``size`` that both lines have. The order
    puts rare runs first, so that few unlike lines meet. The second time that a
    line has a run counts as another run; as edits may remove either, both may be anywhere.
    """
    unlike = 1 - similarity
    runs, held = lines.runs(size)
    ends = np.cumsum(held)
    order = ranks[(runs & np.uint64(BUCKETS - 1)).view(np.int64)].astype(np.uint64) << np.uint64(RUN_BITS) | runs >> np.uint64(64 - RUN_BITS)
    # Shorter lines can't lose or gain a word and stay alike. Copies have the same runs.
    wanted = np.zeros(len(held), bool)
    wanted[np.unique(lines.ids, return_index=True)[1]] = True
    most = np.where(wanted & (lines.size * unlike >= similarity - TINY), np.floor(lines.size * size * unlike + TINY).astype(np.int64) + size, 0)
    for at in range(0, len(held), BLOCK):
        some = held[at : at + BLOCK]
        line = np.repeat(np.arange(len(some)), some)
        start = ends[at] - held[at]
        ordered = line.astype(np.uint64) << np.uint64(RUN_BITS + 7) | order[start : start + len(line)]
        at_place = np.argsort(ordered, kind="stable")
        ordered = ordered[at_place]
        every = np.arange(len(line))
        first = np.cumsum(some) - some
        chosen = np.flatnonzero(every - first[line] < most[at : at + BLOCK][line])
        new = np.append(True, ordered[1:] != ordered[:-1])
        again = every - np.maximum.accumulate(np.where(new, every, 0))
        run = ordered[chosen] + again[chosen].astype(np.uint64) * np.uint64(BASE)
        of = line[chosen]
        before = at_place[chosen] - first[of]
        anywhere = ~(new & np.append(new[1:], True))[chosen] | (some[of] > PLACES)
        places = np.where(anywhere, ANYWHERE, before << 16 | (some[of] - 1 - before)).astype(np.int32)
        yield run & np.uint64((1 << RUN_BITS) - 1), lines.ids[at : at + BLOCK][of], places


def _in_reach(one: np.ndarray, other: np.ndarray, similarity: float) -> np.ndarray:
    """Whether a run can stand at both places of two lines that are alike: each word that moves it from either end is an edit."""
    before, after = one >> 16, one & 0xFFFF
    before_b, after_b = other >> 16, other & 0xFFFF
    moved = np.abs(before - before_b) + np.abs(after - after_b)
    longer = np.maximum(before + after, before_b + after_b) + 1
    return (one == ANYWHERE) | (other == ANYWHERE) | (moved <= (1 - similarity) * longer + TINY)


def _reaches(one: str, other: str, similarity: float) -> Column:
    """:func:`_in_reach` of two columns."""
    before, after = F.shiftright(one, 16), F.col(one).bitwiseAND(0xFFFF)
    before_b, after_b = F.shiftright(other, 16), F.col(other).bitwiseAND(0xFFFF)
    moved = F.abs(before - before_b) + F.abs(after - after_b)
    longer = F.greatest(before + after, before_b + after_b) + 1
    return (F.col(one) == ANYWHERE) | (F.col(other) == ANYWHERE) | (moved <= (1 - similarity) * longer + TINY)


def _met(runs: np.ndarray, ids: np.ndarray, places: np.ndarray, similarity: float) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Kind, ``a``, ``b`` and ``n`` of what lines that share a run give: pairs within reach, or a set's number, its lines and their places."""
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    # Most runs are found once, and only the others need more order.
    order = order[(np.append(False, same) | np.append(same, False))[: len(order)]]
    order = order[np.lexsort((ids[order], places[order], runs[order]))]
    runs, ids, places = runs[order], ids[order], places[order]
    # Copies of a line meet at equal places.
    fresh = np.append(True, (runs[1:] != runs[:-1]) | (ids[1:] != ids[:-1]))[: len(runs)]
    runs, ids, places = runs[fresh], ids[fresh], places[fresh]
    every = np.arange(len(runs))
    new = np.append(True, runs[1:] != runs[:-1])[: len(runs)]
    head = np.maximum.accumulate(np.where(new, every, 0))
    held = np.bincount(head, minlength=len(runs))[head]

    def near(kind: int, a: np.ndarray, b: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        close = (ids[a] != ids[b]) & _in_reach(places[a], places[b], similarity)
        a, b = ids[a[close]], ids[b[close]]
        return kind, np.minimum(a, b), np.maximum(a, b), np.ones(len(a), np.int32)

    few = every[held <= FEW]
    for apart in range(1, FEW):
        few = few[few - head[few] + apart < held[few]]
        yield near(PAIR, few, few + apart)
    # Variants of one line mostly have a run at one place, so they are compared with the first line that has it there.
    many = every[held > FEW]
    there = np.maximum.accumulate(np.where(new | np.append(True, places[1:] != places[:-1])[: len(runs)], every, 0))
    yield near(HEAD, there[many], many)
    yield near(HEAD, head[many], many)
    rest = many[many != head[many]]
    yield MEMBER, runs[rest].astype(np.int64), ids[rest], places[rest]


def _sharing(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """What lines that share rare runs give, as rows of ``MET``; see :func:`_met`."""
    ranks, n = _how_common(docs, size)
    table = docs.sparkSession.sparkContext.broadcast(ranks)
    parts = (1 << PART_BITS) * (1 + (n // RUNS_A_PART >> PART_BITS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lines in _batches(batches):
            for runs, *held in _rare_runs(lines, table.value, size, similarity):
                part = (runs % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                columns = [column[order] for column in ((runs >> np.uint64(PART_BITS)).astype(np.uint32), *held)]
                ends = np.cumsum(np.bincount(part, minlength=parts))
                some = np.flatnonzero(np.diff(ends, prepend=0))
                cuts = [slice(ends[p - 1] if p else 0, ends[p]) for p in some]
                yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *(pa.array([c[cut].tobytes() for cut in cuts]) for c in columns)], schema=DEALT)

    def meet(dealt: pa.Table) -> pa.Table:
        columns = [np.frombuffer(b"".join(dealt[name].to_pylist()), kind) for name, kind in (("runs", np.uint32), ("ids", np.int64), ("places", np.int32))]
        # Parts differ in the last bits of their runs.
        number = np.int64(dealt["part"][0].as_py()) << 32
        found = [pa.record_batch([pa.array(np.full(len(a), kind, np.int8)), a + number * (kind == MEMBER), b, n], schema=MET) for kind, a, b, n in _met(*columns, similarity)]
        return pa.Table.from_batches(found, MET)

    dealt = docs.select("text").mapInArrow(deal, "part int, runs binary, ids binary, places binary")
    return dealt.groupBy("part").applyInArrow(meet, "kind tinyint, a bigint, b bigint, n int")


def _near(met: DataFrame, runs: int) -> DataFrame:
    """Pairs of lines of small sets that share enough ``runs``, and of a line and the first ones of a large set."""
    pairs = met.filter(F.col("kind") != MEMBER).groupBy("a", "b").agg(F.sum("n").alias("n"), F.max("kind").alias("kind"))
    return pairs.filter((F.col("n") >= runs) | (F.col("kind") == HEAD)).select("a", "b")


def _near_elsewhere(met: DataFrame, groups: DataFrame, runs: int, similarity: float) -> DataFrame:
    """Pairs of lines of large sets that share enough ``runs`` and that ``groups`` (``node``, ``root``) does not connect yet."""
    members = met.filter(F.col("kind") == MEMBER).select(F.col("a").alias("key"), F.col("b").alias("line"), F.col("n").alias("place"))
    rooted = members.join(groups, F.col("line") == F.col("node"), "left")
    rooted = stored(rooted.select("key", "line", "place", F.coalesce("root", "line").alias("root")))
    # Only sets with lines of several groups can connect anything else.
    several = rooted.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least != most").select("key")
    left = rooted.join(several, "key")
    right = rooted.select(F.col("key").alias("key_b"), F.col("line").alias("b"), F.col("place").alias("place_b"), F.col("root").alias("root_b"))
    apart = (F.col("key") == F.col("key_b")) & (F.col("line") < F.col("b")) & (F.col("root") != F.col("root_b"))
    pairs = left.join(right, apart & _reaches("place", "place_b", similarity)).select(F.col("line").alias("a"), "b", F.lit(1).alias("n"), F.lit(True).alias("large"))
    both = pairs.union(met.filter(F.col("kind") == PAIR).select("a", "b", "n", F.lit(False))).groupBy("a", "b")
    return both.agg(F.sum("n").alias("n"), F.max("large").alias("large")).filter(F.col("large") & (F.col("n") >= runs)).select("a", "b")


def _letters(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``letters`` of every wanted ``line``: one of 53248 per word, so that edit distance counts words and long lines stay cheap."""

    def letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lines in _batches(batches):
            ids, at = np.unique(lines.ids, return_index=True)
            flat = (lines.words % np.uint64(0xD000) + np.uint64(0x800)).astype(">u2")
            found = [flat[a:b].tobytes() for a, b in zip(lines.first[at], lines.first[at] + lines.size[at], strict=True)]
            yield pa.record_batch({"line": ids, "letters": pa.array(found, pa.binary())})

    found = docs.select("text").mapInArrow(letters, "line bigint, letters binary").join(wanted, "line", "left_semi")
    return stored(found.dropDuplicates(["line"]).select("line", F.decode("letters", "UTF-16BE").alias("letters")))


def _verified(pairs: DataFrame, letters: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose word-wise edit similarity is at least ``similarity``."""
    both = pairs.join(letters.select(F.col("line").alias("a"), F.col("letters").alias("x")), "a")
    both = both.join(letters.select(F.col("line").alias("b"), F.col("letters").alias("y")), "b")
    # With a limit the distance costs little more than the edits allowed; beyond it, it is -1.
    most = f"cast(floor({1 - similarity} * greatest(length(x), length(y)) + {TINY}) as int)"
    return both.filter(F.expr(f"levenshtein(x, y, {most}) >= 0")).select("a", "b")


def _alike(docs: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``root`` of all lines connected by likeness.

    In large sets, lines are first linked to one of them; only lines that this
    leaves apart are compared with each other. So many variants of one line cost
    links in proportion to their number, and no connection is lost.
    """
    size = max(1, min(2, int(0.6 / max(1 - similarity, TINY) + TINY)))
    met = stored(_sharing(docs, size, similarity))
    near = stored(_near(met, size))
    compared = near.select(F.explode(F.array("a", "b")).alias("line"))
    wanted = compared.union(met.filter(F.col("kind") == MEMBER).select("b")).distinct()
    letters = _letters(docs, stored(wanted))
    links = stored(_verified(near, letters, similarity))
    groups = connected_components(links)
    more = stored(_verified(_near_elsewhere(met, groups, size, similarity), letters, similarity))
    return groups if more.isEmpty() else connected_components(links.union(more))


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Line numbers to remove (``repeats``) per ``doc_id`` and ``text_hash``, for documents that have any.

    Lines are alike if they are equal once normalised, or if their edit
    similarity over words is at least ``similarity``. Of each group connected by likeness the occurrence with the
    smallest ``doc_id``, then text hash, then line number stays. Lines without a
    letter or digit are never repeats. Rows equal in id and text count as one row.
    """
    groups = _alike(docs, similarity)
    rooted = _lines(docs).join(groups, F.col("line") == F.col("node"), "left")
    rooted = stored(rooted.select(*PLACE, F.coalesce("root", "line").alias("root")))
    kept = rooted.groupBy("root").agg(F.min(F.struct(*PLACE)).alias("keep"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeats = rooted.join(kept, "root").filter(~F.struct(*PLACE).eqNullSafe(F.col("keep")))
    return repeats.groupBy("doc_id", "text_hash").agg(F.collect_list("line_no").alias("repeats"))


def _with_repeats(docs: DataFrame, similarity: float, *columns: Column) -> DataFrame:
    repeats = repeated_lines(docs, similarity)
    rows = docs.select(F.xxhash64("text").alias("hash"), F.col("doc_id").alias("id"), *columns)
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    return rows.join(repeats, same, "left").withColumn("repeats", F.coalesce("repeats", F.array().cast("array<int>")))


def find_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_removed`` and the removed line numbers ``removed`` (from 0) of every document.

    A null text has no lines; see :func:`repeated_lines` for the rule.
    """
    lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).cast("bigint").alias("n_lines")
    found = _with_repeats(docs, similarity, lines)
    return found.select(F.col("id").alias("doc_id"), "n_lines", F.size("repeats").cast("bigint").alias("n_removed"), F.sort_array("repeats").alias("removed"))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents without their repeated lines; all rows and other columns stay, texts may become empty."""
    found = _with_repeats(docs, similarity, F.struct("*").alias("row")).select("row.*", F.col("repeats").alias("__repeats"))
    stay = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("__repeats", at))
    text = F.when(F.size("__repeats") > 0, F.array_join(stay, "\n")).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*docs.columns)
