"""Benchmark decontamination: every passage of the corpus queries an index of test items.

The items form a BM25 inverted index whose postings are cut into blocks, each
with its largest contribution. A passage walks the index with block-max WAND:
items whose blocks cannot reach the threshold are skipped unscored. For the
retrieved items the actual words are compared, question and answer apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
NGRAM = 5
K1, B = 1.2, 0.75


def _ngrams(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + NGRAM]) for i in range(max(1, len(words) - NGRAM + 1))}


@dataclass
class ItemIndex:
    """Postings of each term in item order: ``(item, contribution)``, and per block its last item and largest contribution.

    Contributions are divided by the item's score against itself, so that 1 is a
    full match and one threshold suits short and long items. ``rare`` numbers all
    but the most frequent terms; their postings also stand end to end in
    ``rare_items`` and ``rare_weights``, from ``rare_starts`` on. ``common`` is
    what the frequent terms together give each item.
    """

    items: list[tuple[int, set, set]] = field(default_factory=list)
    postings: dict[str, list[tuple[int, float]]] = field(default_factory=dict)
    blocks: dict[str, list[tuple[int, float]]] = field(default_factory=dict)
    upper: dict[str, float] = field(default_factory=dict)
    longest: int = 0
    threshold: float = 0.6
    rare: dict[str, int] = field(default_factory=dict)

    @classmethod
    def build(cls, rows: list[tuple[int, str, str]], threshold: float = 0.6, block: int = 16) -> ItemIndex:
        """Index ``(item_id, question, answer)`` rows; items without words are left out."""
        index = cls(threshold=threshold)
        texts = [(i, WORD.findall(q.lower()), WORD.findall(a.lower())) for i, q, a in rows]
        texts = [x for x in texts if x[1] or x[2]]
        frequency = Counter(term for _, q, a in texts for term in {*q, *a})
        mean = sum(len(q) + len(a) for _, q, a in texts) / max(1, len(texts))
        for number, (item, q, a) in enumerate(texts):
            index.items.append((item, _ngrams(q) if q else set(), _ngrams(a) if a else set()))
            index.longest = max(index.longest, len(q) + len(a))
            length = K1 * (1 - B + B * (len(q) + len(a)) / mean)
            weights = {
                t: log(1 + (len(texts) - frequency[t] + 0.5) / (frequency[t] + 0.5)) * n * (K1 + 1) / (n + length)
                for t, n in Counter(q + a).items()
            }
            whole = sum(weights.values())
            for term, weight in weights.items():
                index.postings.setdefault(term, []).append((number, weight / whole))
        for term, found in index.postings.items():
            cut = [found[i : i + block] for i in range(0, len(found), block)]
            index.blocks[term] = [(part[-1][0], max(w for _, w in part)) for part in cut]
            index.upper[term] = max(w for _, w in found)
        index.common, terms = np.zeros(len(index.items)), sorted(index.postings, key=lambda t: (-frequency[t], t))
        for at, term in enumerate(terms):
            numbers, weights = zip(*index.postings[term], strict=True)
            index.common[list(numbers)] += weights
            if index.common.max() > threshold / 2:
                index.common[list(numbers)] -= weights
                index.rare = {t: n for n, t in enumerate(terms[at:])}
                break
        found = [index.postings[t] for t in index.rare]
        index.rare_starts = np.cumsum([0, *map(len, found)])
        index.rare_items = np.array([n for x in found for n, _ in x], np.int64)
        index.rare_weights = np.array([w for x in found for _, w in x])
        return index

    def retrieve(self, terms: set[str], block: int = 16) -> list[int]:
        """Numbers of all items that score at least the threshold against a passage's terms."""
        threshold = self.threshold
        lists = [[0, self.postings[t], self.blocks[t], self.upper[t]] for t in terms]
        found = []
        while True:
            lists = [x for x in lists if x[0] < len(x[1])]
            lists.sort(key=lambda x: x[1][x[0]][0])
            total, pivot = 0.0, None
            for x in lists:
                total += x[3]
                if total >= threshold:
                    pivot = x[1][x[0]][0]
                    break
            if pivot is None:
                return found
            # The blocks that would hold the pivot bound its score, and that of every item up to the nearest block end.
            bound, until = 0.0, None
            for x in lists:
                if x[1][x[0]][0] > pivot:
                    until = min(until, x[1][x[0]][0] - 1) if until is not None else x[1][x[0]][0] - 1
                    break
                at = x[0] // block
                while at < len(x[2]) and x[2][at][0] < pivot:
                    at += 1
                if at < len(x[2]):
                    bound += x[2][at][1]
                    until = x[2][at][0] if until is None else min(until, x[2][at][0])
            if bound >= threshold:
                score = 0.0
                for x in lists:
                    while x[0] < len(x[1]) and x[1][x[0]][0] < pivot:
                        x[0] += 1
                    if x[0] < len(x[1]) and x[1][x[0]][0] == pivot:
                        score += x[1][x[0]][1]
                        x[0] += 1
                if score >= threshold:
                    found.append(pivot)
                continue
            after = max(pivot, until if until is not None else pivot)
            for x in lists:
                while x[0] < len(x[1]) and x[1][x[0]][0] <= after:
                    x[0] += 1

    def _candidates(self, words: list[str], half: int) -> list[int]:
        """Passages (by their first half) whose rare terms leave some item able to reach the threshold."""
        number = self.rare.get
        terms = np.array([number(word, -1) for word in words])
        places = np.flatnonzero(terms >= 0)
        terms = terms[places]
        counts = self.rare_starts[terms + 1] - self.rare_starts[terms]
        if not len(terms):
            return []
        ends = np.cumsum(counts)
        at = np.arange(ends[-1]) + np.repeat(self.rare_starts[terms] - ends + counts, counts)
        halves, items = -(-len(words) // half), len(self.items)
        key = np.repeat(places // half * items, counts) + self.rare_items[at]
        score = np.bincount(key, self.rare_weights[at], (halves + 1) * items).reshape(-1, items)
        able = score[:-1] + score[1:] + self.common >= self.threshold - 1e-9
        return np.flatnonzero(able.any(1)).tolist()

    def matches(self, text: str, overlap: float) -> list[int]:
        """Ids of the items that a whole text holds.

        Passages are as long as the longest two items and overlap by half, so
        each item lies whole in one of them. Those whose rare terms cannot make
        up for the most that common terms give are not looked up.
        """
        words = WORD.findall(text.lower())
        if not words or not self.items:
            return []
        half, found = self.longest, set()
        for at in self._candidates(words, half):
            passage = words[at * half : (at + 2) * half]
            numbers = self.retrieve(self.upper.keys() & passage)
            if not numbers:
                continue
            grams = {g: set(zip(*(passage[i:] for i in range(g)), strict=False)) for g in range(1, NGRAM + 1)}
            for number in numbers:
                item, question, answer = self.items[number]
                if all(_share(part, grams) >= overlap for part in (question, answer) if part):
                    found.add(item)
        return sorted(found)


def _share(part: set, grams: dict[int, set]) -> float:
    """Share of an item part's n-grams that a passage has; a part shorter than an n-gram counts as one."""
    return sum(g in grams[len(g)] for g in part) / len(part)


def item_index(items: DataFrame, threshold: float = 0.6, most_bytes: int = 64 << 20) -> ItemIndex:
    """Index the test items (``item_id``, ``text``; the last sentence of a text is taken as its answer).

    The index is broadcast, so the items' text is measured first and may have at
    most ``most_bytes``; index a larger suite in parts. Null texts are left out.
    """
    rows = items.filter(F.col("text").isNotNull()).select("item_id", "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > most_bytes:
        raise ValueError(f"the test items have {size} bytes of text; index them in parts of at most {most_bytes}")
    parts = []
    for item, text in rows.distinct().orderBy("item_id", "text").collect():
        sentences = re.findall(r"[^.?!]*[.?!]+|[^.?!]+$", text.strip())
        answer = sentences[-1] if len(sentences) > 1 else ""
        parts.append((item, text.strip()[: len(text.strip()) - len(answer)], answer))
    return ItemIndex.build(parts, threshold)


def items_in(text: Column | str, items: DataFrame, threshold: float = 0.6, overlap: float = 0.6) -> Column:
    """Array of the ids of all test items that a text column holds."""
    index = items.sparkSession.sparkContext.broadcast(item_index(items, threshold))

    @F.arrow_udf("array<bigint>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([index.value.matches(t.as_py() or "", overlap) for t in texts], pa.list_(pa.int64()))

    return find(text)


def find_contamination(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.6) -> DataFrame:
    """``doc_id``, ``n_items``, ``item_ids`` and ``contaminated`` of every document.

    An item counts if its BM25 score in some passage is at least ``threshold``
    of its full score, and that passage holds ``overlap`` of the word 5-grams of
    its question and of its answer. Null and empty texts hold nothing; other columns are ignored.
    """
    found = docs.select("doc_id", items_in("text", items, threshold, overlap).alias("item_ids"))
    size = F.size("item_ids")
    return found.select("doc_id", size.cast("bigint").alias("n_items"), "item_ids", (size > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.6) -> DataFrame:
    """The documents, unchanged, that hold no test item."""
    return docs.filter(F.size(items_in("text", items, threshold, overlap)) == 0)
