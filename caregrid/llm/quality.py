"""Quality rules whose cutoffs are set by the harm they may do, in DataFrame operations only.

Labelled good documents are a holdout: per stratum (language) and rule, the
strictest cutoff is taken for which an exact binomial test proves that at most a
given share of good documents is rejected, corrected for the number of tests.
Strata with too few labelled documents for a proof of their own share one.
"""

from __future__ import annotations

import logging
from functools import reduce
from math import exp, lgamma, log, log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.llm.storage import stored

logger = logging.getLogger(__name__)

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Candidate cutoffs of every rule, as shares.
CUTOFFS = [0.01, 0.02, 0.03, 0.05, 0.08, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9]


def _zip_hash(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))


def _shifted(array: str, by: int) -> Column:
    return F.slice(array, F.lit(by + 1), F.greatest(F.size(array) - by, F.lit(0)))


def text_features(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep`` and the counts that the rules use, over every whole text (null: no words).

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in 5-word windows that occur again in the text).
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    words = docs.select(
        "doc_id",
        *keep,
        F.length(F.translate(text, SPACE, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+")).alias("words"),
    )
    # Hashes of 2, then 4, then 5 consecutive words; the last ones, which run over the end, are cut off.
    own = ["doc_id", *keep, "word_chars", "n_symbols", "words"]
    words = words.select(*own, (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"))
    own.append("n_dup_lines")
    two = words.select(*own, _zip_hash(F.col("words"), _shifted("words", 1)).alias("two"))
    four = two.select(*own, _zip_hash(F.col("two"), _shifted("two", 2)).alias("four"))
    five = four.select(*own, _zip_hash(F.col("four"), _shifted("words", 4)).alias("five"))
    windows = five.select(*own, F.slice("five", F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(0))).alias("windows"))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    # Only texts with a repeated window sort theirs: equal ones become neighbours and give their places.
    placed = F.when(repeats, F.sort_array(F.transform("windows", lambda w, at: F.struct(w.alias("w"), at.alias("at")))))
    placed = windows.select(*own, placed.alias("placed"))
    empty = F.array().cast("array<int>")
    twice = F.zip_with(
        F.col("placed"), _shifted("placed", 1), lambda a, b: F.when(a["w"] == b["w"], F.array(a["at"], b["at"])).otherwise(empty)
    )
    places = placed.select(*own, F.sort_array(F.array_distinct(F.flatten(twice))).alias("places"))
    covered = F.zip_with(F.col("places"), _shifted("places", 1), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0).cast("bigint"), lambda total, n: total + n)
    return places.select(
        "doc_id",
        *keep,
        F.size("words").cast("bigint").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.coalesce(total, F.lit(0).cast("bigint")).alias("n_repeat_words"),
    )


def _rules() -> dict[str, Column]:
    """The measured rules; a text is worse the higher the share."""
    return {
        "symbols": F.try_divide("n_symbols", "word_chars"),
        "duplicate_lines": F.try_divide(F.col("n_dup_lines") * 10, "n_words"),
        "repeated_words": F.try_divide("n_repeat_words", "n_words"),
    }


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), exactly; terms too small to matter are left out."""
    total = 0.0
    for i in range(k, -1, -1):
        term = exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p))
        total += term
        if i < n * p and term < total * 1e-12:
            break
    return min(total, 1.0)


def _provable(sizes: list[int], n_rules: int, most_rejected: float, confidence: float) -> tuple[int, float]:
    """How many strata, largest first, have documents enough for a proof if none is rejected, and the level of each test."""
    for own in range(len(sizes), -1, -1):
        level = (1 - confidence) / (n_rules * max(1, own + (own < len(sizes))))
        if all(binomial_tail(0, n, most_rejected) <= level for n in sizes[:own]):
            break
    return own, level


def risk_controlled_cutoffs(features: DataFrame, stratum: str, most_rejected: float, confidence: float) -> dict[str, dict]:
    """Per stratum, the strictest proven cutoff of each rule.

    ``good`` marks the labelled good documents in ``features``. With probability
    ``confidence`` no chosen cutoff rejects more than ``most_rejected`` of a
    stratum's good documents: each test's level is divided by the number of
    strata and rules. A rule's cutoffs are tested from the loosest on, up to the
    first without proof, which needs no further division.

    Strata too small for a proof of their own are pooled, if need be with the
    next larger ones, and share the pool's cutoffs; for them the limit holds over
    the pool, not for each. A rule without a proven cutoff is not applied, nor is
    any in a stratum without labelled good documents; both are logged. Only
    counts per stratum reach the driver.
    """
    rules = _rules()
    over = [F.count_if(F.col("good") & (share > cut)).alias(f"{name}|{cut}") for name, share in rules.items() for cut in CUTOFFS]
    counts = [row.asDict() for row in features.groupBy(stratum).agg(F.count_if("good").alias("n"), *over).collect()]
    known = sorted((row for row in counts if row["n"]), key=lambda row: -row["n"])
    own, level = _provable([row["n"] for row in known], len(rules), most_rejected, confidence)

    def proven(row: dict) -> dict:
        chosen = dict.fromkeys(rules)
        for name in rules:
            for cut in reversed(CUTOFFS):
                if binomial_tail(row[f"{name}|{cut}"], row["n"], most_rejected) > level:
                    break
                chosen[name] = cut
        return chosen

    first = own
    while first and binomial_tail(0, sum(row["n"] for row in known[first:]), most_rejected) > level:
        first -= 1
    pool = {key: sum(row[key] for row in known[first:]) for key in ["n", *(f"{name}|{cut}" for name in rules for cut in CUTOFFS)]}
    found = {row[stratum]: dict.fromkeys(rules) for row in counts}
    found |= {row[stratum]: proven(row if at < own else pool) for at, row in enumerate(known)}
    for value, chosen in found.items():
        if None in chosen.values():
            logger.warning("%s %r has no proven cutoff for: %s", stratum, value, ", ".join(n for n, cut in chosen.items() if cut is None))
    return found


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", most_rejected: float = 0.01, confidence: float = 0.95) -> DataFrame:
    """The counts of :func:`text_features` with ``base_failed`` and ``kept`` for every document.

    ``base_failed``: under 10 words, or over 20% of words in repeated windows.
    ``kept`` is false for those and for texts beyond a cutoff of their stratum;
    ``labels`` (``doc_id``, ``quality``) name the good documents. A null stratum
    is a stratum of its own, and small strata share cutoffs (see
    :func:`risk_controlled_cutoffs`); without labels only the base rules decide.
    """
    features = stored(text_features(docs, stratum))
    named = labels.filter(F.col("quality") == 1).select("doc_id", F.lit(True).alias("named")).distinct()
    marked = features.join(named, "doc_id", "left").withColumn("good", F.col("named").isNotNull())
    cutoffs = risk_controlled_cutoffs(marked, stratum, most_rejected / len(_rules()), confidence)
    rules = _rules()
    beyond = [
        F.col(stratum).eqNullSafe(F.lit(value)) & (rules[name] > cut)
        for value, chosen in cutoffs.items()
        for name, cut in chosen.items()
        if cut is not None
    ]
    rejected = F.coalesce(reduce(Column.__or__, beyond, F.lit(False)), F.lit(False))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return features.select(*counts, failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))
