"""Personal data and the terms that give it away, in DataFrame operations only.

Patterns find direct identifiers. The corpus then tells which other terms reveal
them: a term that keeps turning up in texts with an identifier and rarely elsewhere has
high pointwise mutual information with it, and a reader could infer one from the
other. Terms beyond a share of the identifier's own information are disclosed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.llm.storage import stored

#: Kinds in order, with patterns for Java's regular expressions. Possessive groups don't recurse over long runs, and a
#: look-behind keeps long runs without a match linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TERM = r"[\p{L}\p{N}]{3,}"
#: Number of common terms that every task holds, to leave them out before rows are shuffled.
KNOWN = 1 << 16
#: Size of the filter that tells which texts may hold a revealing term, in bits: 4 MB, whatever the corpus.
FILTER_BITS = 1 << 25


def _spans(text: Column, pattern: Column, kind: int) -> Column:
    """Start, kind, end and value of all matches: the lengths of what lies between them add up to their places."""
    matches, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    first = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,kind:int,end:int,value:string>>)").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.aggregate(pairs, first, step, lambda state: state["spans"])


def _luhn(digits: Column) -> Column:
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.try_cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(F.when(v > 9, v - 9).otherwise(v), F.lit(0))) % 10 == 0


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    kind, count = span["kind"], F.length(digits)
    return (
        (kind == 0)
        | ((kind == 1) & span["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        | ((kind == 2) & count.between(14, 19) & _luhn(digits))
        | ((kind == 3) & count.between(10, 15))
    )


def identifier_spans(text: Column) -> Column:
    """Spans of all valid identifiers in a text, by start, then kind; code points, end exclusive."""
    hints = {"email": text.contains("@"), "phone": text.contains("+")}
    empty = F.expr("CAST(array() AS array<struct<start:int,kind:int,end:int,value:string>>)")
    found = [
        F.when(hints.get(kind, F.lit(True)) & text.rlike(pattern), _spans(text, F.lit(pattern), number)).otherwise(empty)
        for number, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    return F.sort_array(F.filter(F.concat(*found), _valid))


def _terms(text: str) -> Column:
    """One row per different term of a text."""
    return F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0))))


def _term_frequency(spans: DataFrame, docs: DataFrame, support: int) -> DataFrame:
    """``term`` and ``with_term``, the number of different texts that hold it, if that is at least ``support``."""
    copied = stored(spans.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1"))
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text").join(copied, "text_hash", "left")
    # Every copy counts for its share of one text, so copies need not be brought together.
    shares = texts.select((1 / F.coalesce("copies", F.lit(1))).alias("share"), _terms("text").alias("term"))
    return shares.groupBy("term").agg(F.round(F.sum("share")).cast("bigint").alias("with_term")).filter(F.col("with_term") >= support)


def _most_common(frequency: DataFrame) -> DataFrame:
    """The most common terms, few and short enough for every task to hold."""
    short = frequency.filter(F.length("term") <= 64)
    return short.orderBy(F.desc("with_term"), "term").limit(KNOWN).select(F.col("term").alias("known"), F.col("with_term").alias("known_n"))


def _disclosing_terms(spans: DataFrame, docs: DataFrame, frequency: DataFrame, disclosure: float, support: int) -> DataFrame:
    """Every ``term`` that reveals an identifier.

    All counts cover the whole corpus and are of different texts: neither copies of
    a text nor its repeated lines weigh for or against a term.
    """
    total = float(max(2, spans.select("text_hash").distinct().count()))

    def most(with_value: str) -> Column:
        """In how many texts a term can be and still reveal an identifier, if it is in all texts of the identifier."""
        return total ** (1 - disclosure) * F.pow(F.col(with_value), F.lit(disclosure)) * (1 + 1e-9)

    held = spans.select("text_hash", F.explode("spans.value").alias("value")).distinct()
    holders = held.groupBy("value").agg(F.count(F.lit(1)).alias("with_value")).filter(F.col("with_value") >= support)
    held = stored(held.join(holders, "value"))
    widest = stored(held.groupBy("text_hash").agg(F.max("with_value").alias("widest")))
    words = docs.select(F.xxhash64("text").alias("text_hash"), "text").join(widest, "text_hash")
    words = words.select("text_hash", "widest", _terms("text").alias("term"))
    # Most words are too common to reveal anything. They are left out where they are read, the others after a join.
    words = words.join(F.broadcast(_most_common(frequency)), F.col("term") == F.col("known"), "left")
    words = words.filter(F.col("known").isNull() | (F.col("known_n") <= most("widest"))).select("text_hash", "widest", "term").distinct()
    words = words.join(frequency, "term").filter(F.col("with_term") <= most("widest")).select("text_hash", "term", "with_term")
    together = words.join(held, "text_hash").filter((F.col("with_term") <= most("with_value")) & ~F.contains("value", "term"))
    together = together.groupBy("value", "with_value", "term", "with_term").agg(F.count(F.lit(1)).alias("both")).filter(F.col("both") >= support)
    revealed = F.log2(F.col("both") * total / (F.col("with_term") * F.col("with_value")))
    # An identifier that every text holds has no information to reveal.
    return together.filter((revealed > 0) & (revealed >= disclosure * F.log2(total / F.col("with_value")))).select("term").distinct()


def _possibly_in(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``hash`` may be a ``text_hash`` of ``hashes``; none that is gets lost.

    A bitmap of fixed size is sent to every task, so that few other texts take part in a join.
    """
    bit = lambda name: F.pmod(F.col(name), F.lit(FILTER_BITS))
    place = lambda name: bit(name) % 32768
    maps = hashes.groupBy(F.floor(bit("text_hash") / 32768).alias("part")).agg(F.bitmap_construct_agg(place("text_hash")).alias("bitmap"))
    found = texts.join(F.broadcast(maps), F.floor(bit("hash") / 32768) == F.col("part"))
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(place("hash") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    return found.filter(F.getbit(byte, (place("hash") % 8).cast("int")) == 1).select(*texts.columns)


def personal_spans(docs: DataFrame, disclosure: float = 0.8, support: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` (start, kind number, end, value) of every document.

    Besides identifiers, spans mark terms that occur with an identifier in at
    least ``support`` different texts and carry at least ``disclosure`` of its
    information, in every document: they reveal it most where it is missing.
    Null texts have no spans; rows equal in id and text get equal spans.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("text"), identifier_spans(text).alias("spans"))
    found = stored(found.select("doc_id", "text_hash", "spans"))
    frequency = stored(_term_frequency(found, docs, support))
    terms = stored(_disclosing_terms(found, docs, frequency, disclosure, support))
    harmless = _most_common(frequency).join(terms, F.col("known") == F.col("term"), "left_anti")
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _terms("text").alias("term"))
    words = words.join(F.broadcast(harmless), F.col("term") == F.col("known"), "left_anti")
    per_doc = words.join(terms, "term").groupBy("doc_id", "text_hash").agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("terms"))
    # Stored first, so that its size is known; where it is large, only texts that hold a term are shuffled.
    per_doc = stored(per_doc)
    texts = _possibly_in(docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), "text"), per_doc).join(
        per_doc, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    )
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.col("terms"), F.lit(r")(?![\p{L}\p{N}])"))
    extra = texts.select("id", "hash", _spans(F.col("text"), pattern, len(PATTERNS)).alias("more")).dropDuplicates(["id", "hash"])
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    every = F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.sort_array(F.concat("spans", F.coalesce("more", F.array()))))
    return found.join(extra, same, "left").select("doc_id", "text_hash", every.alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    one = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.array_join(one, ",")


def find_personal_data(docs: DataFrame, disclosure: float = 0.8, support: int = 3) -> DataFrame:
    """Counts per kind, a digest of the identifiers' spans, and all spans as ``kind:start:end`` text, for every document."""
    found = personal_spans(docs, disclosure, support)
    # The functions take one parameter: a second one, even with a default, would get the span's index.
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("bigint").alias(f"n_{kind}") for number, kind in enumerate(PATTERNS)]
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with identifiers generalised to their kind (``<email>``) and disclosing terms removed."""
    names = F.array(*[F.lit(f"<{kind}>") for kind in PATTERNS], F.lit(""))
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        more = F.concat(state["text"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.get(names, span["kind"]))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, more).otherwise(state["text"]).alias("text"))

    return F.aggregate(spans, first, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
