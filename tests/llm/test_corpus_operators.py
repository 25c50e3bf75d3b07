"""Corpus operators against brute force, on small texts made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from caregrid.llm.components import connected_components
from caregrid.llm.decontamination import drop_contaminated, find_contamination
from caregrid.llm.language import identify_languages
from caregrid.llm.lines import _sharing, drop_repeated_lines, find_repeated_lines
from caregrid.llm.quality import binomial_tail, judge_quality, text_features
from caregrid.llm.sanitization import find_personal_data, personal_spans, sanitised
from caregrid.llm.simhash import drop_near_duplicates, fingerprint_of, near_duplicates, near_fingerprints
from caregrid.llm.substrings import remove_repeated_passages

LONG = " ".join(f"w{i * i % 97}x{i}" for i in range(120))


def test_components_reach_the_smallest_node(spark):
    path = [(i, i + 1) for i in range(10, 40)] + [(5, 3), (3, 5), (7, 7), (None, 1)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, 3: 3, 5: 3}


def test_near_duplicates_match_brute_force(documents):
    rng = random.Random(1)
    words = LONG.split()
    texts = [LONG, LONG, LONG.upper(), None, "", "a b"]
    for _ in range(40):
        some = list(words)
        some[rng.randrange(len(some))] = "edited"
        texts.append(" ".join(some))
    fps = np.array([fingerprint_of((t or "").encode(), 3) for t in texts], np.uint64)
    label = list(range(1, len(texts) + 1))
    for _ in texts:
        label = [min(label[j] for j in np.flatnonzero(np.bitwise_count(fps ^ fp) <= 2)) for fp in fps]
    docs = documents(texts)
    assert [r.component_id for r in near_duplicates(docs).orderBy("doc_id").collect()] == label
    kept = drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(label))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_match_brute_force(documents):
    texts = [LONG, "other " + " ".join(LONG.split()[10:50]) + " end", None, "", "r " * 40, "few words"]
    split = [(t or "").split() for t in texts]
    count = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    got = {r.doc_id: r for r in remove_repeated_passages(documents(texts)).collect()}
    for i, words in enumerate(split):
        gone = {j for a in range(len(words) - 34) if count[tuple(words[a : a + 35])] > 1 for j in range(a, a + 35)}
        left = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (got[i + 1].n_words, got[i + 1].n_removed, got[i + 1].kept) == (len(words), len(gone), left)


def test_passages_of_repeated_rows_and_empty_tables(documents):
    docs = documents([LONG, "r " * 40])
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    got = sorted((r.doc_id, r.n_removed) for r in remove_repeated_passages(docs.union(docs)).collect())
    assert got == [(1, 120), (1, 120), (2, 40), (2, 40)]


def test_lines_that_repeat_or_nearly_repeat_go(documents):
    words = LONG.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    docs = documents([f"{LONG}\nfirst own line", f"{near}\n---\nFIRST, own line!\nnew", None, "", "x\nx"])
    got = {r.doc_id: r for r in find_repeated_lines(docs).collect()}
    assert [got[i].n_lines for i in range(1, 6)] == [2, 4, 0, 1, 2]
    assert got[1].removed == [] and 2 in got[2].removed and not {1, 3} & set(got[2].removed) and got[5].removed == [1]
    kept = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert kept[5].text == "x" and kept[3].text is None and kept[1].repeats == "kept" and len(kept) == 5


def test_languages_are_learned_from_text_alone(documents):
    rng = random.Random(2)
    sound = {"aa": ["ban", "tor", "mel"], "bb": ["zik", "wox", "quy"]}
    texts, langs = [], {}
    for i in range(1, 81):
        langs[i] = "aa" if i % 2 else "bb"
        texts.append(" ".join("".join(rng.choices(sound[langs[i]], k=2)) for _ in range(30)))
    found = identify_languages(documents([*texts, None, "123 !?"], langs)).collect()
    assert all(r.lang_pred == langs.get(r.doc_id, "und") and 0 <= r.score <= 1 for r in found)
    assert any(r.held_out for r in found) and len(found) == 82


def test_benchmark_items_are_found_whole(spark, documents):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [" ".join(word() for _ in range(20)) + ". " + " ".join(word() for _ in range(6)) + "." for _ in range(40)]
    table = spark.createDataFrame([*enumerate(items), (99, None)], "item_id long, text string")
    noise = [" ".join(word() for _ in range(200)) for _ in range(5)]
    docs = documents([noise[0] + " " + items[3] + " " + noise[1], items[7].upper(), noise[2], None, "", items[5][:40]])
    assert {r.doc_id: r.item_ids for r in find_contamination(docs, table).collect()} == {1: [3], 2: [7], 3: [], 4: [], 5: [], 6: []}
    assert drop_contaminated(docs, table).count() == 4
    assert drop_contaminated(docs, table.limit(0)).count() == 6


def test_identifiers_and_sanitised_text(documents):
    texts = ["é mail a.b@c-d.org now", "10.0.0.1 and 300.1.1.1", "pay 4242 4242 4242 4242!", "call +49 30 1234567", None, "1" * 20_000]
    docs = documents(texts)
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [got[i].spans for i in range(1, 7)] == ["email:7:18", "ip:0:8", "card:4:23", "phone:5:19", "", ""]
    found = personal_spans(docs).join(docs, "doc_id").select("doc_id", sanitised(F.col("text"), "spans").alias("t")).collect()
    assert {r.doc_id: r.t for r in found}[1] == "é mail <email> now"


def test_identifiers_are_counted_by_kind(documents):
    """Made-up addresses and numbers: the place of an identifier in the text doesn't matter for its count."""
    texts = ["call +1 (555) 010-9999", "10.0.0.1 and 10.0.0.2, a@b.org", "4111 1111 1111 1111 a@b.org c@d.org", "none", None]
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in find_personal_data(documents(texts)).collect()}
    assert got == {1: (0, 0, 0, 1), 2: (1, 2, 0, 0), 3: (2, 0, 1, 0), 4: (0, 0, 0, 0), 5: (0, 0, 0, 0)}


def test_terms_that_reveal_an_identifier_are_marked(documents):
    other = [f"plain text number {i} with words" for i in range(30)]
    docs = documents([*[f"item {i} Zanzibar desk mail x@y.org" for i in range(4)], *other])
    spans = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert all("term:7:15" in spans[i] for i in range(1, 5)) and not spans[9]


def test_copies_of_a_text_hide_no_revealing_term(documents):
    """Made-up texts and address; one of the five texts that hold the address has 40 copies."""
    held = [f"item {i} Zanzibar desk mail x@y.org" for i in range(5)]
    docs = documents([*held, *held[:1] * 40, *[f"plain text number {i} with words" for i in range(60)]])
    spans = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert all("term:7:15" in spans[i] for i in range(1, 46)) and not spans[50]


def test_revealing_terms_are_marked_where_the_identifier_is_missing(documents):
    """Made-up texts and address."""
    held = [f"item {i} Zanzibar desk mail x@y.org" for i in range(4)]
    docs = documents([*held, "seen in Zanzibar today", *[f"plain text number {i} with words" for i in range(60)]])
    spans = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert spans[5] == "term:8:16" and not spans[9]


def test_terms_far_from_the_identifier_are_marked(documents):
    """Made-up letters: a name in the head, the address in the foot."""
    held = [f"Zanzibar {' '.join(f'w{i}n{j}' for j in range(100))} x@y.org" for i in range(4)]
    spans = {r.doc_id: r.spans for r in find_personal_data(documents([*held, *[f"plain text number {i}" for i in range(30)]])).collect()}
    assert all(spans[i].startswith("term:0:8,email:") for i in range(1, 5)) and not spans[9]


def test_quality_counts_and_controlled_cutoffs(spark, documents):
    good = [" ".join(f"w{i}n{j}" for j in range(30)) for i in range(60)]
    texts = [*good, "a b c d e " * 10, "few", None, "one\ntwo\none\n \n ", "#a $b"]
    rows = text_features(documents(texts)).orderBy("doc_id").collect()
    for text, r in zip(texts, rows, strict=True):
        words = (text or "").split()
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    assert rows[63].n_dup_lines == 1
    labels = spark.createDataFrame([(i + 1, 1) for i in range(60)], "doc_id long, quality int")
    verdict = {r.doc_id: r for r in judge_quality(documents(texts), labels).collect()}
    assert all(verdict[i].kept for i in range(1, 61)) and verdict[61].base_failed and not verdict[62].kept
    assert judge_quality(documents(texts), labels.limit(0)).count() == len(texts)


def test_small_languages_get_rules_too(spark):
    """Made-up documents: good ones of four languages, then one full of symbols for each and for a language without labels."""
    sizes = {"aa": 2076, "bb": 507, "cc": 505, "dd": 321}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i, " ".join(f"w{i}n{j}" for j in range(12)), lang) for i, lang in enumerate(langs)]
    rows += [(-i, " ".join(f"#w{i}n{j}" for j in range(12)), lang) for i, lang in enumerate([*sizes, "ee"], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(len(langs))], "doc_id long, quality int")
    kept = {r.doc_id for r in judge_quality(docs, labels).filter("kept").collect()}
    assert kept == {*range(len(langs)), -5}


def test_binomial_tail_is_exact():
    assert abs(binomial_tail(1, 10, 0.2) - (0.8**10 + 10 * 0.2 * 0.8**9)) < 1e-12
    assert abs(binomial_tail(10, 10, 0.2) - 1) < 1e-12


def _word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def _removed_by_brute_force(lines, similarity=0.8):
    """1 for every line that is connected to an earlier one by pairs of enough edit similarity."""
    group = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            x, y = lines[a].split(), lines[b].split()
            if _word_edits(x, y) <= (1 - similarity) * max(len(x), len(y)) + 1e-9:
                pair = (group[a], group[b])
                group = [min(pair) if g in pair else g for g in group]
    return [int(g != i) for i, g in enumerate(group)]


def test_variants_of_a_line_that_only_connect_through_others_form_one_group(documents):
    """A chain of made-up lines, each two words from the next: the ends are unlike, yet one line stays."""
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join([f"x{i}" for i in range(changed)] + words[changed:]) for changed in range(0, 24, 2)]
    texts.append("something else entirely")
    got = {r.doc_id: r.n_removed for r in find_repeated_lines(documents(texts)).collect()}
    assert [got[i + 1] for i in range(len(texts))] == _removed_by_brute_force(texts) == [0] + [1] * 11 + [0]


def test_near_lines_of_all_lengths_match_brute_force(documents):
    """Made-up lines of 4 to 60 words, each with a variant that has up to a quarter of its words changed, dropped or added."""
    rng = random.Random(5)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 3000}"
    texts = []
    for size in [*range(4, 16), *range(16, 61, 2)] * 2:
        line = [word() for _ in range(size)]
        near = list(line)
        for _ in range(rng.randint(1, max(1, size // 4))):
            at = rng.randrange(len(near))
            near[at : at + 1] = rng.choice([[word()], [], [near[at], word()]])
        texts += [" ".join(line), " ".join(near)]
    got = {r.doc_id: r.n_removed for r in find_repeated_lines(documents(texts)).collect()}
    expected = _removed_by_brute_force(texts)
    assert [got[i + 1] for i in range(len(texts))] == expected and sum(expected) > 30


def test_lines_without_a_match_are_not_written_again(spark, documents):
    """Made-up lines that are all different; tables on disk hold where lines are, not what they say."""
    rng = random.Random(9)
    texts = ["\n".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(10)) for _ in range(300)]
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    written = lambda: sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet"))
    before = written()
    assert find_repeated_lines(documents(texts)).filter("n_removed > 0").count() == 0
    assert written() - before < sum(map(len, texts)) / 4


def test_lines_that_share_words_at_far_places_are_not_compared(documents):
    """A made-up line of 50 words, turned by half its length, and moved by three words."""
    words = [f"w{i}" for i in range(50)]
    line, turned, moved = (" ".join(x) for x in (words, words[25:] + words[:25], [*words[3:], "x", "y", "z"]))
    assert _sharing(documents([line, turned]), 2, 0.8).count() == 0
    assert _sharing(documents([line, moved]), 2, 0.8).select("a", "b").distinct().count() == 1


def test_letters_of_any_script_make_words(documents):
    """Made-up lines that differ only in case, signs and spaces between words."""
    texts = ["ÀÉ ñandú 東京 ٣ Σας", "àé -- ÑANDÚ\t東京, ٣ σας!", "àé ñandú 東京 ٤ σας", "___ \u0301 …", "\u0301"]
    got = {r.doc_id: r.n_removed for r in find_repeated_lines(documents(texts), similarity=0.9).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 0, 5: 0}


def test_fingerprints_link_whichever_two_bits_differ(spark):
    """Every pair of bit positions is a pair of fingerprints; groups are far from each other."""
    rng = random.Random(8)
    rows, pairs = [], set()
    for low in range(64):
        for high in range(low):
            fp = rng.getrandbits(64)
            signed = [x - (1 << 64) if x >> 63 else x for x in (fp, fp ^ 1 << low ^ 1 << high)]
            rows += [(x,) for x in signed]
            pairs.add(tuple(sorted(signed)))
    found = connected_components(near_fingerprints(spark.createDataFrame(rows, "fp long"), 2, segment_rows=200))
    assert {(r.root, r.node) for r in found.collect() if r.root != r.node} == pairs


def test_more_languages_than_a_table_has_bits(documents):
    """Made-up languages of three syllables each; signs that only count as numbers are no letters."""
    rng = random.Random(12)
    sounds = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(3)] for _ in range(70)]
    texts = [" ".join(rng.choices(sounds[i % 70], k=12)) for i in range(560)]
    langs = {i + 1: f"l{i % 70}" for i in range(560)}
    found = identify_languages(documents([*texts, "½ ²", "", "٣ _"], langs)).collect()
    assert all(r.lang_pred == langs.get(r.doc_id, "und") for r in found) and len(found) == 563
    assert identify_languages(documents(texts).limit(0)).count() == 0


def plain_spans(text: str) -> str:
    """Identifiers found with Python's regular expressions, one kind after another."""
    byte = lambda parts: all(int(p) <= 255 for p in parts.split("."))
    digits = lambda value: re.sub("[^0-9]", "", value)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", byte),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    }
    found = [(m.start(), n, m.end(), kind) for n, (kind, (p, ok)) in enumerate(kinds.items()) for m in re.finditer(p, text) if ok(m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_identifiers_match_plain_patterns(documents):
    """Random strings made up of the characters that identifiers consist of."""
    rng = random.Random(5)
    parts = ["@", ".", "+", "-", " ", "(", ")", "a", "é", "%", "1", "42", "4242 4242 4242 4242", "255", "256", "10.1.2.3", "+49 30 12345678", "a@b.c", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(400)]
    docs = documents(texts)
    got = {r.doc_id: ",".join(s for s in r.spans.split(",") if not s.startswith("term")) for r in find_personal_data(docs.union(docs.limit(5))).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts, 1)}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_revealing_terms_match_counting_all_pairs(documents):
    """Made-up names beside made-up addresses, with copies of some texts."""
    rng = random.Random(6)
    texts = []
    for _ in range(150):
        who = rng.randrange(12)
        words = [f"word{int(rng.paretovariate(0.6)) % 80}" for _ in range(12)] + [f"name{who}"] * (rng.random() < 0.8)
        texts.append(" ".join(words + [f"u{who}@mail.org"] * (rng.random() < 0.6)))
    docs = documents(texts + texts[:30] * 3)
    different = {t: (set(re.findall(r"[^\W_]{3,}", t)), set(re.findall(r"\S+@\S+", t))) for t in texts}
    total, terms = len(different), Counter(w for words, _ in different.values() for w in words)
    values = Counter(v for _, held in different.values() for v in held)
    both = Counter((v, w) for words, held in different.values() for v in held for w in words)
    tells = lambda v, w, n: n >= 3 and w not in v and np.log2(n * total / terms[w] / values[v]) >= 0.8 * np.log2(total / values[v]) > 0
    revealing = {w for (v, w), n in both.items() if tells(v, w, n)}
    marked = {t[s.start : s.end] for t, r in zip(texts, personal_spans(docs).orderBy("doc_id").collect()) for s in r.spans if s.kind == 4}
    assert marked == revealing and len(revealing) > 3
