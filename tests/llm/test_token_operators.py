"""Token counts, token files and packing against the tokenizer library itself, on texts made up for the tests."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caregrid.llm.packing import best_fit, pack_documents
from caregrid.llm.storage import shared_folder
from caregrid.llm.token_counts import count_tokens
from caregrid.llm.token_files import ids_crc32, read_token_files, write_token_files
from caregrid.llm.tokens import Encoder

TEXTS = ["one two", None, "", "tabs\t\t and\n\n  lines ", "a<|endoftext|> b", "word, word. x.y ),. it's", "same", "same", "long word " * 3000]


def _ids(tokenizer, text):
    import tokenizers

    return tokenizers.Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab9é'.,) \n\t\x85\xa0\x1c　s<|"), max_size=30))
def test_pieces_encode_as_whole_texts(text):
    import os

    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    test_pieces_encode_as_whole_texts.encoder = encoder = getattr(test_pieces_encode_as_whole_texts, "encoder", None) or Encoder(path, 50)
    whole = encoder._encode([text])[0]
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == whole


def test_counts(documents, tokenizer):
    got = {r.doc_id: r for r in count_tokens(documents(TEXTS), tokenizer).collect()}
    for i, text in enumerate(TEXTS):
        r, n = got[i + 1], len(_ids(tokenizer, text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((text or "").encode()), n, n > 512)
    assert count_tokens(documents(TEXTS).limit(0), tokenizer).count() == 0


def test_token_files_round_trip_and_prune(spark, documents, tokenizer):
    path = shared_folder(spark)
    write_token_files(documents(TEXTS), path, tokenizer, end_id=2, partitions=3)
    tokens = read_token_files(spark, path)
    start = 0
    for r in tokens.select("doc_id", "start", "n_tokens", "ids", ids_crc32("ids").alias("crc")).orderBy("doc_id").collect():
        ids = [*_ids(tokenizer, TEXTS[r.doc_id - 1]), 2]
        assert (r.start, r.ids, r.crc) == (start, ids, _crc(ids))
        start += r.n_tokens
    plan = tokens.filter("doc_id = 3")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,3)" in plan


def test_packing_places_every_token_once(documents, tokenizer):
    rows = pack_documents(documents(TEXTS), tokenizer, end_id=0, capacity=64).collect()
    sequences, tokens = defaultdict(list), defaultdict(int)
    for r in rows:
        ids = [*_ids(tokenizer, TEXTS[r.doc_id - 1]), 0]
        assert r.ids_crc32 == _crc(ids[r.start : r.start + r.length]) and r.length <= 64
        sequences[r.sequence_id].append((r.offset, r.length))
        tokens[r.doc_id] += r.length
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert tokens == {i + 1: len(_ids(tokenizer, t)) + 1 for i, t in enumerate(TEXTS)}
    assert len(sequences) == -(-sum(tokens.values()) // 64)
    assert pack_documents(documents(TEXTS).limit(0), tokenizer).count() == 0


@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_never_overfills(lengths):
    bins, fill = best_fit(np.array(lengths, np.int64), 20)
    assert fill.tolist() == np.bincount(bins, lengths, len(fill)).astype(int).tolist()
    assert all(fill <= 20) and sum(fill <= 10) <= 1
