"""Token ids of whole texts inside Spark's Python workers.

Byte-level BPE never merges across the start of a white-space run, so a text
may be cut there and its pieces encoded on their own. Natural text repeats its
words, so each worker remembers the ids of the pieces it has seen and gives the
tokenizer library only new ones.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: The white space of the tokenizer's split pattern (Unicode White_Space).
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: White space and what follows it. A comma or full stop after a letter also starts a piece, which lets words be
#: remembered without their punctuation.
PIECE = re.compile(f"[{WHITE}]*[^{WHITE}.,]+(?:(?<![a-z])[.,][^{WHITE}]*)?|[{WHITE}]*[.,][^{WHITE}]*|[{WHITE}]+")


class Memo(dict):
    """Ids by piece; pieces beyond its bound are kept in ``extra`` for one batch only."""

    extra: dict[str, bytes]

    def __missing__(self, piece: str) -> bytes:
        return self.extra[piece]


class Encoder:
    """Encodes texts with the tokenizer file at ``path`` (``tokenizers`` JSON or a ``sentencepiece`` model).

    ``memo_pieces`` bounds the pieces remembered from batch to batch.
    """

    def __init__(self, path: str, memo_pieces: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.memo = Memo()
        self.memo_pieces = memo_pieces
        self.by_piece = False
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
        else:
            import tokenizers

            model = tokenizers.Tokenizer.from_file(path)
            self.by_piece = isinstance(model.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel) and (
                model.normalizer is None and not model.pre_tokenizer.add_prefix_space
            )
            self._encode = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_piece:
            return [np.array(ids, "<u4").tobytes() for ids in self._encode(texts)]
        pieces = [PIECE.findall(text) for text in texts]
        memo = self.memo
        memo.extra = {}
        known = memo if len(memo) < self.memo_pieces else memo.extra
        new = list({p for text in pieces for p in text if p not in memo})
        for start in range(0, len(new), 10_000):
            some = new[start : start + 10_000]
            ids = self._encode(some)
            ends = np.cumsum([4 * len(x) for x in ids]).tolist()
            flat = np.array([i for x in ids for i in x], "<u4").tobytes()
            known.update(zip(some, map(flat.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
        return [b"".join(map(memo.__getitem__, text)) for text in pieces]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker process's encoder, kept from task to task."""
    return Encoder(path)


def by_bytes(texts: Iterable[str], size: int = 4_000_000) -> Iterator[list[str]]:
    """Lists of consecutive texts with about ``size`` characters each; a longer text stands alone."""
    some: list[str] = []
    held = 0
    for text in texts:
        if some and held + len(text) > size:
            yield some
            some, held = [], 0
        some.append(text)
        held += len(text)
    if some:
        yield some


def encoded(path: str, texts: pa.Array) -> Iterator[bytes]:
    """The ids of each text of an Arrow column in order; null counts as empty."""
    for some in by_bytes(text.as_py() or "" for text in texts):
        yield from encoder(path).encode(some)
