"""Batch text embedding with a caller-supplied encoder.

An *encoder factory* is a picklable zero-argument callable returning ``encode(texts) -> vectors``
for a list of texts. It is called once per task inside an iterator Pandas UDF, so a model is
loaded once per partition and fed whole Arrow batches.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(r"\w+", re.UNICODE)
_LETTERS_AND_DIGITS = re.compile(r"[^\W_]+", re.UNICODE)


def embed_column(text: Column, encoder_factory: Callable[[], Callable[[Sequence[str]], Sequence]]) -> Column:
    """array<float> embedding of ``text``; blank or NULL text gives an empty array.

    Each text is encoded once, also if a filter on the vectors follows.
    """

    @F.pandas_udf("array<float>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_factory()
        for texts in batches:
            filled = [t if isinstance(t, str) and t.strip() else None for t in texts]
            todo = [t for t in filled if t is not None]
            vectors = iter(encoder(todo)) if todo else iter(())
            out = [np.asarray(next(vectors), dtype=np.float32) if t is not None else np.zeros(0, dtype=np.float32)
                   for t in filled]
            yield pd.Series(out)

    # Spark repeats a deterministic function in a filter on its result, in Python processes of their own.
    return encode.asNondeterministic()(text)


class HashedTokenEncoder:
    """Feature-hashing encoder: token counts in ``dim`` buckets (md5 of the lower-cased token,
    first 8 hex digits, modulo ``dim``), scaled to unit length. Needs no model files."""

    def __init__(self, dim: int = 64):
        self.dim = dim

    def __call__(self, texts: Sequence[str]) -> list[np.ndarray]:
        out = []
        for text in texts:
            v = np.zeros(self.dim, dtype=np.float64)
            for token in _TOKEN.findall(text.lower()):
                v[int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16) % self.dim] += 1.0
            n = np.linalg.norm(v)
            out.append((v / n if n > 0 else v).astype(np.float32))
        return out


def hashed_token_encoder_factory() -> HashedTokenEncoder:
    return HashedTokenEncoder()


class WordCountEncoder:
    """Counts of lower-cased words in ``dim`` elements; a word's CRC-32 modulo ``dim`` says in which.

    Words are runs of letters and digits, so neither their order nor what separates them matters.
    """

    dim = 256

    def __call__(self, texts: Sequence[str]) -> list[np.ndarray]:
        return [np.bincount([zlib.crc32(w.encode("utf-8")) % self.dim for w in _LETTERS_AND_DIGITS.findall(text.lower())],
                            minlength=self.dim).astype(np.float32) for text in texts]
