"""Byte-pair encoding of many distinct words at once, and byte-level encoding of whole documents.

The words' symbols lie in one array. Each step merges, in every word, the leftmost of its pairs with
the lowest rank, until no pair has a rank. Ranks come from a literal map of the vocabulary that each
task receives. Decoding puts the tokens' byte pieces together.

Null and empty texts have no tokens. Every row is encoded on its own, so repeated rows and ids give
repeated results, and a table without rows gives none. Other columns of the input are not read,
whatever their names.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalyze.llm.words import mix, slices

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces whose tokens a task remembers before it starts anew.
REMEMBERED_PIECES = 600_000
#: Words of more symbols are merged one by one, in time that grows little faster than their length.
LONG_WORD = 512
NO_RANK = np.iinfo(np.int32).max


class PairRanks:
    """Rank and merged symbol of pairs of symbols, for whole arrays of pairs."""

    def __init__(self, pairs: np.ndarray, ranks: np.ndarray, merged: np.ndarray):
        """``pairs``: left * 2**32 + right, each once."""
        self.known, self.by_pair = (pairs, ranks, merged), {}
        self.bits = np.uint64(64 - max(4, int(len(pairs) * 4).bit_length()))
        size = 1 << (64 - int(self.bits))
        self.pairs, self.ranks, self.merged = np.full(size, -1, np.int64), np.full(size, NO_RANK, np.int32), np.zeros(size, np.int32)
        left, self.probes = np.arange(len(pairs)), 0
        while len(left):
            slots = self._slots(pairs[left], self.probes)
            free = self.pairs[slots] == -1
            _, first = np.unique(slots, return_index=True)
            take = first[free[first]]
            at = slots[take]
            self.pairs[at], self.ranks[at], self.merged[at] = pairs[left[take]], ranks[left[take]], merged[left[take]]
            left, self.probes = np.delete(left, take), self.probes + 1

    def _slots(self, pairs: np.ndarray, probe: int) -> np.ndarray:
        return ((mix(pairs.astype(np.uint64)) >> self.bits).astype(np.int64) + probe) & (len(self.pairs) - 1)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = (left.astype(np.int64) << 32) | right
        slots = self._slots(pairs, 0)
        out = np.where(self.pairs[slots] == pairs, slots, -1)
        open_ = np.flatnonzero((out < 0) & (self.pairs[slots] != -1))
        for probe in range(1, self.probes):
            if not len(open_):
                break
            slots = self._slots(pairs[open_], probe)
            hit = self.pairs[slots] == pairs[open_]
            out[open_[hit]] = slots[hit]
            open_ = open_[~hit & (self.pairs[slots] != -1)]
        return np.where(out >= 0, self.ranks[out], NO_RANK), self.merged[out]


    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Tokens of a single long word: a heap gives the leftmost pair of the lowest rank."""
        if not self.by_pair:
            pairs, ranks, merged = (x.tolist() for x in self.known)
            self.by_pair = dict(zip(pairs, zip(ranks, merged)))
        word, size, find = symbols.tolist(), len(symbols), self.by_pair.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks, _ = self.find(symbols[:-1], symbols[1:])
        at = np.flatnonzero(ranks < NO_RANK)
        heap = list(zip(ranks[at].tolist(), at.tolist()))
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            right = after[left]
            if word[left] < 0 or right == size:
                continue
            now = find(word[left] << 32 | word[right])
            if now is None or now[0] != rank:  # one of the two has been merged since
                continue
            word[left], word[right] = now[1], -1
            after[left] = right = after[right]
            if right < size:
                before[right] = left
            for start, end in ((before[left], left), (left, right)):
                if start >= 0 and end < size and (new := find(word[start] << 32 | word[end])):
                    heapq.heappush(heap, (new[0], start))
        return np.array([x for x in word if x >= 0], dtype=symbols.dtype)


def merge_words(symbols: np.ndarray, lengths: np.ndarray, ranks: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """Fold ranked merges over words that lie one after another; gives their tokens and token counts."""
    if (lengths > LONG_WORD).any():
        parts = np.split(symbols, np.cumsum(lengths)[:-1])
        for i in np.flatnonzero(lengths > LONG_WORD):
            parts[i] = ranks.merge_long(parts[i])
        symbols, lengths = np.concatenate(parts), np.array([len(part) for part in parts])
    word = np.repeat(np.arange(len(lengths)), lengths)
    done_symbols, done_words = [], []

    def pair_ranks(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the pairs that begin at ``at``."""
        after = np.minimum(at + 1, len(symbols) - 1)
        found, merged = ranks.find(symbols[at], symbols[after])
        return np.where((word[at] == word[after]) & (at != after), found, NO_RANK).astype(np.int32), merged

    rank, merged = pair_ranks(np.arange(len(symbols))) if len(symbols) else (np.zeros(0, np.int32), np.zeros(0, np.int32))
    while len(symbols):
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        sizes = np.diff(np.r_[first, len(word)])
        least = np.repeat(np.minimum.reduceat(rank, first), sizes)
        finished = least == NO_RANK
        at = np.flatnonzero((rank == least) & ~finished)
        at = at[np.r_[True, word[at[1:]] != word[at[:-1]]]] if len(at) else at
        keep = ~finished
        if finished.any():
            done_symbols.append(symbols[finished])
            done_words.append(word[finished])
        symbols[at] = merged[at]
        keep[at + 1] = False
        moved = np.cumsum(keep) - 1
        at = moved[at]
        symbols, word, rank, merged = symbols[keep], word[keep], rank[keep], merged[keep]
        for changed in (at, at[at > 0] - 1):
            if len(changed):
                rank[changed], merged[changed] = pair_ranks(changed)
    words = np.concatenate(done_words) if done_words else np.zeros(0, np.int64)
    order = np.argsort(words, kind="stable")
    tokens = np.concatenate(done_symbols)[order] if done_symbols else np.zeros(0, np.int32)
    return tokens, np.bincount(words, minlength=len(lengths))


class ByteVocabulary:
    """A byte-level vocabulary: ranks by token bytes, where a token's rank is its id."""

    def __init__(self, tokens: dict[bytes, int]):
        found = [(tokens[t[:k]] << 32 | tokens[t[k:]], i) for t, i in tokens.items() for k in range(1, len(t))
                 if t[:k] in tokens and t[k:] in tokens]
        pairs, ids = (np.array(x, dtype=np.int64) for x in zip(*found))
        self.ranks = PairRanks(pairs, ids.astype(np.int32), ids.astype(np.int32))
        self.of_byte = np.array([tokens[bytes([b])] for b in range(256)], dtype=np.int32)
        self.whole = tokens
        self.pieces = dict(zip(tokens.values(), tokens))

    def encode(self, words: list[bytes]) -> list[np.ndarray]:
        """Tokens of each word. A word that is a token itself is that token."""
        out: list = [self.whole.get(w) for w in words]
        rest = [i for i, known in enumerate(out) if known is None]
        data = np.frombuffer(b"".join(words[i] for i in rest), np.uint8)
        tokens, counts = merge_words(self.of_byte[data], np.array([len(words[i]) for i in rest], np.int64), self.ranks)
        for i, part in zip(rest, np.split(tokens, np.cumsum(counts)[:-1])):
            out[i] = part
        return [np.array([x], np.int32) if isinstance(x, int) else x for x in out]


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Tokens and ids of a rank file: a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in
            (line.split() for line in Path(path).read_bytes().splitlines() if line)}


def _encoder(tokens: dict[bytes, int]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(SPLIT_PATTERN).findall
        vocabulary = ByteVocabulary(tokens)
        known: dict[str, bytes] = {}
        for batch in batches:
            for a, b in slices(batch.column(1)):
                pieces = [split(text or "") for text in batch.column(1).slice(a, b - a).to_pylist()]
                if len(known) > REMEMBERED_PIECES:
                    known.clear()
                new = list({p for row in pieces for p in row if p not in known})
                for piece, ids in zip(new, vocabulary.encode([p.encode() for p in new])):
                    known[piece] = ids.astype("<u4").tobytes()
                ids = [b"".join([known[p] for p in row]) for row in pieces]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(ids, pa.binary())], names=["id", "ids"])

    return encode


def _decoder(tokens: dict[bytes, int]):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = {i: t for t, i in tokens.items()}
        for batch in batches:
            texts = [b"".join([pieces[i] for i in np.frombuffer(ids or b"", "<u4").tolist()]) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return decode


def encode_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: (id, ids), as little-endian unsigned 32-bit integers in a binary column."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_encoder(read_vocabulary(vocabulary_path)), f"id {kind}, ids binary")


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with the UTF-8 bytes of its ids in the column ``decoded``."""
    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "ids").mapInArrow(
        _decoder(read_vocabulary(vocabulary_path)), f"id {kind}, ids binary, decoded binary")

