"""Phrase mining: word sequences that occur together more often than their parts suggest.

Each task cuts its documents into shards and builds a bidirectional FM-index over the word ids of each: the word
before every sorted suffix, and the word after every sorted prefix. A phrase is an interval in both orders. One step
extends all intervals by every word that follows them, which enumerates the phrases of a shard with their counts,
and how often another word of the same piece stands before and after them. Spark adds the shards up.

A phrase is at most as frequent as its parts, so phrases grow by one word per pass over the corpus, and only from
frequent ones. Tasks know those from a bitmap of fixed size over phrase hashes. Rare phrases may slip through it,
frequent ones never get lost, and exact totals decide in the end.

Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at spaces and tabs; A-Z count as
a-z. Phrases never span pieces, documents or languages. A null language counts as ``und``, a null text as empty.
Repeated rows count each time. An empty table gives no phrases. Other columns are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalyze.llm.words import mix, name_stretches, slices, utf8
from qalyze.session import stage

#: Words per shard; an index needs about 100 bytes for each.
SHARD_WORDS = 1 << 19
#: Most bits of the bitmap of frequent phrases (16 MB); it has 16 bits per phrase while that is enough.
FILTER_BITS = 1 << 27

_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IS_WORD = ~_IS_BREAK
_IS_WORD[[0x20, 0x09]] = False
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += 32
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_NAME_BYTES = 8
_BATCH_ROWS = 50_000


class _Tokens(NamedTuple):
    data: np.ndarray  # lower-cased UTF-8 bytes of all rows
    starts: np.ndarray
    ends: np.ndarray
    names: np.ndarray  # uint64 per word; the same word has another name in another language
    rows: np.ndarray
    is_first: np.ndarray  # whether a word begins a piece


def _tokens(texts: pa.Array, langs: pa.Array) -> _Tokens:
    data, bounds = utf8(texts)
    data = _LOWERED[data]
    # Rows get a gap after their last byte, so that words of neighbouring rows stay apart.
    inside = np.zeros(len(data) + len(texts), dtype=bool)
    rows_of_bytes = np.repeat(np.arange(len(texts)), np.diff(bounds))
    inside[np.arange(len(data)) + rows_of_bytes] = _IS_WORD[data]
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    rows = np.searchsorted(bounds[1:] + np.arange(1, len(texts) + 1), starts, side="right")
    starts, ends = starts - rows, ends - rows
    breaks = np.concatenate([[0], np.cumsum(_IS_BREAK[data])])[starts]
    is_first = np.ones(len(starts), dtype=bool)
    is_first[1:] = (np.diff(breaks) > 0) | (np.diff(rows) > 0)
    lang_data, lang_bounds = utf8(langs)
    lang_names = name_stretches(lang_data, lang_bounds[:-1], lang_bounds[1:])
    return _Tokens(data, starts, ends, mix(name_stretches(data, starts, ends) ^ mix(lang_names[rows] + _SPREAD)), rows,
                   is_first)


class Phrases(NamedTuple):
    """Phrases of one length: their words, and their intervals among sorted suffixes and sorted prefixes."""

    words: np.ndarray  # ids, one row per phrase
    suffixes: np.ndarray  # first row among suffixes that start with the phrase
    prefixes: np.ndarray  # first row among prefixes that end with it
    counts: np.ndarray

    def where(self, keep: np.ndarray) -> Phrases:
        return Phrases(*(column[keep] for column in self))


class PhraseIndex:
    """Bidirectional FM-index of word ids from 1 on, with 0 between pieces, for phrases of up to ``depth`` words."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text = text
        suffixes, prefixes = self._sorted(text, depth), self._sorted(text[::-1], depth)
        prefixes = len(text) - 1 - prefixes
        self.after = np.append(text, 0)[prefixes + 1]
        self._last = text[prefixes]
        row_of_prefix = np.empty(len(text) + 1, dtype=np.int64)
        row_of_prefix[prefixes] = np.arange(len(text))
        self._longer = row_of_prefix[np.minimum(prefixes + 1, len(text) - 1)]
        before = np.append(text, 0)[suffixes - 1]
        self._preceded = np.concatenate([[0], np.cumsum(before > 0)])
        self._followed = np.concatenate([[0], np.cumsum(self.after > 0)])

    @staticmethod
    def _sorted(text: np.ndarray, depth: int) -> np.ndarray:
        """Positions in the order of the ``depth`` words from each on."""
        padded = np.concatenate([text, np.zeros(depth, dtype=np.int64)])
        at = np.arange(len(text))
        rank, order = text, None
        for step in range(1, depth) if depth > 1 else (0,):
            following = padded[step:step + len(text)] if step else 0
            if len(text) < 1 << 21:  # rank, next word and position share 63 bits, which sort faster than indices
                packed = np.sort((rank << 42) | (following << 21) | at)
                order, keys = packed & ((1 << 21) - 1), packed >> 21
            else:
                keys = rank * (len(text) + 1) + following
                order = np.argsort(keys, kind="stable")
                keys = keys[order]
            rank = np.empty(len(text), dtype=np.int64)
            rank[order] = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
        return order

    def single_words(self) -> Phrases:
        counts = np.bincount(self.text, minlength=1)
        first = np.concatenate([[0], np.cumsum(counts)[:-1]])
        words = np.flatnonzero(counts[1:]) + 1
        return Phrases(words[:, None], first[words], first[words], counts[words])

    def extend_right(self, phrases: Phrases) -> Phrases:
        """Every phrase followed by every word that stands after it in the same piece."""
        ends = np.cumsum(phrases.counts)
        owner = np.repeat(np.arange(len(ends)), phrases.counts)
        rows = np.arange(len(owner)) - np.repeat(ends - phrases.counts, phrases.counts) + phrases.prefixes[owner]
        word = self.after[rows]
        goes_on = word > 0
        # Prefixes that end one word later lie together by that word and, within it, by the phrase before it.
        owners = np.full(len(self.text), -1)
        owners[self._longer[rows[goes_on]]] = owner[goes_on]
        found = np.flatnonzero(owners >= 0)
        owner, word = owners[found], self._last[found]
        is_new = np.ones(len(found), dtype=bool)
        is_new[1:] = (np.diff(owner) != 0) | (np.diff(word) != 0)
        at = np.flatnonzero(is_new)
        counts = np.diff(np.append(at, len(found)))
        owner, word, prefixes = owner[at], word[at], found[at]
        # Suffixes that start with a phrase are sorted by what follows it: ends of pieces first, then by word.
        order = np.lexsort([word, owner])
        within = np.cumsum(counts[order]) - counts[order]
        first = np.flatnonzero(np.diff(owner[order], prepend=-1))
        within -= np.repeat(within[first], np.diff(np.append(first, len(order))))
        suffixes = np.empty(len(at), dtype=np.int64)
        ended = phrases.counts - np.bincount(owner, weights=counts, minlength=len(ends)).astype(np.int64)
        suffixes[order] = (phrases.suffixes + ended)[owner[order]] + within
        return Phrases(np.column_stack([phrases.words[owner], word]), suffixes, prefixes, counts)

    def preceded(self, phrases: Phrases) -> np.ndarray:
        """How often another word of the same piece stands before each phrase."""
        return self._preceded[phrases.suffixes + phrases.counts] - self._preceded[phrases.suffixes]

    def followed(self, phrases: Phrases) -> np.ndarray:
        """How often another word of the same piece stands after each phrase."""
        return self._followed[phrases.prefixes + phrases.counts] - self._followed[phrases.prefixes]


def _hashes(names: np.ndarray) -> np.ndarray:
    """A hash per row of word names."""
    out = np.full(len(names), names.shape[1], dtype=np.uint64)
    for column in names.T:
        out = mix(out * _SPREAD + column)
    return out


def _may_be_frequent(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    at = _hashes(names) & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _shard_phrases(names: np.ndarray, is_first: np.ndarray, length: int, filters: Sequence[np.ndarray]
                   ) -> Iterator[pa.RecordBatch]:
    """Phrases of ``length`` words in one shard whose shorter parts may all be frequent."""
    ids, vocabulary = pd.factorize(names)
    index = PhraseIndex(np.insert(ids + 1, np.flatnonzero(is_first), 0), length)
    phrases = index.single_words()
    for bits in filters:
        phrases = index.extend_right(phrases.where(_may_be_frequent(bits, vocabulary[phrases.words - 1])))
        phrases = phrases.where(_may_be_frequent(bits, vocabulary[phrases.words[:, 1:] - 1]))
    keys = np.ascontiguousarray(vocabulary[phrases.words - 1]).tobytes()
    phrase = pa.FixedSizeBinaryArray.from_buffers(pa.binary(_NAME_BYTES * length), len(phrases.counts),
                                                  [None, pa.py_buffer(keys)]).cast(pa.binary())
    found = pa.RecordBatch.from_arrays([phrase, pa.array(phrases.counts), pa.array(index.preceded(phrases)),
                                        pa.array(index.followed(phrases))],
                                       names=["phrase", "f", "preceded", "followed"])
    yield from (found.slice(at, _BATCH_ROWS) for at in range(0, found.num_rows, _BATCH_ROWS))


def _count_phrases(docs: DataFrame, length: int, filters: Sequence[np.ndarray], min_count: int) -> DataFrame:
    """Phrases of ``length`` words that occur at least ``min_count`` times: (phrase, f, preceded, followed)."""
    shared = docs.sparkSession.sparkContext.broadcast(list(filters))

    def enumerate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, is_first, held = [], [], 0
        for batch in batches:
            for a, b in slices(batch.column("text")):
                tokens = _tokens(batch.column("text")[a:b], batch.column("lang")[a:b])
                names.append(tokens.names)
                is_first.append(tokens.is_first)
                held += len(tokens.names)
                if held >= SHARD_WORDS:
                    yield from _shard_phrases(np.concatenate(names), np.concatenate(is_first), length, shared.value)
                    names, is_first, held = [], [], 0
        if held:
            yield from _shard_phrases(np.concatenate(names), np.concatenate(is_first), length, shared.value)

    found = docs.mapInArrow(enumerate_shards, "phrase binary, f long, preceded long, followed long")
    # Shards have added up their own phrases, so rows go straight to where the totals are formed.
    totals = found.repartition("phrase").groupBy("phrase").agg(*(F.sum(c).alias(c) for c in ("f", "preceded", "followed")))
    return stage(totals.where(F.col("f") >= min_count), f"phrases-{length}")


def _frequency_filter(phrases: DataFrame, length: int) -> np.ndarray:
    """Bitmap over the hashes of ``phrases``, as bytes."""
    size = 1 << 10
    while size < min(FILTER_BITS, 16 * phrases.count()):
        size *= 2

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.frombuffer(b"".join(batch.column("phrase").to_pylist()), dtype=np.uint64).reshape(-1, length)
            at = (_hashes(names) & np.uint64(size - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(np.int64(1) << (at & 63))], names=["at", "bit"])

    set_bits = phrases.select("phrase").mapInArrow(positions, "at long, bit long").groupBy("at").agg(F.bit_or("bit").alias("bits"))
    found = set_bits.toArrow()
    out = np.zeros(size // 64, dtype=np.int64)
    out[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return out.view(np.uint8)


def _count_words(docs: DataFrame) -> DataFrame:
    """Every word of every language: (phrase, lang, word, f)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                langs = batch.column("lang")[a:b]
                tokens = _tokens(batch.column("text")[a:b], langs)
                names, at, counts = np.unique(tokens.names, return_index=True, return_counts=True)
                body = tokens.data.tobytes()
                words = [body[s:e].decode("utf-8", "replace") for s, e in zip(tokens.starts[at], tokens.ends[at])]
                keys = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(_NAME_BYTES), len(names), [None, pa.py_buffer(names.tobytes())]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [keys, langs.take(pa.array(tokens.rows[at])).cast(pa.string()), pa.array(words, pa.string()), pa.array(counts)],
                    names=["phrase", "lang", "word", "f"])

    found = docs.mapInArrow(count, "phrase binary, lang string, word string, f long")
    return stage(found.groupBy("phrase", "lang", "word").agg(F.sum("f").alias("f")), "words")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 3,
                 min_count: int = 10, absorbed_percent: int = 50) -> DataFrame:
    """Score all phrases of 2 to ``max_words`` words that occur at least ``min_count`` times in their language.

    Returns (lang, phrase, words, a, l, r, n, score, preceded, followed). ``a`` is the phrase's count and ``n`` the
    number of words in its language. Cut in two, its parts occur ``l`` and ``r`` times, and its score is
    floor(1000000 * a * a / (l * r)); the cut with the lowest score counts, then the one with the shorter first part.
    A phrase is left out if a longer one holds it and occurs at least ``absorbed_percent`` % as often.
    """
    docs = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    words = _count_words(docs)
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = words.where(F.col("f") >= min_count)
    counts, filters = [frequent.select("phrase", "f")], [_frequency_filter(frequent, 1)]
    phrases = None
    for length in range(2, max_words + 1):
        level = _count_phrases(docs, length, filters, min_count)
        phrases = level if phrases is None else phrases.union(level)
        counts.append(level.select("phrase", "f"))
        if length < max_words:
            filters.append(_frequency_filter(level, length))
    parts = counts[0]
    for level in counts[1:]:
        parts = parts.union(level)

    # The counts of both parts of every cut.
    size = F.octet_length("phrase")
    cut = F.explode(F.sequence(F.lit(1), (size / _NAME_BYTES).cast("int") - 1))
    cuts = phrases.select("phrase", F.col("f").alias("a"), "preceded", "followed", cut.alias("k")).select(
        "*", F.expr(f"substring(phrase, 1, {_NAME_BYTES} * k)").alias("first"),
        F.expr(f"substring(phrase, {_NAME_BYTES} * k + 1)").alias("rest"))
    cuts = (cuts.join(parts.select(F.col("phrase").alias("first"), F.col("f").alias("l")), "first")
            .join(parts.select(F.col("phrase").alias("rest"), F.col("f").alias("r")), "rest"))
    exact = {c: F.col(c).cast("decimal(38,0)") for c in "alr"}
    cuts = cuts.withColumn("square", F.lit(1000000).cast("decimal(38,0)") * exact["a"] * exact["a"]).withColumn(
        "product", exact["l"] * exact["r"]).withColumn("score", F.expr("square div product"))
    scored = cuts.groupBy("phrase", "a", "preceded", "followed").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # The most frequent phrase that is one word longer; no phrase that is longer still can be more frequent.
    held = phrases.where(size > 2 * _NAME_BYTES).select(F.col("f").alias("longer"), F.explode(F.array(
        F.expr(f"substring(phrase, 1, octet_length(phrase) - {_NAME_BYTES})"),
        F.expr(f"substring(phrase, {_NAME_BYTES + 1})"))).alias("phrase"))
    held = held.groupBy("phrase").agg(F.max("longer").alias("longer"))
    absorbed = F.coalesce(F.col("longer") * 100 >= F.col("a") * absorbed_percent, F.lit(False))
    kept = scored.join(held, "phrase", "left").where(~absorbed)

    # Words in place of their names.
    spelled = kept.select("phrase", F.posexplode(F.sequence(F.lit(1), size, F.lit(_NAME_BYTES))).alias("at", "byte")).select(
        "phrase", "at", F.expr(f"substring(phrase, byte, {_NAME_BYTES})").alias("name"))
    spelled = spelled.join(frequent.select(F.col("phrase").alias("name"), "lang", "word"), "name").groupBy("phrase").agg(
        F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    return (kept.join(spelled, "phrase").join(sizes, "lang").select(
        "lang", F.array_join("words.word", " ").alias("phrase"), F.size("words").alias("words"), "a", "cut.l", "cut.r", "n",
        "cut.score", "preceded", "followed"))


def top_phrases(mined: DataFrame, k: int = 2000) -> DataFrame:
    """The ``k`` best phrases of each language, with ``rank`` from 1: by score, count, then phrase."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return mined.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
