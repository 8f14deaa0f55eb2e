"""Packing tokenized documents into training sequences of a fixed length with little padding.

Each task tokenizes its documents and packs them: no tokens are shuffled. Full sequences are cut off
long documents; what remains is cut into pieces of at most a quarter of a sequence and spread over
windows by Karmarkar-Karp differencing. That method starts with a partial partition per piece and
merges the two with the largest imbalance so that the fullest window of one meets the emptiest of
the other. If a window still exceeds the capacity, the group gets one more window.

Null and empty texts have just the end token. Repeated rows are packed each on their own. A table
without rows gives no sequences. Other columns of the input are not read, whatever their names.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from collections.abc import Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalyze.llm.bpe import PairRanks, merge_words
from qalyze.llm.words import Words, find_words, name_stretches, slices

#: Windows that are balanced together: more leave less padding, fewer take less time.
GROUP_WINDOWS = 96
#: Distinct words whose tokens a task remembers before it starts anew.
REMEMBERED_WORDS = 400_000


def balance(sizes: np.ndarray, windows: int) -> np.ndarray:
    """A window for each size, so that the windows' sums are near equal (Karmarkar-Karp differencing)."""
    n = len(sizes)
    sums: dict[int, np.ndarray] = {}
    for i, size in enumerate(sizes):
        sums[i] = np.zeros(windows, dtype=np.int64)
        sums[i][0] = size
    heap = [(-int(size), i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        merged = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(-merged, kind="stable")
        merged = merged[order]
        node = n + len(merges)
        merges.append((a, b, order))
        sums[node] = merged - merged[-1]
        heapq.heappush(heap, (-int(sums[node][0]), node))
    places = {n + len(merges) - 1 if merges else 0: np.arange(windows)}
    for node in range(n + len(merges) - 1, n - 1, -1):
        a, b, order = merges[node - n]
        back = np.empty(windows, dtype=np.int64)
        back[order] = places.pop(node)
        places[a], places[b] = back, back[::-1]
    return np.array([places[i][0] for i in range(n)], dtype=np.int64)


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A window for each size; no window holds more than ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        places = balance(sizes, windows)
        if np.bincount(places, weights=sizes).max() <= capacity:
            return places
        windows += 1


def split_marks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with a full stop or comma after a letter a-z cut off as a part of its own: starts, ends, bounds."""
    last, before = words.data[words.ends - 1], words.data[np.maximum(words.ends - 2, words.starts)]
    marked = ((last == ord(".")) | (last == ord(","))) & (before >= ord("a")) & (before <= ord("z"))
    part = np.repeat(np.arange(len(marked)), 1 + marked)
    is_mark = np.zeros(len(part), dtype=bool)
    is_mark[1:] = part[1:] == part[:-1]
    starts = np.where(is_mark, words.ends[part] - 1, words.starts[part])
    ends = np.where(is_mark, words.ends[part], words.ends[part] - marked[part])
    return starts, ends, np.searchsorted(starts, words.rows)


class LetterMerges:
    """Ids of words that are all lower-case letters of Latin-1, by the merges of a tokenizer file.

    Such words are a single unit of lower-casing byte-level tokenizers with ``</w>`` word ends, and
    merging them in bulk takes a fraction of the library's time. Other tokenizer files cover no word.
    """

    def __init__(self, tokenizer: dict):
        model, vocabulary = tokenizer["model"], tokenizer["model"]["vocab"]
        self.usable = model.get("end_of_word_suffix") == "</w>" and "Lowercase" in json.dumps(tokenizer["normalizer"])
        if self.usable:
            # Bytes that print stand for themselves in the vocabulary, the others for characters from 256 on.
            printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
            hidden = [b for b in range(256) if b not in printed]
            chars = {b: chr(b) for b in printed} | {b: chr(256 + k) for k, b in enumerate(hidden)}
            self.inner, self.last = (np.array([vocabulary[chars[b] + end] for b in range(256)], np.int32) for end in ("", "</w>"))
            merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
            pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
            self.ranks = PairRanks(pairs, np.arange(len(merges), dtype=np.int32), np.array([vocabulary[a + b] for a, b in merges], np.int32))

    def covers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which stretches hold only a-z and the letters from sharp s to y with diaeresis."""
        lead = data == 0xC3
        trail = (data >= 0x9F) & (data <= 0xBF) & (data != 0xB7)
        letter = (data >= ord("a")) & (data <= ord("z"))
        letter[:-1] |= lead[:-1] & trail[1:]
        letter[1:] |= lead[:-1] & trail[1:]
        sums = np.r_[0, np.cumsum(~letter)]
        return (sums[ends] == sums[starts]) & self.usable

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = ends - starts
        if not len(sizes):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        stops = np.cumsum(sizes)
        letters = data[np.repeat(starts - stops + sizes, sizes) + np.arange(stops[-1])]
        symbols = self.inner[letters]
        symbols[stops - 1] = self.last[letters[stops - 1]]
        return merge_words(symbols, sizes, self.ranks)


class WordTokenizer:
    """Token ids of whole lower-cased texts, with each distinct word tokenized once.

    Holds for tokenizers that ignore case, drop white space, and never join tokens across it or across
    the border between a letter and a punctuation mark.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letters = LetterMerges(json.loads(tokenizer_json))
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.starts, self.lengths = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, names: list[int]) -> None:
        """Remember the ids of stretches of ``data`` that are not known yet."""
        plain = self.letters.covers(data, starts, ends)
        ids, lengths = self.letters.encode(data, starts[plain], ends[plain])
        body = data.tobytes()
        other = [body[a:b].decode() for a, b in zip(starts[~plain].tolist(), ends[~plain].tolist())]
        encoding = self.tokenizer.encode(other, is_pretokenized=True, add_special_tokens=False)
        counts = np.bincount(np.array(encoding.word_ids, dtype=np.int64), minlength=len(other))
        lengths = np.concatenate([lengths, counts])
        self.slots.update(zip(names, range(len(self.slots), len(self.slots) + len(names))))
        order = np.empty(len(names), dtype=np.int64)
        order[np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])] = np.arange(len(names))
        self.starts = np.concatenate([self.starts, (len(self.ids) + np.cumsum(lengths) - lengths)[order]])
        self.lengths = np.concatenate([self.lengths, lengths[order]])
        self.ids = np.concatenate([self.ids, ids, np.array(encoding.ids, dtype=np.int32)])

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in a line, and where each row starts in them."""
        starts, ends, bounds = split_marks(words)
        names, first, inverse = np.unique(name_stretches(words.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.slots) > REMEMBERED_WORDS:
            self._forget()
        known = names.tolist()
        slots = np.fromiter(map(self.slots.get, known, repeat(-1)), np.int64, len(known))
        new = np.flatnonzero(slots < 0)
        if len(new):
            slots[new] = np.arange(len(self.slots), len(self.slots) + len(new))
            self._learn(words.data, starts[first[new]], ends[first[new]], names[new].tolist())
        slots = slots[inverse]
        lengths = self.lengths[slots]
        edges = np.zeros(len(slots) + 1, dtype=np.int64)
        np.cumsum(lengths, out=edges[1:])
        places = np.repeat(self.starts[slots] - edges[:-1], lengths) + np.arange(edges[-1])
        return self.ids[places], edges[bounds]


def _packer(tokenizer_json: str, capacity: int, end_id: int, with_ids: bool):
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_json)
        next_sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # pieces: row id, start, ids, tokens of the document
        tokens_waiting = 0

        def batch(pieces: list[tuple], sequences: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.RecordBatch:
            ids, starts, parts, totals = zip(*pieces)
            columns = [pa.array(ids, kind), pa.array(starts, pa.int64()), pa.array(map(len, parts), pa.int64()),
                       pa.array([zlib.crc32(p.astype("<u4").tobytes()) for p in parts], pa.int64()),
                       pa.array(totals, pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())]
            return pa.RecordBatch.from_arrays(columns + [pa.array(parts, pa.list_(pa.int32()))] * with_ids, names=names)

        def spread(kind: pa.DataType) -> pa.RecordBatch:
            sizes = np.array([len(p[2]) for p in waiting])
            windows = fill_windows(sizes, capacity)
            order = np.argsort(windows, kind="stable")
            before = np.cumsum(sizes[order]) - sizes[order]
            _, first, inverse = np.unique(windows[order], return_index=True, return_inverse=True)
            return batch([waiting[i] for i in order], next_sequence + inverse, before - before[first][inverse], kind)

        kind = pa.int64()
        for rows in batches:
            kind = rows.column(0).type
            for a, b in slices(rows.column(1)):
                ids, edges = tokenizer.encode(find_words(rows.column(1).slice(a, b - a), lower=True))
                full: list[tuple] = []
                for doc, s, e in zip(rows.column(0).slice(a, b - a).to_pylist(), edges, edges[1:]):
                    own = np.append(ids[s:e], np.int32(end_id))
                    whole = len(own) // capacity * capacity
                    full += [(doc, at, own[at:at + capacity], len(own)) for at in range(0, whole, capacity)]
                    rest = len(own) - whole
                    cuts = np.linspace(whole, len(own), -(-rest * 4 // capacity) + 1).astype(int) if rest else []
                    waiting += [(doc, int(x), own[x:y], len(own)) for x, y in zip(cuts, cuts[1:])]
                    tokens_waiting += rest
                    if tokens_waiting >= GROUP_WINDOWS * capacity:
                        done = spread(kind)
                        yield done
                        next_sequence = done.column(5)[-1].as_py() + 1
                        waiting, tokens_waiting = [], 0
                if full:
                    yield batch(full, next_sequence + np.arange(len(full)), np.zeros(len(full), np.int64), kind)
                    next_sequence += len(full)
        if waiting:
            yield spread(kind)

    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Pieces of documents and where they lie: (id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids).

    A document's tokens are the ids of its text and ``end_id``. ``start`` counts its tokens before the
    piece; ``offset`` is the piece's place in its sequence, gapless from 0. ``ids`` come ``with_ids``.
    The tokenizer is a file of the ``tokenizers`` library whose vocabulary drops white space.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = (f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + ", ids array<int>" * with_ids)
    return rows.mapInArrow(_packer(Path(tokenizer_path).read_text("utf-8"), capacity, end_id, with_ids), schema)
