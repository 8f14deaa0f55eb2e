"""Long passages that repeat across a corpus, found by recompression and cut from all but their first place.

Texts are recompressed in rounds: neighbouring equal words become one symbol, then pairs of symbols
become one, where a coin drawn from each symbol's name decides which pairs. A symbol's name follows
from its content alone, so equal passages get equal symbols everywhere, except near their borders. For
each symbol it is known which surrounding words its existence depends on.

Each window of words is represented by the longest symbol that depends on nothing outside the window.
Equal windows therefore have the same symbol. One pass over the corpus marks the symbols that occur
twice or more in a bit filter of fixed size; a second pass names all windows with marked symbols and
compares these names over all documents, which is exact. A filter that fills up on huge corpora lets more windows
through, but loses none.

Null and empty texts have no words. Rows that share an id count as one document seen again: they are
treated alike and are not repeats of each other at the same place. Rows without an id are left whole.
An empty table gives no rows. Other columns of the input are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalyze.llm.words import Words, find_words, mix, slices

ROUNDS = 5
#: Size of the filter of repeated symbols: 2**27 bits, 16 MB.
FILTER_BITS = 27
#: The filter is put together in this many parts.
FILTER_PARTS = 256
_STEP = 0xD1342543DE82EF95
_BACK = pow(_STEP, -1, 1 << 64)


def window_symbols(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``size`` words within a row: their first words, symbols, and where the symbols begin."""
    n, row = len(words.names), words.row_of_word()
    at = np.flatnonzero(row[:max(0, n - size + 1)] == row[size - 1:]) if n >= size else np.zeros(0, np.int64)
    if not len(at):
        return at, np.zeros(0, np.uint64), at
    best, place, length = words.names[at].copy(), at.copy(), np.ones(len(at), np.int64)

    # Neighbouring equal words are one symbol. It depends on the next word on either side.
    first = np.flatnonzero(np.r_[True, (words.names[1:] != words.names[:-1]) | (row[1:] != row[:-1])])
    starts, ends = first, np.r_[first[1:], n]
    names = np.where(ends - starts > 1, mix(words.names[first] + (ends - starts).astype(np.uint64)), words.names[first])
    row, left, right = row[first], starts - 1, ends + 1
    edge_left, edge_right = words.bounds[row] - 1, words.bounds[row + 1] + 1
    for step in range(ROUNDS):
        coin = (mix(names + np.uint64(1000 + step)) >> np.uint64(63)).astype(bool)
        beside = np.r_[row[1:] == row[:-1], False]
        joins = beside & ~coin & np.r_[coin[1:], False]
        joined = np.r_[False, joins[:-1]]
        # A symbol that stays alone depends on the neighbour it could have joined; at a text's end there is none to know.
        before, after = np.r_[0, left[:-1]], np.r_[right[1:], 0]
        has_before = np.r_[False, beside[:-1]]
        alone = ~joins & ~joined
        new_left = np.where(alone & coin, np.where(has_before, before, edge_left), left)
        new_right = np.where(alone & ~coin, np.where(beside, after, edge_right), right)
        new_right = np.where(joins, after, new_right)
        names = np.where(joins, mix(names * np.uint64(_STEP) + np.r_[names[1:], np.zeros(1, np.uint64)]), names)
        ends = np.where(joins, np.r_[ends[1:], 0], ends)
        keep = ~joined
        names, row, starts, ends = names[keep], row[keep], starts[keep], ends[keep]
        left, right, edge_left, edge_right = new_left[keep], new_right[keep], edge_left[keep], edge_right[keep]

        low, high = np.searchsorted(left, at), np.searchsorted(right, at + size, side="right") - 1
        for pick in (low, (low + high) // 2, high):
            pick = np.clip(pick, 0, len(names) - 1)
            better = (low <= high) & (ends[pick] - starts[pick] > length)
            best[better], place[better] = names[pick[better]], starts[pick[better]]
            length[better] = (ends[pick] - starts[pick])[better]
    return at, best, place


def _slot(symbols: np.ndarray) -> np.ndarray:
    return (mix(symbols + np.uint64(77)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _occurrences(size: int):
    """Filter slots of the symbols of all windows, once for each place, in a row for each part of the filter."""
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = (1 << FILTER_BITS) // FILTER_PARTS
        for batch in batches:
            for a, b in slices(batch.column(1)):
                _, symbols, places = window_symbols(find_words(batch.column(1).slice(a, b - a)), size)
                new = np.r_[True, (places[1:] != places[:-1]) | (symbols[1:] != symbols[:-1])] if len(places) else np.zeros(0, bool)
                slots = np.sort(_slot(symbols[new]))
                # Two of a kind say as much as many.
                slots = slots[np.r_[True, True, slots[2:] != slots[:-2]][:len(slots)]]
                cuts = np.searchsorted(slots, np.arange(FILTER_PARTS + 1) * width)
                parts = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts.astype(np.int32)),
                     pa.array([(slots[cuts[p]:cuts[p + 1]] - p * width).astype("<u4").tobytes() for p in parts], pa.binary())],
                    names=["part", "slots"])

    return occurrences


def _mark_repeated(rows: pa.Table) -> pa.Table:
    """The bits of one part of the filter: set where a slot was seen twice or more."""
    seen = np.zeros((1 << FILTER_BITS) // FILTER_PARTS, dtype=np.uint8)
    for slots in rows.column("slots"):
        found, counts = np.unique(np.frombuffer(slots.as_py(), "<u4"), return_counts=True)
        seen[found] = np.minimum(seen[found] + counts, 2)
    return pa.table({"part": rows.column("part").slice(0, 1), "bits": pa.array([np.packbits(seen > 1).tobytes()], pa.binary())})


def repeated_symbols(texts: DataFrame, size: int) -> np.ndarray:
    """The filter of symbols that occur twice or more in the corpus, as packed bits."""
    found = texts.mapInArrow(_occurrences(size), "part int, slots binary")
    parts = found.groupBy("part").applyInArrow(_mark_repeated, "part int, bits binary").toArrow()
    bits = np.zeros((FILTER_PARTS, (1 << FILTER_BITS) // FILTER_PARTS // 8), dtype=np.uint8)
    for part, marked in zip(parts.column(0).to_pylist(), parts.column(1).to_pylist()):
        bits[part] = np.frombuffer(marked, np.uint8)
    return bits.reshape(-1)


def _later_places(names: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of places (id, start) with window names: which come after another place of the same name, and which are the first."""
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    twin = np.zeros(len(names), dtype=bool)
    twin[order[1:][same]] = True
    twin[order[:-1][same]] = True
    later, rows = np.zeros(len(names), dtype=bool), np.flatnonzero(twin)
    rows = rows[np.lexsort((starts[rows], ids[rows], names[rows]))]
    if len(rows):
        head = np.r_[True, names[rows][1:] != names[rows][:-1]]
        first = rows[np.flatnonzero(head)[np.cumsum(head) - 1]]
        later[rows] = (ids[rows] != ids[first]) | (starts[rows] != starts[first])
    return later, ~later


def _candidate_windows(marked: np.ndarray, size: int, buckets: int):
    """Windows with repeated symbols, in a row for each bucket of symbols.

    Of equal windows in one slice of rows only the first is compared further; ``later`` says which
    are known to be repeats already.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        power = back = np.zeros(0, np.uint64)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                words = find_words(batch.column(1).slice(a, b - a))
                at, symbols, _ = window_symbols(words, size)
                slots = _slot(symbols)
                hit = (marked[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 == 1
                at, symbols = at[hit], symbols[hit]
                if not len(at):
                    continue
                if len(power) <= len(words.names):
                    power, back = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(words.names) + 1, x, np.uint64)]) for x in (_STEP, _BACK))
                sums = np.r_[np.uint64(0), np.cumsum(words.names * power[:len(words.names)])]
                names = mix((sums[at + size] - sums[at]) * back[at])
                row = words.row_of_word()[at]
                ids = np.asarray(batch.column(0).slice(a, b - a), dtype=np.int64)[row]
                starts = at - words.bounds[row]
                later, _ = _later_places(names, ids, starts)
                bucket = (mix(symbols) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) > 0])
                columns = []
                for values, dtype in ((names, "<u8"), (ids, "<i8"), (starts, "<i4"), (later, "u1")):
                    columns.append([x.astype(dtype).tobytes() for x in np.split(values[order], cuts[1:])])
                # A known repeat needs no name.
                columns[0] = [x[~y].astype("<u8").tobytes() for x, y in zip(np.split(names[order], cuts[1:]), np.split(later[order], cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(bucket[order][cuts].astype(np.int64)), *(pa.array(c, pa.binary()) for c in columns)],
                                                 names=["bucket", "names", "ids", "starts", "later"])

    return windows


def _compare_windows(rows: pa.Table) -> pa.Table:
    """Places of windows that repeat an earlier one, a row for each document: (id, starts)."""
    names, ids, starts, later = (np.frombuffer(b"".join(rows.column(c).to_pylist()), dtype)
                                 for c, dtype in (("names", "<u8"), ("ids", "<i8"), ("starts", "<i4"), ("later", "u1")))
    later = later.astype(bool)
    open_ = np.flatnonzero(~later)
    later[open_] = _later_places(names, ids[open_], starts[open_])[0]
    ids, starts = ids[later], starts[later]
    order = np.argsort(ids, kind="stable")
    ids, starts = ids[order], starts[order]
    cuts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, np.int64)
    return pa.table({"id": pa.array(ids[cuts], pa.int64()),
                     "starts": pa.array([x.tobytes() for x in np.split(starts, cuts[1:])] if len(ids) else [], pa.binary())})


def _cut(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (text or "").encode().split()
                n_words.append(len(words))
                if places:
                    covers = np.zeros(len(words) + 1, dtype=np.int64)
                    starts = np.unique(np.frombuffer(b"".join(places), "<i4"))
                    starts = starts[starts + size <= len(words)]
                    np.add.at(covers, starts, 1)
                    np.add.at(covers, starts + size, -1)
                    words = list(compress(words, (np.cumsum(covers)[:-1] == 0).tolist()))
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["id", "n_words", "n_removed", "kept_text"])

    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 20) -> DataFrame:
    """Texts without repeated passages: (id, n_words, n_removed, kept_text).

    A word is removed if a window of ``size`` words covers it whose words also start earlier: in a
    document with a smaller id, or earlier in the same one. Kept words are joined by one space.
    Ids are integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = texts.where("id IS NOT NULL")
    marked = repeated_symbols(known, size)
    buckets = 8 * max(32, docs.rdd.getNumPartitions())
    windows = known.mapInArrow(_candidate_windows(marked, size, buckets), "bucket long, names binary, ids binary, starts binary, later binary")
    places = windows.groupBy("bucket").applyInArrow(_compare_windows, "id long, starts binary")
    places = places.groupBy("id").agg(F.collect_list("starts").alias("places"))
    return texts.join(places, "id", "left").select("id", "text", "places").mapInArrow(
        _cut(size), "id long, n_words long, n_removed long, kept_text string")
