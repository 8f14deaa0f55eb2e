"""Scores of whole texts under a hierarchical Pitman-Yor language model of the corpus.

Words, with A-Z as a-z, are dishes, and each context is a restaurant whose customers are the words seen
in it. A context is the word before. The most frequent words have a restaurant each; rarer words, which
have few customers, share further ones by a hash. All contexts have the unigram restaurant as their
parent, which draws from a uniform base over the known words and one unknown word.

Seating is sampled by Gibbs sweeps from one table for each dish on: all customers of a dish are seated anew, given the tables that the
last sweep left in every restaurant. Predictive probabilities are averaged over the last sweeps.

Pairs of a context and a frequent word are spread over tasks by a hash of the pair, so that no word or
context can fill a task. Pairs with a rare word lie together by word. Texts are scored where the pairs
are, and sums for each document travel back; pairs so frequent that only a bounded number of them can
exist are scored where the texts are.

Null and empty texts have just the end token. Rows without an id are left out; rows that share an id
are summed as one document. An empty table gives no rows; if nothing is left to learn from, all words
are unknown. Other columns of the input are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalyze.llm.words import find_words, mix, slices
from qalyze.session import stage

#: Words with a restaurant of their own, and restaurants that all rarer words share. Every task receives a few numbers for each.
FREQUENT_WORDS, SHARED = 1 << 18, 1 << 16
#: A pair is scored beside the texts if at least one in so many tokens is the second word of it; no more such pairs can exist.
PAIR_SHARE = 1 << 20
SWEEPS, AVERAGED = 4, 2
DISCOUNT, STRENGTH = 0.8, 1.0
#: Name of the token that ends every text; no word is likely to have it.
END = np.uint64(0x0123456789ABCDEF)
#: Tokens that a task gathers before it passes them on.
GATHERED = 500_000
#: Bytes of text for each bucket of pairs. A task holds one bucket at a time, so buckets must not grow with the corpus.
BUCKET_BYTES = 6_000_000
#: Rows that sums over all contexts are cut into, to be added up by several tasks.
SUM_PARTS = 16

#: Buckets are large rows: each is a row group of its own, so that who reads a file does not hold all of its buckets.
ONE_BY_ONE = {"parquet.block.row.count.limit": "1", "parquet.enable.dictionary": "false"}

COUNTS = "bucket long, codes binary, n_codes binary, names binary, contexts binary, n_names binary"
SUMS = "id long, n_tokens long, n_known long, base_score double, score double"


def _by_byte(values: np.ndarray) -> bytes:
    """Their number, then the integers compressed, with all first bytes before all second ones: mostly zeros."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + (pa.compress(planes, codec="lz4_raw", asbytes=True) if planes else b"")


def _read_by_byte(data: bytes | pa.Buffer) -> np.ndarray:
    data = memoryview(data)
    size = 8 * int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], size, codec="lz4_raw") if size else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _pack(values: np.ndarray) -> bytes:
    """Sorted integers as steps."""
    return _by_byte(np.diff(values, prepend=0))


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(_read_by_byte(data))


def _cut(buckets: np.ndarray, count: int) -> np.ndarray:
    """Where each bucket starts in sorted ``buckets``, and the end."""
    return np.searchsorted(buckets, np.arange(count + 1))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and name of every token; an end token closes each row."""
    words = find_words(texts, lower=True)
    n_rows = len(words.bounds) - 1
    row = np.concatenate([words.row_of_word(), np.arange(n_rows)])
    order = np.argsort(row, kind="stable")
    return row[order], np.concatenate([words.names, np.full(n_rows, END)])[order]


class Dictionary(NamedTuple):
    """The most frequent words, sorted by name, and sizes of the whole training text."""

    names: np.ndarray
    counts: np.ndarray
    known: int
    train_tokens: int

    def find(self, names: np.ndarray) -> np.ndarray:
        """Places in the dictionary, -1 for rare words."""
        if not len(self.names):
            return np.full(len(names), -1)
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        return np.where(self.names[at] == names, at, -1)

    @property
    def contexts(self) -> int:
        return len(self.names) + SHARED

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, name, place in the dictionary and context of every token."""
        row, names = _tokens(texts)
        place = self.find(names)
        shared = len(self.names) + (mix(names + np.uint64(3)) % np.uint64(SHARED)).astype(np.int64)
        own = np.where(place >= 0, place, shared)
        start = self.find(np.array([END]))[0]
        first = start if start >= 0 else len(self.names) + int(mix(np.array([END + np.uint64(3)]))[0] % np.uint64(SHARED))
        return row, names, place, np.r_[first, own[:-1]] if len(own) else own

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.1) / (self.train_tokens + 0.1 * (self.known + 1)))


def _sum_equal(counts: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys, sorted by the first, then the second, with the counts of equal ones summed."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    keys = tuple(k[order] for k in keys)
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    return *(k[first] for k in keys), np.add.reduceat(counts[order], first) if len(first) else counts


def _gather(read, pack, most: int = GATHERED):
    """A task that passes on what ``read`` finds in slices of texts, once enough tokens are together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, gathered = [], 0
        for batch in batches:
            for a, b in slices(batch.column(1)):
                parts.append(read(batch.slice(a, b - a)))
                gathered += len(parts[-1][0])
                if gathered > most:
                    yield pack(*(np.concatenate(x) for x in zip(*parts)))
                    parts, gathered = [], 0
        if parts:
            yield pack(*(np.concatenate(x) for x in zip(*parts)))

    return run


def build_dictionary(docs: DataFrame, buckets: int) -> Dictionary:
    """Count the words of the rows of ``docs`` (id, text) and keep the most frequent ones."""
    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_tokens(batch.column(1))[1], return_counts=True)

    def pack(names: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        names, counts = _sum_equal(counts, names)
        bucket = names % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = _cut(bucket[order], buckets)
        rows = [order[a:b] for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array([names[r].astype("<u8").tobytes() for r in rows]),
                                           pa.array([counts[r].astype("<i8").tobytes() for r in rows])], names=["bucket", "names", "counts"])

    def merge(rows: pa.Table) -> pa.Table:
        """Words seen more than once, and a row without a name for the totals."""
        names, counts = _sum_equal(*(np.frombuffer(b"".join(rows.column(c).to_pylist()), kind) for c, kind in (("counts", "<i8"), ("names", "<u8"))))
        top = np.argsort(-counts, kind="stable")[:FREQUENT_WORDS]
        top = top[counts[top] > 1]
        return pa.table({"name": pa.array([None, *names[top].view(np.int64).tolist()], pa.int64()),
                         "n": pa.array(np.r_[counts.sum(), counts[top]], pa.int64()), "known": pa.array(np.r_[len(names), np.zeros(len(top))].astype(np.int64))})

    found = docs.mapInArrow(_gather(read, pack), "bucket long, names binary, counts binary").groupBy("bucket").applyInArrow(
        merge, "name long, n long, known long")
    found = found.orderBy(F.col("name").isNotNull(), F.desc("n"), "name").limit(FREQUENT_WORDS + buckets).toArrow()
    totals, top = found.filter(found.column("name").is_null()), found.filter(found.column("name").is_valid())
    names = np.asarray(top.column("name"), dtype=np.int64).view(np.uint64)
    order = np.argsort(names)
    return Dictionary(names[order], np.asarray(top.column("n"), dtype=np.int64)[order], sum(totals.column("known").to_pylist()), sum(totals.column("n").to_pylist()))


class Pairs(NamedTuple):
    """Training counts of a bucket: of frequent words by code (word * contexts + context), of rare ones by name and context."""

    codes: np.ndarray
    n_codes: np.ndarray
    names: np.ndarray
    contexts: np.ndarray
    n_names: np.ndarray

    def pack(self) -> tuple[bytes, ...]:
        return (_pack(self.codes), _by_byte(self.n_codes), self.names.astype("<u8").tobytes(),
                self.contexts.astype("<i4").tobytes(), _by_byte(self.n_names))


def _read_pairs(rows: pa.Table | pa.RecordBatch) -> Iterator[Pairs]:
    """The pairs of each row, one row at a time."""
    for k in range(rows.num_rows):
        codes, n_codes, names, contexts, n_names = (rows.column(c)[k].as_py() for c in Pairs._fields)
        yield Pairs(_unpack(codes), _read_by_byte(n_codes), np.frombuffer(names, "<u8"), np.frombuffer(contexts, "<i4"), _read_by_byte(n_names))


def _bucket_of(codes: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(codes.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def count_pairs(docs: DataFrame, shared: Broadcast, buckets: int) -> DataFrame:
    """Counts of all pairs of a context and a word in ``docs``, in one row for each bucket; ``shared`` holds the dictionary."""
    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = shared.value
        _, names, place, contexts = words.read(batch.column(1))
        return np.where(place >= 0, place * words.contexts + contexts, -1), names, contexts.astype(np.int32)

    def pack(codes: np.ndarray, names: np.ndarray, contexts: np.ndarray) -> pa.RecordBatch:
        rare = codes < 0
        codes, n_codes = np.unique(codes[~rare], return_counts=True)
        names, contexts, n_names = _sum_equal(np.ones(int(rare.sum()), np.int64), names[rare], contexts[rare])
        bucket, name_bucket = _bucket_of(codes, buckets), names % np.uint64(buckets)
        order, name_order = np.argsort(bucket, kind="stable"), np.argsort(name_bucket, kind="stable")
        cuts, name_cuts = _cut(bucket[order], buckets), _cut(name_bucket[name_order], buckets)
        rows = []
        for k in range(buckets):
            own, named = order[cuts[k]:cuts[k + 1]], name_order[name_cuts[k]:name_cuts[k + 1]]
            rows.append(Pairs(codes[own], n_codes[own], names[named], contexts[named], n_names[named]).pack())
        return pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), *(pa.array(x, pa.binary()) for x in zip(*rows))], names=["bucket", *Pairs._fields])

    def merge(rows: pa.Table) -> pa.Table:
        found = Pairs(*(np.concatenate(x) for x in zip(*_read_pairs(rows))))
        codes, n_codes = _sum_equal(found.n_codes, found.codes)
        whole = Pairs(codes, n_codes, *_sum_equal(found.n_names, found.names, found.contexts))
        return pa.table({"bucket": rows.column("bucket").slice(0, 1), **{c: pa.array([x], pa.binary()) for c, x in zip(Pairs._fields, whole.pack())}})

    return stage(docs.mapInArrow(_gather(read, pack), COUNTS).groupBy("bucket").applyInArrow(merge, COUNTS), "pairs", ONE_BY_ONE)


def _seat(customers: np.ndarray, new_table: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables after seating the customers of each dish one after another, large crowds in small groups.

    ``new_table`` is the weight of opening a table: strength and discounted tables of the restaurant,
    times the parent's probability of the dish.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    seated, active = tables.copy(), np.flatnonzero(customers > 1)
    while len(active):
        group = np.minimum(1 + seated[active] // 8, customers[active] - seated[active])
        old = seated[active] - DISCOUNT * tables[active]
        tables[active] += rng.binomial(group, new_table[active] / (new_table[active] + old))
        seated[active] += group
        active = active[seated[active] < customers[active]]
    return tables


class Sweep(NamedTuple):
    """State that a sweep leaves: tables of each context, probabilities of frequent words, size of the unigram restaurant."""

    tables: np.ndarray
    likely: np.ndarray
    parent_customers: float
    parent_tables: float

    def open_parent(self, known: int) -> float:
        return (STRENGTH + DISCOUNT * self.parent_tables) / (known + 1)

    def unigram(self, customers: np.ndarray, tables: np.ndarray | int, known: int) -> np.ndarray:
        """Probabilities of words with these customers and tables in the unigram restaurant."""
        return (customers - DISCOUNT * tables + self.open_parent(known)) / (STRENGTH + self.parent_customers)


class RareSeats(NamedTuple):
    """Seats of a bucket's rare words after a sweep, and the words' unigram probabilities."""

    tables: np.ndarray
    parent_customers: np.ndarray
    parent_tables: np.ndarray
    likely: np.ndarray


class Model(NamedTuple):
    """What scoring needs besides the seats of single pairs."""

    words: Dictionary
    customers: np.ndarray  # of each context
    start: Sweep
    history: list[Sweep]

    def fallback(self, contexts: np.ndarray) -> np.ndarray:
        """Averaged sweeps by contexts: the share of probability that is left to the parent."""
        return np.array([(STRENGTH + DISCOUNT * s.tables[contexts]) / (STRENGTH + self.customers[contexts]) for s in self.history[-AVERAGED:]])

    def seat_frequent(self, bucket: int, pairs: Pairs, sweep: int) -> np.ndarray:
        """Tables of frequent words; random draws depend only on bucket and sweep, so a task can run again."""
        last = [self.start, *self.history][sweep]
        word, context = np.divmod(pairs.codes, self.words.contexts)
        return _seat(pairs.n_codes, (STRENGTH + DISCOUNT * last.tables[context]) * last.likely[word], np.random.default_rng([bucket, sweep, 0]))

    def seat_rare(self, bucket: int, pairs: Pairs, sweeps: int) -> tuple[np.ndarray, list[RareSeats]]:
        """Where each rare word starts, and the seats after each sweep."""
        known = self.words.known
        first = np.flatnonzero(np.r_[True, pairs.names[1:] != pairs.names[:-1]][:len(pairs.names)])
        word = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(pairs.names)]))
        out, likely = [], self.start.unigram(np.diff(np.r_[first, len(pairs.names)]), 1, known)
        for sweep, last in enumerate([self.start, *self.history][:sweeps]):
            rng = np.random.default_rng([bucket, sweep, 1])
            tables = _seat(pairs.n_names, (STRENGTH + DISCOUNT * last.tables[pairs.contexts]) * likely[word], rng)
            parents = np.add.reduceat(tables, first) if len(first) else tables
            parent_tables = _seat(parents, np.full(len(parents), last.open_parent(known)), rng)
            if sweep < len(self.history):
                likely = self.history[sweep].unigram(parents, parent_tables, known)
            out.append(RareSeats(tables, parents, parent_tables, likely))
        return first, out

    def predict_frequent(self, bucket: int, pairs: Pairs) -> np.ndarray:
        """log10 probabilities of the bucket's seen pairs with frequent words."""
        word, context = np.divmod(pairs.codes, self.words.contexts)
        own = np.array([pairs.n_codes - DISCOUNT * self.seat_frequent(bucket, pairs, s) for s in range(SWEEPS - AVERAGED, SWEEPS)])
        return np.log10((own / (STRENGTH + self.customers[context]) + self.fallback(context) * self.likely(word)).mean(axis=0))

    def likely(self, words: np.ndarray) -> np.ndarray:
        return np.array([s.likely[words] for s in self.history[-AVERAGED:]])


def _load(shared: list[Broadcast]) -> Model:
    """The model from its parts, each of which reaches an executor once: dictionary, start, sweeps."""
    words, (customers, start), *history = (part.value for part in shared)
    return Model(words, customers, start, history)


def _add_up(rows: DataFrame) -> np.ndarray:
    """The sum of vectors that tasks give in ``SUM_PARTS`` parts each (part, sums)."""
    def add(same: pa.Table) -> pa.Table:
        sums = np.sum([_read_by_byte(x) for x in same.column("sums").to_pylist()], axis=0)
        return pa.table({"part": same.column("part").slice(0, 1), "sums": pa.array([_by_byte(sums)], pa.binary())})

    found = rows.groupBy("part").applyInArrow(add, "part long, sums binary").toArrow().sort_by("part")
    return np.concatenate([np.zeros(0, np.int64), *map(_read_by_byte, found.column("sums").to_pylist())])


def _in_parts(sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(SUM_PARTS)), pa.array([_by_byte(x) for x in np.array_split(sums, SUM_PARTS)], pa.binary())],
                                      names=["part", "sums"])


def fit(docs: DataFrame, buckets: int) -> tuple[list[Broadcast], DataFrame]:
    """Learn from all rows of ``docs`` (id, text): the parts of the model, and the counts of pairs by bucket."""
    words, share = build_dictionary(docs, buckets), docs.sparkSession.sparkContext.broadcast
    shared = [share(words)]
    pairs = count_pairs(docs, shared[0], buckets)
    size, contexts = len(words.names), words.contexts

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Customers by context, and what a first seating with one table for each dish comes to."""
        sums = np.zeros(2 * contexts + size, np.int64)
        for batch in batches:
            for found in _read_pairs(batch):
                word, context = np.divmod(found.codes, contexts)
                for where, counts in ((context, found.n_codes), (found.contexts, found.n_names)):
                    sums[:contexts] += np.bincount(where, weights=counts, minlength=contexts).astype(np.int64)
                    sums[contexts:2 * contexts] += np.bincount(where, minlength=contexts)
                sums[2 * contexts:] += np.bincount(word, minlength=size)
        yield _in_parts(sums)

    sums = _add_up(pairs.mapInArrow(begin, "part long, sums binary"))
    customers, tables, parents = np.split(sums if len(sums) else np.zeros(2 * contexts + size, np.int64), [contexts, 2 * contexts])
    start = Sweep(tables.astype(np.float32), parents, float(tables.sum()), float(words.known))
    last = start._replace(likely=start.unigram(parents, 1, words.known).astype(np.float32))
    shared.append(share((customers.astype(np.float32), last)))
    for sweep in range(SWEEPS):
        def seat(batches: Iterator[pa.RecordBatch], shared: tuple = tuple(shared), sweep: int = sweep) -> Iterator[pa.RecordBatch]:
            """Tables by context, tables by frequent word, customers and tables of rare words in the unigram restaurant."""
            model, sums = _load(shared), np.zeros(contexts + size + 2, np.int64)
            for batch in batches:
                for bucket, found in zip(batch.column(0).to_pylist(), _read_pairs(batch)):
                    word, context = np.divmod(found.codes, contexts)
                    tables = model.seat_frequent(bucket, found, sweep)
                    rare = model.seat_rare(bucket, found, sweep + 1)[1][-1]
                    sums[:contexts] += np.bincount(context, weights=tables, minlength=contexts).astype(np.int64)
                    sums[:contexts] += np.bincount(found.contexts, weights=rare.tables, minlength=contexts).astype(np.int64)
                    sums[contexts:-2] += np.bincount(word, weights=tables, minlength=size).astype(np.int64)
                    sums[-2:] += rare.parent_customers.sum(), rare.parent_tables.sum()
            yield _in_parts(sums)

        sums = _add_up(pairs.mapInArrow(seat, "part long, sums binary"))
        sums = sums if len(sums) else np.zeros(contexts + size + 2, np.int64)
        parents = sums[contexts:-2]
        tables = _seat(parents, np.full(size, last.open_parent(words.known)), np.random.default_rng(sweep))
        now = Sweep(sums[:contexts].astype(np.float32), parents, float(parents.sum() + sums[-2]), float(tables.sum() + sums[-1]))
        last = now._replace(likely=now.unigram(parents, tables, words.known).astype(np.float32))
        shared.append(share(last))
    return shared, pairs


def _frequent_pairs(shared: list[Broadcast], pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes, sorted, and log10 probabilities of all pairs that make up a ``PAIR_SHARE``-th of the tokens or more."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _load(shared)
        for batch in batches:
            for bucket, found in zip(batch.column(0).to_pylist(), _read_pairs(batch)):
                top = found.n_codes * PAIR_SHARE >= model.words.train_tokens
                yield pa.RecordBatch.from_arrays([pa.array(found.codes[top]), pa.array(model.predict_frequent(bucket, found)[top])], names=["code", "score"])

    found = pairs.mapInArrow(find, "code long, score double").toArrow()
    codes, scores = np.asarray(found.column(0), dtype=np.int64), np.asarray(found.column(1), dtype=np.float64)
    order = np.argsort(codes)
    return codes[order], scores[order]


def _place(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` would be in sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def score_documents(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of every whole text: (id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    The model learns from documents for which the SQL condition ``held_out`` on ``id`` is false. Scores
    are log10 probabilities of the text with its end token; ``base_score`` is that of smoothed word
    counts. ``n_known`` counts tokens that occur in the training documents. Ids are integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    buckets = max(64, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES)
    shared, pairs = fit(texts.where(~F.expr(held_out)), buckets)
    top_codes, top_scores = _frequent_pairs(shared, pairs)

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = shared[0].value
        row, names, place, contexts = words.read(batch.column(1))
        return np.where(place >= 0, place * words.contexts + contexts, -1), names, contexts.astype(np.int32), np.asarray(batch.column(0), dtype=np.int64)[row]

    def send(codes: np.ndarray, names: np.ndarray, contexts: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        """Tokens by bucket, each with its document's place in ``ids``; the first row also has the sums that are known here."""
        words = shared[0].value
        ids, doc = np.unique(ids, return_inverse=True)
        rare = codes < 0
        at, top = _place(top_codes, codes)
        base = np.bincount(doc[~rare], weights=words.base(words.counts[codes[~rare] // words.contexts]), minlength=len(ids))
        score = np.bincount(doc[top], weights=top_scores[at[top]], minlength=len(ids))
        sums = np.array([np.bincount(doc, minlength=len(ids)), np.bincount(doc[~rare], minlength=len(ids)), base, score]).astype("<f8")
        rest = ~rare & ~top
        bucket = np.where(rare, (names % np.uint64(buckets)).astype(np.int64), _bucket_of(codes, buckets))
        rows = []
        for chosen, keys in ((np.flatnonzero(rest), codes), (np.flatnonzero(rare), names)):
            chosen = chosen[np.lexsort((doc[chosen], keys[chosen], bucket[chosen]))]
            cuts = _cut(bucket[chosen], buckets)
            rows.append([chosen[a:b] for a, b in zip(cuts, cuts[1:])])
        out = []
        for k, (coded, named) in enumerate(zip(*rows)):
            own, inverse = np.unique(doc[np.r_[coded, named]], return_inverse=True)
            places = inverse.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
            out.append((k, _pack(ids[own]), places, _pack(codes[coded]), names[named].astype("<u8").tobytes(), contexts[named].astype("<i4").tobytes(),
                        ids.astype("<i8").tobytes() if k == 0 else b"", sums.tobytes() if k == 0 else b""))
        columns = list(zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                          names=["bucket", "ids", "places", "codes", "names", "contexts", "sum_ids", "sums"])

    def score(asked: pa.Table, held: pa.Table) -> pa.Table:
        model, out = _load(shared), []
        words = model.words
        if asked.num_rows:
            bucket = asked.column("bucket")[0].as_py()
            empty = Pairs(*(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.int32, np.int64)))
            seen = next(_read_pairs(held)) if held.num_rows else empty
            seen_scores = model.predict_frequent(bucket, seen)
            first, sweeps = model.seat_rare(bucket, seen, SWEEPS)
            rare_names, rare_counts = seen.names[first], np.add.reduceat(seen.n_names, first) if len(first) else seen.n_names
            likely = np.array([s.likely for s in sweeps[-AVERAGED:]])
            word = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(seen.names)]))
            own = np.array([seen.n_names - DISCOUNT * s.tables for s in sweeps[-AVERAGED:]]) / (STRENGTH + model.customers[seen.contexts])
            rare_scores = np.log10((own + model.fallback(seen.contexts) * likely[:, word]).mean(axis=0))
            unknown = np.array([[s.open_parent(words.known) / (STRENGTH + s.parent_customers)] for s in model.history[-AVERAGED:]])
        for k in range(asked.num_rows):
            row = {c: asked.column(c)[k].as_buffer() for c in ("ids", "places", "codes", "names", "contexts", "sum_ids", "sums")}
            if row["sum_ids"].size:
                n_tokens, n_known, base, total = np.frombuffer(row["sums"], "<f8").reshape(4, -1)
                out.append((np.frombuffer(row["sum_ids"], "<i8"), n_tokens, n_known, base, total))
            ids, codes = _unpack(row["ids"]), _unpack(row["codes"])
            places = np.ascontiguousarray(np.frombuffer(row["places"], np.uint8).reshape(4, -1).T).view("<u4").ravel()
            names, contexts = np.frombuffer(row["names"], "<u8"), np.frombuffer(row["contexts"], "<i4")
            at, hit = _place(seen.codes, codes)
            scores = np.empty(len(codes))
            scores[hit] = seen_scores[at[hit]]
            other_word, other = np.divmod(codes[~hit], words.contexts)
            scores[~hit] = np.log10((model.fallback(other) * model.likely(other_word)).mean(axis=0))
            at, hit = _place(rare_names, names)
            parent = np.repeat(unknown, len(names), axis=1)
            parent[:, hit] = likely[:, at[hit]]
            rare = np.log10((model.fallback(contexts) * parent).mean(axis=0))
            pair, both = _place(word * words.contexts + seen.contexts, np.where(hit, at * words.contexts + contexts, -1))
            rare[both] = rare_scores[pair[both]]
            counts = np.zeros(len(names), np.int64)
            counts[hit] = rare_counts[at[hit]]
            of_rare, size = places[len(codes):], len(ids)
            out.append((ids, np.zeros(size), np.bincount(of_rare, weights=hit, minlength=size), np.bincount(of_rare, weights=words.base(counts), minlength=size),
                        np.bincount(places, weights=np.r_[scores, rare], minlength=size)))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0)] * 5
        found, inverse = np.unique(columns[0].astype(np.int64), return_inverse=True)
        sums = [np.bincount(inverse, weights=c, minlength=len(found)) for c in columns[1:]]
        return pa.table({"id": found, "n_tokens": sums[0].astype(np.int64), "n_known": sums[1].astype(np.int64), "base_score": sums[2].astype(np.float64), "score": sums[3].astype(np.float64)})

    asked = texts.mapInArrow(_gather(read, send, GATHERED // 2), "bucket long, ids binary, places binary, codes binary, names binary, contexts binary, sum_ids binary, sums binary")
    sums = asked.groupBy("bucket").cogroup(pairs.groupBy("bucket")).applyInArrow(score, SUMS)
    total = sums.groupBy("id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    return total.select("id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known",
                        F.lit(shared[0].value.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
