"""Toxicity by classifier chain: linear models that each see what the models before them think.

The categories have an order. The model of each category sees which telling words and word beginnings
a text has, and the probabilities of all earlier categories. For training, those probabilities are
out-of-fold predictions, so that a later model learns how far an earlier one can be trusted on new
texts.

Models are fitted on a bounded sample of labelled documents; every whole text is scored. Null and
empty texts show no features and get the base rate of each category. Documents whose label is null in
any category are not learned from. Without labelled documents, all probabilities are 0. Repeated rows
are scored each on their own. Other columns of the input are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalyze.llm.words import Words, find_words, name_stretches, slices
from qalyze.session import stage

#: A word counts as a whole and by its first bytes, so that stems with many endings are found.
PREFIX_BYTES = (4, 5, 6)
FOLDS = 5


class ChainModel(NamedTuple):
    """Features that the models look for, and per category the weights: features, earlier categories, intercept."""

    categories: tuple[str, ...]
    features: np.ndarray  # sorted int64 names
    weights: tuple[np.ndarray, ...]


def _features(words: Words) -> Iterator[np.ndarray]:
    """Names of each word's features, one array for each kind of feature."""
    yield words.names.view(np.int64)
    for size in PREFIX_BYTES:
        ends = np.minimum(words.starts + size, words.ends)
        yield (name_stretches(words.data, words.starts, ends) + np.uint64(size)).view(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature of the texts: in how many rows it is, and in how many of each category."""
    for batch in batches:
        for a, b in slices(batch.column(0)):
            words = find_words(batch.column(0).slice(a, b - a), lower=True)
            row = words.row_of_word()
            pairs = np.unique(np.rec.fromarrays([np.concatenate(list(_features(words))), np.tile(row, 1 + len(PREFIX_BYTES))],
                                                names="feature,row"))
            names, first = np.unique(pairs.feature, return_index=True)
            if not len(names):
                continue
            sums = [np.diff(np.r_[first, len(pairs)])]
            for column in batch.columns[1:]:
                hit = np.asarray(column.slice(a, b - a), dtype=np.int64)[pairs.row]
                sums.append(np.add.reduceat(hit, first))
            yield pa.RecordBatch.from_arrays([pa.array(names), *(pa.array(s.astype(np.int64)) for s in sums)],
                                             names=["feature", "n", *batch.schema.names[1:]])


def _present(words: Words, features: np.ndarray) -> np.ndarray:
    """Rows by features: 1 where the row has the feature."""
    out = np.zeros((len(words.bounds) - 1, len(features)), dtype=np.float32)
    if len(features) and len(words.starts):
        row = words.row_of_word()
        for names in _features(words):
            at = np.minimum(np.searchsorted(features, names), len(features) - 1)
            hit = features[at] == names
            out[row[hit], at[hit]] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    rate = 1 / (0.25 * float(v @ (x.T @ (x @ v))) / len(x) + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        gradient = x.T @ (_sigmoid(x @ ahead) - y).astype(np.float32) / len(x)
        gradient[:-1] += penalty * ahead[:-1]
        new = ahead - rate * gradient
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w


def _apply(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return _sigmoid(x @ weights[:-1] + weights[-1])


def predict_unseen(x: np.ndarray, target: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """For every row, the probability given by a classifier that was fitted without the row's fold."""
    unseen = np.zeros(len(x), np.float32)
    for k in np.unique(fold):
        if (fold != k).any():
            unseen[fold == k] = _apply(_fit_linear(x[fold != k], target[fold != k]), x[fold == k])
    return unseen


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text",
              max_labelled: int = 12_000, max_features: int = 400, min_rows: int = 5) -> ChainModel:
    """Fit a chain for the boolean columns ``categories`` of ``labels``, in their order.

    At most ``max_labelled`` labelled documents are used, chosen by a hash of their id. Features are the
    ``max_features`` words and word beginnings per category, found in ``min_rows`` documents or more,
    whose presence says most about it. Copies of a text, upper or lower case, lie in one fold, so that the
    predictions passed on along the chain come from classifiers that have not seen the text.
    """
    flags = [F.col(c).cast("boolean").cast("long").alias(f"y{k}") for k, c in enumerate(categories)]
    chosen = labels.select(F.col(id_col).alias("id"), *flags).dropna().orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    names = [f"y{k}" for k in range(len(categories))]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = stage(texts.join(F.broadcast(chosen), "id").select(
        "text", *names, F.pmod(F.xxhash64(F.lower("text")), F.lit(FOLDS)).alias("fold")), "labelled")
    totals = sample.agg(F.count("*").alias("n"), *(F.sum(y).alias(y) for y in names)).first()
    if not totals["n"]:
        return ChainModel(tuple(categories), np.zeros(0, np.int64), tuple(np.r_[np.zeros(k), -30.0] for k in range(len(categories))))

    counts = sample.select("text", *names).mapInArrow(_count_features, "feature long, n long, " + ", ".join(f"{y} long" for y in names))
    counts = counts.groupBy("feature").agg(F.sum("n").alias("n"), *(F.sum(y).alias(y) for y in names)).where(F.col("n") >= min_rows)
    counts = stage(counts, "feature-counts")
    found: set[int] = set()
    for y in names:
        rate = min(max(totals[y] / totals["n"], 1e-6), 1 - 1e-6)
        surprise = F.abs(F.col(y) - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
        found |= {r.feature for r in counts.orderBy(surprise.desc(), "feature").limit(max_features).collect()}
    features = np.array(sorted(found), dtype=np.int64)

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                part = batch.slice(a, b - a)
                bits = np.packbits(_present(find_words(part.column(0), lower=True), features).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in bits], pa.binary()), *part.columns[1:]],
                                                 names=["bits", *names, "fold"])

    rows = sample.mapInArrow(show, "bits binary, " + ", ".join(f"{y} long" for y in [*names, "fold"])).toArrow()
    bits = np.frombuffer(b"".join(rows.column(0).to_pylist()), np.uint8).reshape(rows.num_rows, -1)
    x = np.unpackbits(bits, axis=1, count=len(features)).astype(np.float32)
    fold = np.asarray(rows.column("fold"))
    weights = []
    for y in names:
        target = np.asarray(rows.column(y), dtype=np.float32)
        weights.append(_fit_linear(x, target))
        if y != names[-1]:
            x = np.column_stack([x, predict_unseen(x, target, fold)])
    return ChainModel(tuple(categories), features, tuple(weights))


def predict(model: ChainModel, texts: pa.Array) -> np.ndarray:
    """Probabilities of the categories, a row for each text."""
    x = _present(find_words(texts, lower=True), model.features)
    for weights in model.weights:
        x = np.column_stack([x, _apply(weights, x)])
    return x[:, len(model.features):].astype(np.float64)


def score_documents(docs: DataFrame, model: ChainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability of every category for every document: (id, p_<category>...)."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["id", *(f"p_{c}" for c in model.categories)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                found = predict(model, batch.column(1).slice(a, b - a))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *map(pa.array, found.T)], names=names)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, " + ", ".join(f"`{n}` double" for n in names[1:]))


def remove_documents(docs: DataFrame, model: ChainModel, category: str, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """``docs``, all columns as they are, without those whose probability of ``category`` is ``limit`` or more."""
    place, text = model.categories.index(category), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(text)):
                part = batch.slice(a, b - a)
                yield part.filter(pa.array(predict(model, part.column(text))[:, place] < limit))

    return docs.mapInArrow(keep, docs.schema)
