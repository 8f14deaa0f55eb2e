"""Keyword search ranked by BM25 over an inverted index.

The index is two tables: the answers, and the postings, one row per answer and word. Answers are dealt into blocks of bounded size. A task scores many questions against a block at once, and only the
best answers of each question leave it:

* Words that many answers of the block hold are scored as one product of matrices.
* Every other word is added where its few answers and questions meet.

The result is exact. Words are runs of letters and digits, in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalyze.session import spread, stage

#: Answers in a block, and questions that are scored against a block in one task.
BLOCK_ANSWERS, QUESTIONS = 40_000, 50_000
#: Scores that a task holds at once.
_SCORES = 4_000_000


@dataclass
class WordIndex:
    """``answers``: (answer, url, length); ``postings``: (answer, word, f, length)."""

    answers: DataFrame
    postings: DataFrame
    total: int
    mean_length: float


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def index_words(answers: DataFrame) -> WordIndex:
    """Index the column ``text`` of (url, text). Answers without words are left out, and repeated rows stay apart."""
    # Staged before any condition on the words, which would have them found twice.
    found = stage(spread(answers.select("url", "text")).select(
        "url", _words(F.col("text")).alias("words"), F.monotonically_increasing_id().alias("answer")), "answer-words")
    found = found.where(F.size("words") > 0)
    postings = found.select("answer", F.size("words").alias("length"), F.explode("words").alias("word"))
    postings = stage(postings.groupBy("answer", "word", "length").agg(F.count(F.lit(1)).alias("f")), "postings")
    indexed = found.select("answer", "url", F.size("words").alias("length"))
    size = indexed.agg(F.count(F.lit(1)).alias("total"), F.avg("length").alias("mean_length")).first()
    return WordIndex(indexed, postings, size.total, size.mean_length or 1.0)


def _flat(rows: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The row of every element of a column of lists, and the elements."""
    lists = rows.column(column).combine_chunks()
    sizes = np.asarray(lists.value_lengths())
    return np.repeat(np.arange(len(sizes)), sizes), np.asarray(lists.flatten())


def _block_scores(asked: pa.Table, answers: pa.Table, mean_length: float) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of all pairs of a question and an answer, for some questions at a time, and the first of these questions.

    ``asked``: lists ``words`` and ``rarities``; ``answers``: ``length``, lists ``words`` and ``f``.
    """
    (holder, held), (_, f) = _flat(answers, "words"), _flat(answers, "f")
    (asker, wanted), (_, rarity) = _flat(asked, "words"), _flat(asked, "rarities")
    size, length = answers.num_rows, np.asarray(answers.column("length"))
    # What f occurrences in an answer of that length are worth: at most 2.2.
    worth = 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length[holder] / mean_length))
    order = np.argsort(held, kind="stable")
    holder, worth = holder[order], worth[order]
    words, first = np.unique(held[order], return_index=True)
    ends = np.r_[first[1:], len(order)]
    common = np.flatnonzero(8 * (ends - first) >= size)
    matrix = np.zeros((len(common), size))
    for row, w in enumerate(common):
        matrix[row, holder[first[w]:ends[w]]] = worth[first[w]:ends[w]]
    place = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
    known = words[place] == wanted
    asker, place, rarity = asker[known], place[known], rarity[known]
    row_of = np.full(len(words), -1)
    row_of[common] = np.arange(len(common))
    step = max(1, _SCORES // size)
    for start in range(0, asked.num_rows, step):
        a, b = np.searchsorted(asker, [start, start + step])
        who, what, rare = asker[a:b] - start, place[a:b], rarity[a:b]
        row = row_of[what]
        weights = np.zeros((min(step, asked.num_rows - start), len(common)))
        np.add.at(weights, (who[row >= 0], row[row >= 0]), rare[row >= 0])
        scores = weights @ matrix
        for i in np.flatnonzero(row < 0):
            some = slice(first[what[i]], ends[what[i]])
            scores[who[i], holder[some]] += rare[i] * worth[some]
        yield start, scores


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the ``k`` highest scores above 0 of each row; of equal ones, the first."""
    # The k-th best of some columns is a floor for the k-th best of all, and cheaper to find.
    some = scores[:, ::8]
    floor = np.partition(some, some.shape[1] - k, axis=1)[:, some.shape[1] - k] if k <= some.shape[1] else np.zeros(len(some))
    row, column = np.nonzero((scores >= floor[:, None] - 1e-9) & (scores > 0))
    # Rounded, so that equal answers tie whatever the order of additions.
    values = np.round(scores[row, column], 12)
    order = np.lexsort([column, -values, row])
    row, column, values = row[order], column[order], values[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], column[best], values[best]


def search_words(index: WordIndex, questions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best answers of every question in (question_id, text): (question_id, rank, url, score).

    Ties are broken by url. Questions that share no word with any answer give no rows.
    """
    asked = questions.where("question_id IS NOT NULL").select(
        "question_id", F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    rarity = F.log1p((F.lit(index.total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    words = index.postings.join(asked.select("word").distinct(), "word", "left_semi").groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))
    words = stage(words.select("word", rarity.alias("rarity"), F.monotonically_increasing_id().alias("place")), "asked-words")

    def lists(rows: DataFrame, value: str, name: str, *keys: str) -> DataFrame:
        """One row for the keys, with its words and their values in lists of the same order."""
        pairs = rows.groupBy(*keys).agg(F.collect_list(F.struct("place", value)).alias("pairs"))
        return pairs.select(*keys, F.col("pairs.place").alias("words"), F.col(f"pairs.{value}").alias(name))

    terms = stage(lists(asked.join(words, "word"), "rarity", "rarities", "question_id"), "terms")
    blocks, chunks = -(-index.total // BLOCK_ANSWERS) or 1, -(-terms.count() // QUESTIONS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    answers = lists(index.postings.join(words, "word"), "f", "f", "answer").join(index.answers, "answer").withColumn(
        "block", F.pmod(F.xxhash64("answer"), F.lit(blocks)).cast("int")).withColumn("chunk", every(chunks))
    terms = terms.withColumn("chunk", F.pmod(F.xxhash64("question_id"), F.lit(chunks)).cast("int")).withColumn("block", every(blocks))
    mean_length = index.mean_length

    def best_in_block(asked: pa.Table, answers: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asked.num_rows and answers.num_rows:
            answers = answers.sort_by("url")
            for start, scores in _block_scores(asked, answers, mean_length):
                row, column, values = _best(scores, k)
                found.append((row + start, column, values))
        row, column, values = (np.concatenate(x) for x in zip(*found))
        return pa.table({"question_id": asked.column("question_id").take(pa.array(row)),
                         "url": answers.column("url").take(pa.array(column)), "score": pa.array(values)})

    kind = terms.schema["question_id"].dataType.simpleString()
    found = terms.groupBy("block", "chunk").cogroup(answers.groupBy("block", "chunk")).applyInArrow(
        best_in_block, f"question_id {kind}, url string, score double")
    best = Window.partitionBy("question_id").orderBy(F.desc("score"), "url")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "question_id", "rank", "url", "score")
