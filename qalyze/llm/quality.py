"""Quality rules by host: documents are measured, hosts whose documents fail too often are rejected.

Each document is held against simple rules. The failures of a host's documents are counted, its
failure rate is drawn towards the rate of all hosts by a beta prior fitted to the hosts themselves
(a host with few documents stays near the common rate), and the verdict on the host is joined back
to its documents.

Null and empty texts have no words and fail the rule on length. Documents without a host are
judged alone, never as a group. Documents that share an id each get their own row. Other columns
of the input are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalyze.llm.words import _IS_WORD, find_words, mix, per_row_sums, sequence_names, slices
from qalyze.session import stage

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated_words(names: np.ndarray, row_of_word: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per row, its words in three-word windows that the row has twice or more."""
    windows = sequence_names(names, 3)
    whole = np.flatnonzero(row_of_word[:len(windows)] == row_of_word[2:]) if len(windows) else np.zeros(0, np.int64)
    keys = mix(windows[whole] + mix(row_of_word[whole].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(names), dtype=bool)
    for k in range(3):
        covered[whole[twice] + k] = True
    return per_row_sums(covered, bounds)


def _duplicate_lines(text: str | None) -> int:
    """Lines with a word that are equal to an earlier line of the text."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column(2)):
            part = batch.slice(a, b - a)
            words = find_words(part.column(2))
            char = _IS_WORD[words.data] & ((words.data & 0xC0) != 0x80)
            columns = [np.diff(words.bounds), per_row_sums(char, words.rows),
                       per_row_sums(_IS_SYMBOL[words.data], words.rows),
                       [_duplicate_lines(t) for t in part.column(2).to_pylist()],
                       _repeated_words(words.names, words.row_of_word(), words.bounds)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), *(pa.array(c, pa.int64()) for c in columns)],
                names=["id", "host", *MEASURES])


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      host_col: str = "source") -> DataFrame:
    """Measures of every whole text: (id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words).

    ``word_chars`` are code points in words, ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines``
    lines that repeat an earlier one, ``n_repeat_words`` words in three-word windows found twice or more.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"),
                       F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_measure, f"id {kind}, host string, " + ", ".join(f"{m} long" for m in MEASURES))


def document_rules(min_words: int = 50, max_repeat_share: float = 0.5, max_symbols_per_word: float = 0.5,
                   max_chars_per_word: float = 40.0) -> dict[str, object]:
    """Conditions on the measures that a bad document meets, by rule."""
    return {
        "too_short": F.col("n_words") < min_words,
        "repetitive": F.col("n_repeat_words") > max_repeat_share * F.col("n_words"),
        "symbols": F.col("n_symbols") > max_symbols_per_word * F.col("n_words"),
        "long_words": F.col("word_chars") > max_chars_per_word * F.col("n_words"),
    }


def judge_hosts(failures: DataFrame, rules: list[str], max_rate: float = 0.6) -> DataFrame:
    """Hosts with their number of documents, shrunken failure rate per rule, and whether they are rejected.

    ``failures`` has a boolean column per rule and ``host``. The prior Beta(a, b) has the mean of the
    hosts' rates, and as much weight as the spread of the rates beyond chance calls for. A host is
    rejected if (failures + a) / (documents + a + b) is over ``max_rate`` for any rule.
    """
    hosts = failures.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n_docs"), *(F.sum(F.col(r).cast("long")).alias(r) for r in rules))
    spread = hosts.agg(*(s for r in rules for s in (
        F.avg(F.col(r) / F.col("n_docs")).alias(f"{r}_mean"), F.var_pop(F.col(r) / F.col("n_docs")).alias(f"{r}_var"),
    )), F.avg(1 / F.col("n_docs")).alias("chance")).first()
    rates = []
    for r in rules:
        mean, var = spread[f"{r}_mean"] or 0.0, spread[f"{r}_var"] or 0.0
        between = var - mean * (1 - mean) * (spread["chance"] or 0.0)
        weight = min(max(mean * (1 - mean) / between - 1, 1.0), 1000.0) if between > 0 else 1000.0
        rates.append(((F.col(r) + mean * weight) / (F.col("n_docs") + weight)).alias(f"{r}_rate"))
    shrunk = hosts.select("host", "n_docs", *rates)
    return shrunk.withColumn("host_rejected", F.greatest(F.lit(0.0), *(F.col(f"{r}_rate") for r in rules)) > max_rate)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    min_words: int = 50, max_repeat_share: float = 0.5, max_rate: float = 0.6) -> DataFrame:
    """Measures and verdicts per document: ``base_failed`` for its own text, ``kept`` for text and host.

    A document is kept if it is long enough, does not repeat itself, and its host is not rejected.
    The measures are staged once, so texts are read a single time.
    """
    rules = document_rules(min_words, max_repeat_share)
    measured = stage(measure_documents(docs, id_col, text_col, host_col), "measures")
    failed = measured.select("*", *(rule.alias(name) for name, rule in rules.items()))
    hosts = judge_hosts(failed, list(rules), max_rate).select("host", "host_rejected")
    base_failed = F.col("too_short") | F.col("repetitive")
    return failed.join(hosts, "host", "left").select(
        "id", "host", *MEASURES, base_failed.alias("base_failed"),
        (~base_failed & ~F.coalesce("host_rejected", F.lit(False))).alias("kept"))
