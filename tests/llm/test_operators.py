"""Corpus preparation against plain versions of what each operator computes. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from qalyze.llm import archive, bpe, chat, language_model, near_duplicates, neighbours, packing, quality, repeats, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, id string, n_words string, host string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(["ba", "Do", "ri", "é", "mu", "st"], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Nulls, empty and very long texts, odd characters, exact and near copies, shared passages."""
    rng = random.Random(5)
    own = [prose(rng, rng.choice([3, 30, 120, 400])) for _ in range(40)]
    passage, long = prose(rng, 60), prose(rng, 9000)
    near = long.split(" ")
    near[50] = near[4000] = "changed"
    return [None, "", " \n\t ", "one", "one", "x " * 100, "\x0b\x1c\x85 　 | # ## \n line\n line\n", long, " ".join(near), long, *own,
            own[3], own[2].upper(), own[5] + " " + passage, passage + "\n" + own[6], own[7] + " " + passage + " " + passage, "a" * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns beside id and text have names that the operators use inside."""
    return spark.createDataFrame([(i, t, None if i % 9 == 0 else f"host{i % 3}", "x", "y", "z") for i, t in enumerate(texts)], DOCS).repartition(3)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    path = os.environ["TOKENIZER_DIR"]
    results = [repeats.remove_repeats(none), near_duplicates.find_near_duplicates(none), quality.judge_documents(none),
               packing.pack_documents(none, f"{path}/word_bpe_49k.json"), chat.format_conversations(turns),
               bpe.encode_documents(none, f"{path}/byte_bpe_multi_50k.tiktoken"), neighbours.search(vectors, "id % 2 = 0"),
               language_model.score_documents(none, "id % 10 = 0")]
    assert [r.count() for r in results] == [0] * len(results)


def test_repeats_are_cut_from_all_but_their_first_place(docs, texts):
    seen: set[tuple] = set()
    expected = {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert {r.id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(docs).collect()} == expected


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block_documents", [near_duplicates.BLOCK_DOCUMENTS, 100])
def test_edited_copies_are_grouped_by_their_original(spark, monkeypatch, block_documents):
    """Copies are near duplicates of the original only, whose id is in the middle. All texts are made up."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block_documents)
    rng = random.Random(8)
    original = [f"word{rng.randrange(10**6)}" for _ in range(400)]
    rows = []
    for i in range(1000):
        words = list(original)
        for k in rng.sample(range(0, 400, 5), 4 if i != 500 else 0):
            words[k + 2] = f"edit{i}"
        rows.append((i, " ".join(words)))
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 1000 and {r.component_id for r in found} == {0}


def test_byte_level_ids_equal_the_library(docs, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_vocabulary(path), special_tokens={})
    for r in bpe.decode_documents(bpe.encode_documents(docs, path), path).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.id] or "")
        assert bytes(r.decoded).decode() == (texts[r.id] or "")


def test_packing_keeps_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path).toPandas()
    library = Tokenizer.from_file(path)
    for i, own in pieces.sort_values("start").groupby("id"):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert [x for piece in own["ids"] for x in piece] == ids and set(own["doc_tokens"]) == {len(ids)}
        assert [zlib.crc32(np.array(p, "<u4").tobytes()) for p in own["ids"]] == own["ids_crc32"].tolist()
    assert set(pieces["id"]) == set(range(len(texts)))
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 2048


def test_balanced_windows_are_near_equal():
    sizes = np.random.default_rng(1).integers(1, 500, 400)
    sums = np.bincount(packing.balance(sizes, 50), weights=sizes)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() < 30


def test_chat_reads_back(spark):
    said = ["", "a<|end|>b", r"<\|role|>", r"<\\|", "<", "|>", "&lt; \\", None, "plain"]
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(said)) for c in range(20) for t in range(rng.randint(1, 8))]
    rows += [rows[0], (None, 1, "user", "no conversation"), (3, None, "assistant", "no turn")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(turns)
    read = {r.conv_id: r for r in out.select("conv_id", chat.read_turns(out.formatted).alias("turns"),
                                             chat.read_learned(out.formatted, out.loss_spans).alias("learned")).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conv))
        assert [tuple(t) for t in read[conv].turns] == [x[2:] for x in own]
        assert read[conv].learned == [x[3] for x in own if x[2] == "assistant"]


def test_archive_round_trip(spark, scratch_dir):
    pages = [(1, "http://a.example/", "same"), (2, "http://b.example/\r\nX: y", "same"), (3, None, None), (4, "u", ""), (5, "u", "é" * 5000), (5, "u", "é" * 5000)]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/archive")
    records = archive.read_archive(spark, f"{scratch_dir}/archive")
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archive.describe_records(records).collect()]
    digest = {p: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for p, _, h in pages}
    expected = [(1, 4, digest[1], "revisit", 2), (2, 4, digest[2], "response", None), (3, 0, digest[3], "revisit", 4),
                (4, 0, digest[4], "response", None), (5, 10000, digest[5], "response", None), (5, 10000, digest[5], "revisit", 5)]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert spark.read.parquet(f"{scratch_dir}/archive/payloads").count() == 3
    for r in records.collect():
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert int(re.search(rb"Content-Length: (\d+)$", head)[1]) == len(body) - 4


def test_archive_records_have_all_mandatory_fields(spark, scratch_dir):
    rows = [("1969-12-31T23:59:58Z", 1), ("2024-02-29T08:05:09Z", 2), (None, 3)]
    pages = spark.createDataFrame(rows, "seen string, page_id long").selectExpr(
        "page_id", "'u' AS url", "'x' AS html", "cast(seen AS timestamp) AS seen")
    archive.write_archive(pages, f"{scratch_dir}/archive", date_col="seen")
    dates = {}
    for r in archive.read_archive(spark, f"{scratch_dir}/archive").collect():
        fields = dict(line.split(": ", 1) for line in bytes(r.header).decode().split("\r\n\r\n")[0].split("\r\n")[1:])
        assert {"WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Length"} <= fields.keys()
        dates[int(fields["WARC-Record-ID"].split(":")[2])] = fields["WARC-Date"]
    assert [dates[1], dates[2]] == [rows[0][0], rows[1][0]]
    assert re.fullmatch(r"20\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ", dates[3])


def test_quality_measures(docs, texts):
    for r in quality.judge_documents(docs).collect():
        text = texts[r.id] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_hosts_with_many_failures_are_rejected(spark):
    rows = [(f"host{h}", h == 0 and k < 190) for h in range(12) for k in range(200)] + [("small", True), (None, True)]
    verdicts = quality.judge_hosts(spark.createDataFrame(rows, "host string, bad boolean"), ["bad"]).collect()
    assert {r.host for r in verdicts if r.host_rejected} <= {"host0", "small"} and any(r.host == "host0" and r.host_rejected for r in verdicts)


def test_toxicity_on_unseen_documents(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        toxic, spam = rng.random() < 0.2, rng.random() < 0.2
        words = prose(rng, 60).split(" ") + ["grumbold" + rng.choice(["", "s", "ish"])] * toxic + ["cheapest"] * spam
        rng.shuffle(words)
        rows.append((i, " ".join(words), spam, toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, spam boolean, toxic boolean")
    model = toxicity.fit_chain(table, table.where("doc_id < 1000"), ["spam", "toxic"])
    scored = {r.id: r for r in toxicity.score_documents(table, model).collect()}
    unseen = [(scored[i].p_toxic >= 0.5) == toxic and (scored[i].p_spam >= 0.5) == spam for i, _, spam, toxic in rows[1000:]]
    assert sum(unseen) >= 0.97 * len(unseen)
    kept = toxicity.remove_documents(table, model, "toxic")
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {i for i, r in scored.items() if r.p_toxic < 0.5}


def test_language_model(docs, texts):
    scored = {r.id: r for r in language_model.score_documents(docs, "id % 10 = 0").collect()}
    tokens = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    counts = Counter(t for i, own in enumerate(tokens) if i % 10 for t in own)
    total, known = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        r = scored[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(own), sum(t in counts for t in own), total, i % 10 == 0)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (known + 1))) for t in own))
        assert r.score < 0


def plain_scores(learned: list[list], texts: list[list], seed: int) -> list[float]:
    """Scores under the same model, seated one customer at a time."""
    rng, discount, strength = random.Random(seed), language_model.DISCOUNT, language_model.STRENGTH
    pairs = Counter(pair for own in learned for pair in zip([None, *own], own))
    known = len({word for _, word in pairs})

    def seat(n: int, new_table: float) -> int:
        tables = 1
        for seated in range(1, n):
            tables += rng.random() < new_table / (new_table + seated - discount * tables)
        return tables

    customers: Counter = Counter()
    for (context, _), n in pairs.items():
        customers[context] += n
    in_context, parents, averages = Counter(c for c, _ in pairs), Counter(w for _, w in pairs), Counter()
    parent_tables = Counter(set(parents))

    def likely(word) -> float:
        rest = (strength + discount * sum(parent_tables.values())) / (known + 1)
        return (parents[word] - discount * parent_tables[word] + rest) / (strength + sum(parents.values()))

    asked = {pair for own in texts for pair in zip([None, *own], own)}
    for sweep in range(language_model.SWEEPS):
        chance = {word: likely(word) for word in {word for _, word in pairs} | {word for _, word in asked}}
        tables = {(c, w): seat(n, (strength + discount * in_context[c]) * chance[w]) for (c, w), n in pairs.items()}
        in_context, parents = Counter(), Counter()
        for (context, word), n in tables.items():
            in_context[context] += n
            parents[word] += n
        before = sum(parent_tables.values())
        parent_tables = Counter({w: seat(n, (strength + discount * before) / (known + 1)) for w, n in parents.items()})
        chance = {word: likely(word) for word in {word for _, word in asked}}
        for context, word in asked if sweep >= language_model.SWEEPS - language_model.AVERAGED else ():
            own = pairs[context, word] - discount * tables.get((context, word), 0)
            averages[context, word] += (own + (strength + discount * in_context[context]) * chance[word]) / (strength + customers[context])
    return [sum(math.log10(averages[pair] / language_model.AVERAGED) for pair in zip([None, *own], own)) for own in texts]


@pytest.mark.parametrize("frequent", [1 << 18, 12])
def test_language_model_equals_a_plain_version(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    rng = random.Random(12)
    follows = {w: rng.choices("abcdefghijklmnopqrstuvwxyz", k=3) for w in "abcdefghijklmnopqrstuvwxyz"}
    rows = []
    for i in range(60):
        words = [rng.choice("abcdef")]
        while len(words) < 40:
            words.append(rng.choice(follows[words[-1]]))
        rows.append((i, " ".join(words)))
    rows += [(70, "a zebra"), (80, "")]
    found = {r.id: r.score for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), "id % 10 = 0").collect()}
    tokens = {i: [*text.split(), None] for i, text in rows}
    learned, texts = [own for i, own in tokens.items() if i % 10], list(tokens.values())
    chains = np.array([plain_scores(learned, texts, seed) for seed in range(30)])
    # Sampled scores differ from chain to chain; 1 % is left for large crowds, which are seated in groups.
    off = np.abs(np.array([found[i] for i in tokens]) - chains.mean(axis=0))
    assert (off <= 4 * chains.std(axis=0) + 0.01 * np.abs(chains.mean(axis=0))).all()
    assert chains.std(axis=0).mean() < 0.4


def test_neighbour_recall(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    table = pd.DataFrame({"vec_id": np.arange(6000), "embedding": list((centres[rng.integers(0, 40, 6000)] + 0.4 * rng.normal(size=(6000, 16))).astype(np.float32))})
    odd = [(9001, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16)]
    vectors = spark.createDataFrame(table).union(spark.createDataFrame(odd, "vec_id long, embedding array<float>"))
    found = neighbours.search(vectors, "id % 20 = 0", partition_rows=300).toPandas()
    exact = neighbours.exact_search(table, np.arange(0, 6000, 20))
    own = {q: set(rows["vec_id"]) for q, rows in found.groupby("query_id")}
    assert set(own) == set(exact) and all(len(x) == 20 for x in own.values())
    assert np.mean([len(own[q] & set(ids)) / 20 for q, ids in exact.items()]) >= 0.9


def test_long_text_without_spaces():
    import tiktoken

    ranks = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    vocabulary, rng = bpe.ByteVocabulary(ranks), random.Random(8)
    words = ["".join(rng.choices(letters, k=n)) for letters, n in (("ab", 600), ("etaoin", 3000), ("a", 5000), ("ètaoinshrdlu", 40_000), ("the", 9))]
    for word, ids in zip(words, vocabulary.encode([w.encode() for w in words])):
        assert ids.tolist() == library.encode_ordinary(word)
    megabyte = "".join(rng.choices("etaoinshrdlu", k=1_000_000)).encode()
    began = time.monotonic()
    assert b"".join(vocabulary.pieces[i] for i in vocabulary.encode([megabyte])[0].tolist()) == megabyte
    assert time.monotonic() - began < 60


def test_long_conversation(spark):
    turns = spark.range(20_000).selectExpr(
        "1L AS conv_id", "id AS turn", "if(id % 3 = 0, 'user', 'assistant') AS role", "concat(repeat('<|', id % 5), id) AS text")
    out = chat.format_conversations(turns)
    began = time.monotonic()
    found = out.select(chat.read_turns(out.formatted).alias("turns"), chat.read_learned(out.formatted, out.loss_spans).alias("learned")).first()
    assert time.monotonic() - began < 30
    said = [("assistant" if i % 3 else "user", "<|" * (i % 5) + str(i)) for i in range(20_000)]
    assert [tuple(t) for t in found.turns] == said and found.learned == [text for role, text in said if role == "assistant"]


def test_chain_learns_from_predictions_on_unseen_folds():
    rng = np.random.default_rng(6)
    x, fold = rng.integers(0, 2, (200, 6)).astype(np.float32), np.arange(200) % 5
    target = x[:, 0].copy()
    before = toxicity.predict_unseen(x, target, fold)
    assert ((before > 0.5) == (target > 0.5)).all()
    target[fold == 2] = 1 - target[fold == 2]
    after = toxicity.predict_unseen(x, target, fold)
    assert np.array_equal(before[fold == 2], after[fold == 2]) and not np.allclose(before[fold != 2], after[fold != 2])


def test_copies_share_a_fold(spark, monkeypatch):
    seen = {}

    def remember(x, target, fold):
        seen.update(x=x, fold=fold)
        return np.zeros(len(x), np.float32)

    monkeypatch.setattr(toxicity, "predict_unseen", remember)
    rng = random.Random(4)
    originals = [(prose(rng, 30), i % 2 == 0) for i in range(40)]
    rows = [(i, text.upper() if i % 3 else text, flag, flag) for i, (text, flag) in enumerate(originals * 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, spam boolean, toxic boolean")
    toxicity.fit_chain(table, table, ["spam", "toxic"])
    folds = pd.DataFrame({"text": [row.tobytes() for row in seen["x"]], "fold": seen["fold"]}).groupby("text")["fold"]
    assert folds.nunique().max() == 1 and len(set(seen["fold"])) == 5


@pytest.mark.parametrize("query_rows", [16_384, 8])
def test_neighbours_equal_brute_force_with_ties_and_odd_rows(spark, monkeypatch, query_rows):
    monkeypatch.setattr(neighbours, "QUERY_ROWS", query_rows)
    rng = np.random.default_rng(9)
    points = {i: rng.integers(-2, 3, 4).astype(float) for i in range(90)}
    points = {i: v for i, v in points.items() if v.any()}
    rows = [(i, v.tolist(), "x", 1) for i, v in points.items()]
    rows += rows[:30] + [(500, [1.0, 2.0], "x", 1), (520, [9.0] * 5, "x", 1), (None, [9.0] * 4, "x", 1), (next(iter(points)), [9.0] * 4, "x", 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, part string, id int")
    found = neighbours.search(vectors, "id % 5 = 0", k=7).collect()
    expected = []
    for query in (i for i in points if i % 5 == 0):
        near = sorted((-float(v @ points[query]), i) for i, v in points.items() if i != query)[:7]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(near, 1)]
    assert sorted(tuple(r) for r in found) == expected


def test_language_model_buckets_grow_with_the_text(spark, monkeypatch):
    """A task holds one bucket of pairs, so more text must make more buckets, not larger ones."""
    seen, fit = [], language_model.fit
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 10)
    monkeypatch.setattr(language_model, "fit", lambda docs, buckets: seen.append(buckets) or fit(docs, buckets))
    docs = spark.createDataFrame([(i, "a b c d e f g h i j") for i in range(100)], "doc_id long, text string").coalesce(1)
    assert language_model.score_documents(docs, "id % 10 = 0").count() == 100
    assert seen == [190]


def test_language_model_reads_one_bucket_of_pairs_at_a_time(spark):
    """Readers hold whole row groups, so buckets must not share them; and counts, which are mostly 1, must be small."""
    docs = spark.createDataFrame([(i, "a b c d e f g h i j") for i in range(100)], "id long, text string").coalesce(1)
    pairs = language_model.fit(docs, 64)[1]
    files = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in pairs.inputFiles()]
    assert [f.row_group(k).num_rows for f in files for k in range(f.num_row_groups)] == [1] * 64
    counts = np.random.default_rng(5).geometric(0.8, 100_000)
    packed = language_model._by_byte(counts)
    assert len(packed) < 2 * len(counts) and (language_model._read_by_byte(packed) == counts).all()
