"""Near-duplicate documents by a chosen-path similarity join on word shingles.

A document is the set of its five-word shingles, with A-Z as a-z; a shorter text is one shingle. In
several independent trees, each document walks down from the root: at every node it takes the token
(shingle) that is smallest under that node's own hash, and the token leads to the next node. Similar
documents often share their tokens and so their nodes. Small nodes list all their pairs, which pass a
sketch first and are then confirmed on their full sets. Larger nodes compare their full sets in one
block. Nodes beyond a block branch further and compare each document with a leader, the one most like
the rest. What is still in such nodes at the last level, and not yet grouped with most of its node, is
compared with the whole node, block by block.

Documents with equal sets are one class, of which only the smallest id walks. Documents without words
have an empty set and are linked with nothing. Rows that share an id belong together. Rows without an
id are their own group. Null texts are empty, and an empty table gives no rows. Other columns of the
input are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalyze.llm.components import connected_components
from qalyze.llm.words import find_words, mix, sequence_names, slices
from qalyze.session import stage

SHINGLE_WORDS = 5
#: A pair with similarity 0.85 shares the first compared node of a tree with probability 0.72, and some node of 12 trees all but surely.
TREES, FIRST_LEVEL, LEVELS = 12, 2, 5
#: Documents of a node that lists its pairs.
SMALL_NODE = 16
#: Documents and shingles of a block, about.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 4_000_000
#: Documents from which a leader is told, about.
JURY = 64
#: Sets of documents that are counted at once in a block.
PATTERNS = 4096
SKETCH_BINS = 128
#: Ids that are broadcast at most: 16 MB.
MAX_BROADCAST_IDS = 2_000_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all rows, row after row, and where each row starts."""
    words = find_words(texts, lower=True)
    counts = np.diff(words.bounds)
    row = words.row_of_word()
    shingles = sequence_names(words.names, SHINGLE_WORDS)
    whole = row[:len(shingles)] == row[SHINGLE_WORDS - 1:] if len(shingles) else np.zeros(0, bool)
    shingles, rows = shingles[whole], row[:len(whole)][whole]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        own = [sequence_names(words.names[words.bounds[r]:words.bounds[r + 1]], int(counts[r]))[0] for r in short]
        shingles, rows = np.concatenate([shingles, np.array(own, np.uint64)]), np.concatenate([rows, short])
    salt = mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(shingles ^ salt)
    keys = (shingles ^ salt)[order]
    order = np.sort(order[np.r_[True, keys[1:] != keys[:-1]]]) if len(order) else order
    if len(short):
        order = order[np.argsort(rows[order], kind="stable")]
    return shingles[order], np.searchsorted(rows[order], np.arange(len(texts) + 1))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row: size and fingerprints of its set, its nodes in every tree, and its sketch."""
    seeds = mix(np.arange(1, TREES + 1, dtype=np.uint64))
    for batch in batches:
        for a, b in slices(batch.column(1)):
            tokens, bounds = shingle_sets(batch.column(1).slice(a, b - a))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            rows, starts = np.repeat(np.arange(len(full)), sizes[full]), bounds[:-1][full]
            nodes = np.zeros((len(sizes), TREES, LEVELS), dtype=np.uint64)
            prints = np.zeros((len(sizes), 2), dtype=np.uint64)
            sketch = np.full((len(full), SKETCH_BINS), np.iinfo(np.uint64).max, dtype=np.uint64)
            if len(full):
                for tree, seed in enumerate(seeds):
                    node = np.full(len(full), seed, dtype=np.uint64)
                    for level in range(LEVELS):
                        node = mix(np.minimum.reduceat(mix(tokens ^ node[rows]), starts) + node)
                        nodes[full, tree, level] = node
                for k in range(2):
                    prints[full, k] = np.add.reduceat(mix(tokens + np.uint64(k + 11)), starts)
                order = mix(tokens + np.uint64(5))
                np.minimum.at(sketch.reshape(-1), rows * SKETCH_BINS + (order >> np.uint64(57)).astype(np.int64), order)
            bins = np.zeros((len(sizes), SKETCH_BINS), dtype=np.uint8)
            bins[full] = np.where(sketch == np.iinfo(np.uint64).max, 0, sketch % np.uint64(255) + np.uint64(1))
            paths = pa.array(nodes[:, :, FIRST_LEVEL - 1:].reshape(len(sizes), -1).view(np.int64).tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.array(sizes, pa.int64()), pa.array(prints[:, 0].view(np.int64)),
                 pa.array(prints[:, 1].view(np.int64)), paths, pa.array([r.tobytes() for r in bins], pa.binary())],
                names=["id", "n_shingles", "print1", "print2", "paths", "sketch"])


def _centre(members: pa.Table) -> pa.Table:
    """The most common value of each bin in the sketches of a node."""
    bins = np.frombuffer(b"".join(members.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH_BINS)
    counts = np.bincount((bins + 256 * np.arange(SKETCH_BINS)).ravel(), minlength=256 * SKETCH_BINS)
    return pa.table({"node": members.column("node").slice(0, 1), "centre": [counts.reshape(-1, 256).argmax(axis=1).astype(np.uint8).tobytes()]})


def _with_leaders(large: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) of each document and the one that is most like the rest of its node."""
    kind = large.schema["id"].dataType.simpleString()
    drawn = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / JURY)) == 0
    centres = large.where(drawn).join(sketches, "id").select("node", "sketch").groupBy("node").applyInArrow(_centre, "node long, centre binary")
    near = large.join(sketches, "id").join(centres, "node").select(F.col("id").alias("a"), F.col("node").alias("b"), "sketch", "centre")
    near = near.mapInArrow(_compare_sketches(0), f"a {kind}, b long, likeness double")
    leaders = near.groupBy(F.col("b").alias("node")).agg(F.max_by("a", F.struct("likeness", "a")).alias("leader"))
    return large.join(leaders, "node").where("id <> leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))


def _candidates(walkers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of documents that met in a node, and the members (node, id, size, n_blocks) of nodes to compare by blocks."""
    depth = LEVELS - FIRST_LEVEL + 1
    rows = walkers.select("id", "n_shingles", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.slice("paths", t * depth + 1, F.lit(depth)))).alias("path"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES))
    pairs, crowds = [], []
    for level in range(depth):
        at_node = rows.withColumn("node", F.col("path")[level])
        nodes = at_node.groupBy("node").agg(F.count("*").alias("size"), blocks.alias("n_blocks")).where("size > 1")
        met = stage(at_node.join(nodes, "node"), "nodes")
        small = met.where(F.col("size") <= SMALL_NODE).groupBy("node").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        pairs.append(small.select(F.explode("ids").alias("a"), "ids").select("a", F.explode("ids").alias("b")).where("a < b"))
        crowded = met.where(F.col("size") > SMALL_NODE)
        large = crowded.where("n_blocks > 1")
        crowds.append((crowded if level == depth - 1 else crowded.where("n_blocks = 1")).select("node", "id", "size", "n_blocks"))
        if large.isEmpty():
            break
        pairs.append(_with_leaders(large, walkers.select("id", "sketch")))
        rows = large.select("id", "n_shingles", "path")
    return reduce(DataFrame.union, pairs).distinct(), reduce(DataFrame.union, crowds)


def _blocks(crowds: DataFrame, groups: DataFrame) -> DataFrame:
    """Deal nodes out as (node, block, id), so that each document outside its node's main group shares a block with every other one.

    Nodes whose documents are all in one group are left out.
    """
    crowds = crowds.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = crowds.groupBy("node", "component").agg(F.count("*").alias("n"), F.first("size").alias("size"), F.first("n_blocks").alias("across"))
    nodes = parts.groupBy("node").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("n_main"),
                                      F.first("size").alias("size"), F.first("across").alias("across")).where("n_main < size")
    nodes = nodes.select("node", "main", "across", F.ceil(F.col("across") * (1 - F.col("n_main") / F.col("size"))).alias("down"))
    row, column = F.pmod(F.xxhash64("id", F.lit(1)), "down"), F.pmod(F.xxhash64("id", F.lit(2)), "across")
    own = F.transform(F.sequence(F.lit(0), F.col("down") - 1), lambda r: r * F.col("across") + column)
    others = F.transform(F.sequence(F.lit(0), F.col("across") - 1), lambda c: row * F.col("across") + c)
    block = F.when(F.col("component") == F.col("main"), own).otherwise(F.array_union(own, others))
    return crowds.join(nodes, "node").select("node", F.explode(block).alias("block"), "id")


def _shared(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many tokens each two sets share."""
    n = len(bounds) - 1
    rows = np.repeat(np.arange(n), np.diff(bounds))
    names, token = np.unique(tokens, return_inverse=True)
    # Tokens that the same sets have are counted together.
    held_by = np.zeros(len(names), np.uint64)
    np.add.at(held_by, token, mix(rows.astype(np.uint64) + np.uint64(1)))
    _, first, pattern, weights = np.unique(held_by, return_index=True, return_inverse=True, return_counts=True)
    one = np.zeros(len(names), bool)
    one[first] = True
    chosen = one[token]
    rows, pattern = rows[chosen], pattern[token[chosen]]
    order = np.argsort(pattern, kind="stable")
    rows, pattern = rows[order], pattern[order]
    shared = np.zeros((n, n))
    for start in range(0, len(weights), PATTERNS):
        a, b = np.searchsorted(pattern, [start, start + PATTERNS])
        has = np.zeros((n, min(PATTERNS, len(weights) - start)), np.float32)
        has[rows[a:b], pattern[a:b] - start] = 1
        shared += (has * weights[start:start + PATTERNS].astype(np.float32)) @ has.T
    return shared


def _link_block(percent: int):
    """Pairs (a, b) that join the documents of a block as its links do, one for each document at most."""
    def link(block: pa.Table) -> pa.Table:
        tokens, bounds = shingle_sets(block.column("text").combine_chunks())
        sizes, shared = np.diff(bounds), _shared(tokens, bounds)
        linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        root = np.full(len(sizes), -1)
        for start in range(len(sizes)):
            reached = np.array([start]) if root[start] < 0 else np.zeros(0, int)
            while len(reached):
                root[reached] = start
                reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
        ids, joined = block.column("id"), np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": ids.take(pa.array(root[joined])), "b": ids.take(pa.array(joined))})

    return link


def _compare_sketches(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, SKETCH_BINS) for c in batch.columns[2:4])
                likeness = ((x == y) & (x > 0)).sum(axis=1) / np.maximum(((x > 0) | (y > 0)).sum(axis=1), 1)
                out = pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(likeness)], names=["a", "b", "likeness"])
                yield out.filter(pa.array(likeness >= least))

    return compare


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2)):
                part = batch.slice(a, b - a)
                (x, at_x), (y, at_y) = (shingle_sets(part.column(k)) for k in (2, 3))
                shared = np.array([len(np.intersect1d(x[at_x[r]:at_x[r + 1]], y[at_y[r]:at_y[r + 1]], assume_unique=True))
                                   for r in range(part.num_rows)])
                joint = np.diff(at_x) + np.diff(at_y) - shared
                yield part.select(["a", "b"]).filter(pa.array(100 * shared >= percent * joint))

    return confirm


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """Groups of documents linked by similar shingle sets: (id, n_shingles, component_id, kept).

    Two documents are linked if their sets share ``percent`` of 100 of their union or more.
    ``component_id`` is the smallest id that links reach; the document with that id is kept.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spark = docs.sparkSession
    kind = texts.schema["id"].dataType.simpleString()
    walked = stage(texts.mapInArrow(_walk, f"id {kind}, n_shingles long, print1 long, print2 long, paths array<long>, sketch binary"), "paths")
    filled = walked.where("n_shingles > 0 AND id IS NOT NULL")
    classes = stage(filled.groupBy("print1", "print2", "n_shingles").agg(F.min("id").alias("class_id")), "classes")
    walkers = filled.join(classes.select(F.col("class_id").alias("id")).distinct(), "id", "left_semi")

    sketches = walkers.select("id", "sketch")
    pairs, crowds = _candidates(walkers)
    paired = pairs.join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("x")), "a")
    paired = paired.join(sketches.select(F.col("id").alias("b"), F.col("sketch").alias("y")), "b").select("a", "b", "x", "y")
    likely = stage(paired.mapInArrow(_compare_sketches(percent / 100 - 0.2), f"a {kind}, b {kind}, likeness double"), "likely")

    # Whole texts are needed only for documents in likely pairs.
    ids = stage(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct(), "likely-ids")
    few = ids.count() <= MAX_BROADCAST_IDS
    bodies = stage(texts.join(F.broadcast(ids) if few else ids, "id", "left_semi").dropDuplicates(["id"]), "likely-texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(bodies.select(F.col("id").alias("a"), F.col("text").alias("x")), "a")
        both = both.join(bodies.select(F.col("id").alias("b"), F.col("text").alias("y")), "b").select("a", "b", "x", "y")
        return stage(both.mapInArrow(_confirm(percent), f"a {kind}, b {kind}"), "links")

    # The most similar partner of each document comes first; of the other pairs, only those that could
    # still join two groups need their full sets.
    best = likely.groupBy("b").agg(F.max_by("a", "likeness").alias("a")).select("a", "b")
    links = confirmed(best)
    groups = stage(connected_components(links), "groups")
    apart = likely.select("a", "b")
    for end in ("a", "b"):
        apart = apart.join(groups.select(F.col("id").alias(end), F.col("component").alias(f"{end}_group")), end, "left")
    apart = apart.where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b")
    blocks = stage(_blocks(crowds, groups), "blocks")
    crowd_ids = blocks.select("id").distinct()
    crowd_texts = stage(texts.join(crowd_ids, "id", "left_semi").dropDuplicates(["id"]), "block-texts")
    crowded = blocks.join(crowd_texts, "id").groupBy("node", "block").applyInArrow(_link_block(percent), f"a {kind}, b {kind}")
    groups = connected_components(links.union(confirmed(apart)).union(crowded))

    found = walked.drop("paths", "sketch").join(classes, ["print1", "print2", "n_shingles"], "left")
    found = found.join(groups.select(F.col("id").alias("class_id"), "component"), "class_id", "left")
    component = F.coalesce("component", "class_id", "id")
    return found.select("id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
