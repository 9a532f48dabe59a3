"""The prefix trie of conversations: which openings are shared, and what sharing them saves.

A node is a distinct sequence of first turns, the root the empty one. ``prefix_trie`` finds
all nodes with the number of conversations that start with them, their place in the tree and
the text bytes that a cache of shared openings saves in their subtree.

Every prefix gets a digest that chains the digests of the shorter ones. A count-min sketch of
all digests then proves most long prefixes to be singletons: where the estimate is one, no
other conversation can share the prefix or any longer one. Such tails become nodes at once,
beside their conversation. Only prefixes that may be shared are shuffled, as narrow rows
without texts, and grouped exactly. The sketch has about four cells for each turn, up to a
fixed size; beyond it more singletons take the exact way, with the same result.

Sums over subtrees need no walk up the tree. Each node is credited to its smallest member,
whose own prefixes are the node's ancestors. One running sum along each conversation and one
grouped sum by prefix then reach every ancestor.

Null roles and texts count as empty. A conversation without turns is a member of the root
alone. Repeated ids are members of their own. A missing id counts as the smallest and is left
out of ``ends_sha256``. A table without conversations has no nodes. One conversation must fit
in a task's memory, but any number may share a prefix. Only the id and turn columns are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.storage import settle, settle_numbered

DIGEST = 16
ROOT = bytes(DIGEST)
SEGMENT = 1 << 20      # cells of the sketch that are merged together
MOST_CELLS = 1 << 28   # in each of its two rows, one bit for each cell once merged
HEAVY = 4096


def gather_turns(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                 role_column: str = "role", text_column: str = "text", near: str | None = None) -> DataFrame:
    """One row for each conversation: its id and ``turns``, an array of (role, text) by turn.

    Missing turn numbers come first; turns with equal numbers are sorted by role and text.
    ``near`` names a further column, equal within a conversation, that the rows keep and by
    which they are already partitioned.
    """
    keys = [id_column, near] if near else [id_column]
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
            for c, n in ((role_column, "role"), (text_column, "text"))]
    gathered = turns.groupBy(*keys).agg(F.sort_array(F.collect_list(
        F.struct(F.col(turn_column).alias("turn"), *text))).alias("turns"))
    return gathered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


def _chain_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = batch.column(1)
        roles, texts = (turns.flatten().field(i).cast(pa.binary()).to_pylist() for i in (0, 1))
        digests, sizes, at = [], [], 0
        for length in turns.value_lengths().to_pylist():
            last, chain, bytes_of = ROOT, [], []
            for role, text in zip(roles[at:at + (length or 0)], texts[at:at + (length or 0)]):
                role, text = role or b"", text or b""
                last = hashlib.blake2b(b"%b%d:%b%b" % (last, len(role), role, text), digest_size=DIGEST).digest()
                chain.append(last)
                bytes_of.append(len(text))
            at += length or 0
            digests.append(b"".join(chain))
            sizes.append(bytes_of)
        yield pa.record_batch([batch.column(0), pa.array(digests, pa.binary()), pa.array(sizes, pa.list_(pa.int64()))],
                              ["conv_id", "digests", "sizes"])


def _cells(digests: pa.Array, width: int) -> np.ndarray:
    """Both cells of every digest: the second row of the sketch lies behind the first."""
    halves = np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 2)
    return (halves % np.uint64(width)).astype(np.int64) + np.array([0, width])


def _crowded_cells(paths: DataFrame, width: int) -> np.ndarray:
    """The sketch, as one bit for each cell: whether two or more prefixes fell into it."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.sort(_cells(batch.column(0), width), axis=None)
            segments, starts = np.unique(cells // SEGMENT, return_index=True)
            parts = [(part % SEGMENT).astype(np.int32).tobytes() for part in np.split(cells, starts[1:])]
            if len(cells):
                yield pa.record_batch([pa.array(segments), pa.array(parts, pa.binary())], ["segment", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, None, None

        def merged() -> pa.RecordBatch:
            return pa.record_batch([pa.array([current]), pa.array([np.packbits(twice).tobytes()], pa.binary())],
                                   ["segment", "cells"])

        for batch in batches:
            for segment, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if segment != current:
                    if current is not None:
                        yield merged()
                    current, once, twice = segment, np.zeros(SEGMENT, bool), np.zeros(SEGMENT, bool)
                cell, count = np.unique(np.frombuffer(cells, np.int32), return_counts=True)
                twice[cell[(count > 1) | once[cell]]] = True
                once[cell] = True
        if current is not None:
            yield merged()

    schema = "segment long, cells binary"
    filled = paths.select("digests").mapInArrow(fill, schema)
    crowded = np.zeros((-(-2 * width // SEGMENT), SEGMENT // 8), np.uint8)
    for row in filled.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, schema).toLocalIterator():
        crowded[row["segment"]] = np.frombuffer(row["cells"], np.uint8)
    return crowded.ravel()


def _screen(width: int, crowded: Callable[[], np.ndarray]) -> Callable:
    """Keeps of each conversation the prefixes that the sketch can't prove to be singletons."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _cells(batch.column("digests"), width)
            taken = (crowded()[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1
            lengths = batch.column("sizes").value_lengths().to_numpy(zero_copy_only=False)
            starts = np.cumsum(lengths) - lengths
            single = np.append(np.flatnonzero(~taken.all(axis=1)), len(cells))
            shared = np.minimum(single[np.searchsorted(single, starts)] - starts, lengths)
            digests = [d[:n * DIGEST] for d, n in zip(batch.column("digests").to_pylist(), shared)]
            yield pa.record_batch(
                [batch.column("conv_id"), batch.column("row"), pa.array(lengths.astype(np.int32)),
                 pa.array(shared.astype(np.int32)), pa.array(digests, pa.binary()), batch.column("sizes")],
                ["conv_id", "row", "length", "shared", "digests", "sizes"])

    return work


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of each digest, whose parts come one after the other."""
    current, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == current:
                digest.update(b"," + ids.encode())
            else:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256(ids.encode())
        keys, hashes = zip(*done) if done else ((), ())
        yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(hashes, pa.string())], ["digest", "ends_sha256"])
    if current is not None:
        yield pa.record_batch([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])],
                              ["digest", "ends_sha256"])


def _with_parent_ids(rows: DataFrame, nodes: DataFrame, members: int) -> DataFrame:
    """``rows`` with the id of the node that ``parent`` names.

    Nodes with many members are parents of many rows. At most ``HEAVY`` nodes hold more than
    their share of all ``members``, so these are broadcast and the others joined by key.
    """
    names = nodes.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_convs")
    heavy = names.filter(F.col("n_convs") > members // HEAVY).drop("n_convs")
    light = names.filter(F.col("n_convs") <= members // HEAVY).drop("n_convs")
    return (rows.join(F.broadcast(heavy), "parent")
            .unionByName(rows.join(F.broadcast(heavy), "parent", "left_anti").join(light, "parent", "left")))


def prefix_trie(conversations: DataFrame, id_column: str = "conv_id", turns_column: str = "turns") -> DataFrame:
    """Every node of the trie of ``conversations``, whose turns are arrays of (role, text).

    conv_id is the node's smallest member and, with depth, names it; parent_conv_id is the
    parent's. n_convs counts members, n_children children, n_leaves the childless nodes of the
    subtree. saved_bytes sums (n_convs - 1) times the bytes of the last text over the subtree.
    ends_sha256 is the hash of the comma-joined ids of the members that end at the node.
    """
    spark = conversations.sparkSession
    paths = settle_numbered(
        conversations.select(F.col(id_column).cast("long").alias("conv_id"), F.col(turns_column).alias("turns"))
        .mapInArrow(_chain_digests, "conv_id long, digests binary, sizes array<long>"), "row", "paths")
    turns = paths.agg(F.sum(F.size("sizes"))).first()[0] or 0
    width = min(MOST_CELLS, max(SEGMENT, 1 << (4 * turns).bit_length()))
    sketch = spark.sparkContext.broadcast(_crowded_cells(paths, width))
    screened = settle(paths.mapInArrow(
        _screen(width, lambda: sketch.value),
        "conv_id long, row long, length int, shared int, digests binary, sizes array<long>"), "screened")

    def digest_at(depth: Column) -> Column:
        return F.when(depth > 0, F.substring("digests", (depth - 1) * DIGEST + 1, F.lit(DIGEST))).otherwise(F.lit(ROOT))

    depth = F.col("depth")
    has_tail = (F.col("length") > F.col("shared")).cast("long")
    prefixes = (screened.select("*", F.explode(F.sequence(F.lit(0), "shared")).alias("depth"))
                .select("conv_id", "row", "depth", digest_at(depth).alias("digest"),
                        F.when(depth > 0, digest_at(depth - 1)).alias("parent"),
                        F.coalesce(F.get("sizes", depth - 1), F.lit(0)).alias("size"),
                        (depth == F.col("length")).alias("ends"), has_tail.alias("tail"),
                        F.when(depth == F.col("shared"), has_tail).otherwise(0).alias("tail_child")))
    nodes = prefixes.groupBy("digest").agg(
        F.min(F.struct("conv_id", "row")).alias("least"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.first("size").alias("size"), F.count("*").alias("n_convs"),
        F.sum("tail").alias("tails"), F.sum("tail_child").alias("tail_children"))
    nodes = settle(nodes.select("*", F.col("least.conv_id").alias("conv_id"), F.col("least.row").alias("row"))
                   .drop("least"), "nodes")
    members = nodes.agg(F.sum("n_convs")).first()[0] or 0

    children = nodes.groupBy(F.col("parent").alias("digest")).agg(F.count("*").alias("inner"))
    counted = (nodes.join(children, "digest", "left")
               .withColumn("n_children", F.coalesce("inner", F.lit(0)) + F.col("tail_children")))
    credit = counted.select("row", "depth", F.lit(None).cast("binary").alias("digest"),
                            ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
                            (F.col("n_children") == 0).cast("long").alias("leaves"))
    owed = prefixes.select("row", "depth", "digest", F.lit(0).cast("long").alias("saved"),
                           F.lit(0).cast("long").alias("leaves")).unionByName(credit)
    below = Window.partitionBy("row").orderBy(depth.desc())  # takes in all rows of the same depth
    totals = (owed.select("digest", F.sum("saved").over(below).alias("saved"), F.sum("leaves").over(below).alias("leaves"))
              .filter("digest IS NOT NULL").groupBy("digest")
              .agg(F.sum("saved").alias("saved_bytes"), F.sum("leaves").alias("inner_leaves")))

    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    ends = (prefixes.filter("ends AND conv_id IS NOT NULL").groupBy("digest", F.shiftright("conv_id", 12).alias("range"))
            .agg(ids.alias("ids")).repartition("digest").sortWithinPartitions("digest", "range")
            .select("digest", "ids").mapInArrow(_hash_ends, "digest binary, ends_sha256 string"))
    nothing = F.sha2(F.lit(""), 256)
    inner = (_with_parent_ids(counted, nodes, members).join(totals, "digest").join(ends, "digest", "left")
             .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                     (F.col("inner_leaves") + F.col("tails")).alias("n_leaves"), "saved_bytes",
                     F.coalesce("ends_sha256", nothing).alias("ends_sha256")))

    tails = screened.filter("length > shared")
    heads = _with_parent_ids(tails.select("conv_id", "length", (F.col("shared") + 1).alias("depth"),
                                          digest_at(F.col("shared")).alias("parent")), nodes, members)
    rest = (tails.filter("length > shared + 1")
            .select("conv_id", "length", F.explode(F.sequence(F.col("shared") + 2, F.col("length"))).alias("depth"))
            .withColumn("parent_conv_id", F.col("conv_id")))
    last = depth == F.col("length")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    single = heads.drop("parent").unionByName(rest).select(
        "conv_id", "depth", "parent_conv_id", one.alias("n_convs"), F.when(last, none).otherwise(one).alias("n_children"),
        one.alias("n_leaves"), none.alias("saved_bytes"),
        F.when(last, F.sha2(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), 256)).otherwise(nothing)
        .alias("ends_sha256"))
    return inner.unionByName(single).withColumn("depth", depth.cast("long"))
