"""Near duplicates by MinHash: many hash minima, banding, verification, an exact rest, components.

Every text becomes a set of word shingles, and texts with equal sets are one from then on.
Minima of universal hashes are joined into bands; sets that share a band are candidates.
Within a band every set is compared with two of its members only, so a group of thousands
of near copies costs two comparisons for each.

That finds most links, but no banding finds all. So the sets that are still apart are looked
up by their rarest shingles: of two sets as similar as wanted, those few that come first in
any common order must share one. Sets that share one, but no component, are compared as well,
and no link is left out. How often a shingle occurs is counted in a table of fixed size; two
shingles in one cell only cost comparisons.

A candidate pair is first judged by the parities of its shingles' hashes, which differ at most
as often as the sets do, and then confirmed on the full sets. Links are joined into components
by alternating large-star and small-star steps.

A text with fewer words than a shingle is one shingle; one without words (null, empty) has
none and links with nothing. Rows without an id stay alone. Of repeated rows with one id,
all get the same verdict. Other columns are not read, so their names cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.storage import clear, settle
from carelake.llm.words import Block, Words, hash_words, mix, text_blocks, window_hashes, within_rows

BANDS, ROWS = 34, 7
PARITIES = 2048  # bits of a set's sketch
CELLS, PIECE = 1 << 20, 1 << 12  # counters of shingles, and how many of them travel in one row

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def _short_rows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with some words but fewer than ``size``, and the hash of each one's words."""
    counts = np.diff(words.row_starts)
    rows = np.flatnonzero((counts > 0) & (counts < size))
    return rows, np.array([reduce(lambda seen, w: int(mix(np.array([seen ^ int(w)], np.uint64))[0]),
                                  words.hashes[words.row_starts[r]:words.row_starts[r + 1]], int(counts[r]))
                           for r in rows], np.uint64)


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in a block, in row order, and where each row's begin."""
    words = hash_words(block, lower=True)
    hashes, whole = window_hashes(words, size)
    at = np.flatnonzero(whole)
    short, short_hashes = _short_rows(words, size)
    hashes, rows = np.append(hashes[at], short_hashes), np.append(words.rows[at], short)
    first = np.unique(within_rows(hashes, rows), return_index=True)[1]
    first = first[np.argsort(rows[first], kind="stable")]
    return hashes[first], np.searchsorted(rows[first], np.arange(block.rows + 1))


def signatures(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The minima of every row that has shingles, one line for each."""
    starts = begins[:-1][np.diff(begins) > 0]
    out = np.empty((len(starts), BANDS * ROWS), np.uint64)
    if len(starts):
        for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
            out[:, k] = np.minimum.reduceat((hashes * factor + shift) >> np.uint64(20), starts)
    return out


def set_ids(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A digest of every row's set; only rows that have shingles get one."""
    starts = begins[:-1][np.diff(begins) > 0]
    if not len(starts):
        return np.zeros(0, np.int64)
    sums = np.add.reduceat(hashes, starts), np.add.reduceat(mix(hashes ^ np.uint64(99)), starts)
    return mix(sums[0] ^ mix(sums[1])).view(np.int64)


def parities(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For every row that has shingles, whether an odd number of them falls on each bit."""
    counts = np.diff(begins)
    out = np.zeros((np.count_nonzero(counts), PARITIES // 64), np.uint64)
    bits = mix(hashes ^ np.uint64(7)) % np.uint64(PARITIES)
    rows = np.repeat(np.arange(len(out)), counts[counts > 0])
    np.bitwise_xor.at(out, (rows, (bits >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bits & np.uint64(63)))
    return out.view(np.int64)


def _lists(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(values))


def _sketch(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id``, ``bands`` and ``parities``; no shingles, no sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                hashes, begins = shingles(block, size)
                counts = np.diff(begins)
                minima = signatures(hashes, begins)
                bands = np.zeros((len(minima), BANDS), np.uint64)
                for k in range(ROWS):
                    bands = mix(bands * np.uint64(31) + minima[:, k::ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
                at = np.cumsum(counts > 0) - 1
                known = pa.array(at, mask=counts == 0)
                columns = [pa.array(set_ids(hashes, begins)),
                           *(_lists(part.view(np.int64).ravel(), np.arange(len(part) + 1) * part.shape[1])
                             for part in (bands, parities(hashes, begins)))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), pa.array(counts.astype(np.int64)),
                     *(column.take(known) for column in columns)],
                    names=["doc_id", "n_shingles", "set_id", "bands", "parities"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, n_shingles bigint, set_id bigint, bands array<bigint>, "
                                "parities array<bigint>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    """``set_id`` and ``shingles`` of every text that has some."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                hashes, begins = shingles(block, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_ids(hashes, begins)), _lists(hashes.view(np.int64), np.unique(begins))],
                    names=["set_id", "shingles"])

    return docs.select("text").mapInArrow(run, "set_id bigint, shingles array<bigint>")


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) % np.uint64(CELLS)).astype(np.int64)


def _shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all texts fall into each of ``CELLS`` cells."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                np.add.at(counts, _cells(shingles(block, size)[0]), 1)
        yield from pieces(counts, range(CELLS // PIECE))

    def pieces(counts: np.ndarray, numbers: Iterable[int]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers, pa.int32()), pa.array([part.tobytes() for part in counts.reshape(-1, PIECE)], pa.binary())],
            names=["piece", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(PIECE, np.int64)
        for part in table.column("counts"):
            total += np.frombuffer(part.as_buffer(), np.int64)
        return pa.Table.from_batches(pieces(total, [table.column("piece")[0].as_py()]))

    kind = "piece int, counts binary"
    counts = np.zeros((CELLS // PIECE, PIECE), np.int64)
    for row in docs.select("text").mapInArrow(tally, kind).groupBy("piece").applyInArrow(add, kind).collect():
        counts[row.piece] = np.frombuffer(row.counts, np.int64)
    return np.minimum(counts.ravel(), (1 << 20) - 1).astype(np.uint32)


def _rarest(docs: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """``doc_id``, ``set_id`` and ``keys``, so many of the rarest shingles that similar sets share one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                hashes, begins = shingles(block, size)
                sizes = np.diff(begins)
                keys = (counts[_cells(hashes)].astype(np.uint64) << np.uint64(43)) | (mix(hashes) >> np.uint64(21))
                keys = keys[np.lexsort((keys, np.repeat(np.arange(len(sizes)), sizes)))]
                first = sizes - (sizes * percent + 99) // 100 + 1
                kept = np.arange(len(keys)) - np.repeat(begins[:-1], sizes) < np.repeat(first, sizes)
                ends = np.cumsum(first[sizes > 0])
                ids = batch.column(0).slice(block.first, block.rows).filter(pa.array(sizes > 0))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(set_ids(hashes, begins)), _lists(keys[kept].view(np.int64), np.append(0, ends))],
                    names=["doc_id", "set_id", "keys"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, set_id bigint, keys array<bigint>")


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs whose sizes and parities allow the wanted similarity."""
    sides = [sets.select(F.col("set_id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                         F.col("parities").alias(f"parities_{side}")) for side in "ab"]
    unlike = reduce(Column.__add__, [F.bit_count(F.col("parities_a")[k].bitwiseXOR(F.col("parities_b")[k]))
                                     for k in range(PARITIES // 64)])
    return (pairs.join(sides[0], "a").join(sides[1], "b")
            .filter(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            .filter(unlike * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))
            .select("a", "b"))


def _confirmed(pairs: DataFrame, docs: DataFrame, owners: DataFrame, size: int, percent: int,
               passing: list[str]) -> DataFrame:
    """Pairs whose full shingle sets are as similar as wanted; every set is read from its owner's text."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    ids = owners.join(wanted, "set_id", "left_semi").select(F.col("owner").alias("doc_id"))
    full = settle(_full_sets(docs.join(ids, "doc_id", "left_semi"), size).dropDuplicates(["set_id"]), "sets", passing)
    a, b = (full.select(F.col("set_id").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(a, "a").join(b, "b")
            .filter(both * 100 >= (F.size("set_a") + F.size("set_b") - both) * percent).select("a", "b"))


def star_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` -> ``(doc_id, component_id)`` for every linked id but the smallest ones.

    Large-star ties each node's larger neighbours to the least node around it, small-star
    its smaller ones, until every component is a star around its least id.
    """
    passing: list[str] = []
    edges = settle(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links", passing)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .filter("a <> b").distinct())
        used, passing = passing, []
        edges = settle(small, "links", passing)
        clear(links, used)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        before = now


def _in_bands(sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that share a band; each band's members are paired with two of them."""
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    chosen = (banded.groupBy("band")
              .agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).filter("a < last"))
    members = banded.join(chosen, "band")
    return (members.select(F.explode(F.array("a", "last")).alias("one"), F.col("set_id").alias("other"))
            .filter("one <> other").select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")))


def _still_apart(rarest: DataFrame, sets: DataFrame, grouped: DataFrame, percent: int, passing: list[str]) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that share one of their rarest shingles, but no component."""
    parts = sets.select("doc_id", "set_id", "n_shingles").join(grouped.withColumnRenamed("doc_id", "set_id"), "set_id", "left")
    placed = rarest.join(parts, ["doc_id", "set_id"]).select(
        "set_id", "n_shingles", F.coalesce("component_id", "set_id").alias("part"), F.explode("keys").alias("key"))
    same = Window.partitionBy("key")
    apart = settle(placed.withColumns({"p": F.min("part").over(same), "q": F.max("part").over(same)})
                   .filter("p < q").drop("p", "q"), "apart", passing)
    a, b = (apart.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("set_id", "n_shingles", "part"))) for side in "ab")
    return (a.join(b, "key")
            .filter("set_id_a < set_id_b AND part_a <> part_b")
            .filter(F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * percent)
            .select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")))


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (least id reachable) and ``kept`` of every document."""
    slim = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    sketches = settle(_sketch(slim, shingle_words), "sketches")
    known = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    owners = settle(known.groupBy("set_id").agg(F.min("doc_id").alias("owner")), "owners")
    sets = known.join(owners.select(F.col("owner").alias("doc_id"), "set_id"), ["doc_id", "set_id"], "left_semi")

    def links(pairs: DataFrame, passing: list[str]) -> DataFrame:
        likely = settle(_likely(pairs.distinct(), sets, percent).distinct(), "candidates", passing)
        found = settle(_confirmed(likely, slim, owners, shingle_words, percent, passing), "confirmed")
        clear(docs, passing)
        return found

    # rows with one id and different texts belong together
    again = owners.groupBy("owner").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).filter("a < last")
    one_id = owners.join(again, "owner").select("a", F.col("set_id").alias("b"))
    grouped = star_components(links(_in_bands(sets), []).unionByName(one_id))
    rarest = _rarest(slim, shingle_words, percent, _shingle_counts(slim, shingle_words))
    passing: list[str] = []
    rest = links(_still_apart(rarest, sets, grouped, percent, passing), passing)
    grouped = star_components(grouped.toDF("a", "b").unionByName(rest))

    placed = owners.join(grouped.withColumnRenamed("doc_id", "set_id"), "set_id", "left").select(
        "set_id", "owner", F.coalesce("component_id", "set_id").alias("part"))
    components = placed.join(placed.groupBy("part").agg(F.min("owner").alias("component_id")), "part").select(
        "set_id", "component_id")
    judged = sketches.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set_id")).alias("set_id"))
    component = F.coalesce("component_id", "doc_id")
    return (judged.join(components, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
