"""Packing token sequences of fixed length by cutting-stock column generation.

Documents longer than a sequence are cut into whole sequences and a rest; the rests are
packed so that few are cut and nothing is padded. The corpus is reduced to a histogram of
rest lengths (never more rows than a sequence has tokens). A linear program over packing
patterns covers it with the fewest sequences: each round, dynamic programming over a
knapsack of one sequence finds the pattern that the current prices make most worthwhile.

Every task then packs its own documents, some at a time: patterns are rounded down to the
task's share and assigned to its documents, ranked by length; the remaining rests are
fitted longest first. What sits in sequences that still have a gap is laid end to end and
cut into full sequences, and the last remainder into sequences whose length is a power of
two, so no sequence needs padding.

Every document ends with ``end_id``, so null and empty texts make one token. An empty table
gives no rows. Repeated ids are packed row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.byte_bpe import encode_texts
from carelake.llm.storage import settle

UNIT_TOKENS = 1 << 23
GAP = 0.001
PRICING_ROUNDS = 200

Pattern = dict[int, int]


def price_pattern(prices: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths that fits ``size``; ``prices[k]`` is length k's."""
    best, choice = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        values = best[room - 1::-1][:len(prices) - 1] + prices[1:room + 1]
        at = int(np.argmax(values))
        if values[at] > best[room - 1] + 1e-12:
            best[room], choice[room] = values[at], at + 1
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(len(prices), np.int64), size
    while room > 0:
        if choice[room]:
            counts[choice[room]] += 1
        room -= max(int(choice[room]), 1)
    return float(best[size]), counts


def cut_patterns(demand: np.ndarray, size: int, gap: float = GAP,
                 rounds: int = PRICING_ROUNDS) -> list[tuple[float, Pattern]]:
    """Patterns and how often to use each, to cover ``demand[k]`` rests of length k.

    Stops when no cover can be shorter by more than the share ``gap``, or after ``rounds``
    new patterns: the cover is whole at any time, and the last ones gain little.
    """
    lengths = np.flatnonzero(demand)
    if not len(lengths):
        return []
    need = demand[lengths].astype(float)
    columns = np.diag(size // lengths).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    use = inverse @ need
    prices = np.zeros(size)
    for _ in range(rounds):
        prices[lengths] = inverse.sum(axis=0)
        value, counts = price_pattern(prices, size)
        if value <= 1 + gap:
            break
        column = counts[lengths].astype(float)
        step = inverse @ column
        ratio = np.where(step > 1e-9, use / np.maximum(step, 1e-9), np.inf)
        out = int(np.argmin(ratio))
        use -= ratio[out] * step
        use[out] = ratio[out]
        np.maximum(use, 0, out=use)
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        columns[:, out] = column
    return [(float(u), {int(k): int(n) for k, n in zip(lengths, c) if n})
            for u, c in zip(use, columns.T) if u > 0]


def place(rests: np.ndarray, patterns: list[tuple[float, Pattern]], share: float, size: int) -> list[tuple[int, ...]]:
    """Where each rest goes: (rest, start in it, length, sequence, offset), sequences from 0."""
    ranked = np.argsort(rests, kind="stable")
    edges = np.searchsorted(rests[ranked], np.arange(size + 1)).tolist()
    left = [ranked[a:b].tolist() for a, b in zip(edges[:-1], edges[1:])]
    placed, sequence, open_ones = [], 0, []

    def lay(members: list[int]) -> None:
        nonlocal sequence
        offset = 0
        for member in members:
            placed.append((member, 0, int(rests[member]), sequence, offset))
            offset += int(rests[member])
        sequence += 1

    for times, pattern in patterns:
        full = sum(k * n for k, n in pattern.items()) == size
        count = min(int(times * share), *(len(left[k]) // n for k, n in pattern.items())) if full else 0
        for _ in range(count):
            lay([left[k].pop() for k, n in pattern.items() for _ in range(n)])

    stocked = [k for k in range(1, size) if left[k]]
    while stocked:
        members, room = [], size
        while room and stocked:
            at = int(np.searchsorted(stocked, room, "right")) - 1
            if at < 0:
                break
            members.append(left[stocked[at]].pop())
            room -= stocked[at]
            if not left[stocked[at]]:
                del stocked[at]
        if room:
            open_ones += members
        else:
            lay(members)

    total, filled = sum(int(rests[m]) for m in open_ones), 0
    ends = list(range(size, total + 1, size))
    rest = total % size
    for bit in reversed(range(size.bit_length())):
        if rest >> bit & 1:
            ends.append((ends[-1] if ends else 0) + (1 << bit))
    begun, ends = 0, iter(ends)
    end = next(ends, 0)
    for member in open_ones:
        start = 0
        while start < rests[member]:
            if filled == end:
                begun, end, sequence = end, next(ends), sequence + 1
            length = min(int(rests[member]) - start, end - filled)
            placed.append((member, start, length, sequence, filled - begun))
            start, filled = start + length, filled + length
    return placed


def pack_tokens(tokens: DataFrame, size: int = 1024) -> DataFrame:
    """Pack rows of ``doc_id`` and ``ids`` (unsigned 32-bit) into sequences of ``size`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` in the document, ``length``, the
    document's ``doc_tokens``, ``sequence_id``, ``offset`` there, and the piece's ``ids``.
    The input is read twice and must read the same both times, as a written table does.
    """
    rest = (F.octet_length("ids") / 4).cast("long") % size
    found = tokens.groupBy(rest.alias("rest")).agg(F.count("*").alias("n")).collect()
    demand = np.zeros(size, np.int64)
    for row in found:
        demand[row["rest"]] = row["n"]
    demand[0] = 0
    patterns, total = cut_patterns(demand, size), max(int(demand.sum()), 1)

    def pack(ids: list[str], rows: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        whole = [(i, k * size, size, n, 0) for n, (i, k) in enumerate(
            (i, k) for i, row in enumerate(rows) for k in range(len(row) // size))]
        rests = np.array([len(row) % size for row in rows], np.int64)
        some = np.flatnonzero(rests)
        rest_pieces = [(int(some[m]), len(rows[some[m]]) - int(rests[some[m]]) + start, length, len(whole) + s, offset)
                       for m, start, length, s, offset in place(rests[some], patterns, len(some) / total, size)]
        pieces = whole + rest_pieces
        columns = zip(*((ids[i], start, length, len(rows[i]), first + s, offset, rows[i][start:start + length].tobytes())
                        for i, start, length, s, offset in pieces))
        used = 1 + max((p[3] for p in pieces), default=-1)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names), used

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    types = [None, *[pa.int64()] * 5, pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # sequence numbers of one task never meet those of another
        sequence = TaskContext.get().partitionId() << 40
        ids, rows, held = [], [], 0
        for batch in batches:
            for doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                rows.append(np.frombuffer(raw.as_py(), np.uint32))
                held += len(rows[-1])
                if held >= UNIT_TOKENS:
                    out, used = pack(ids, rows, sequence)
                    yield out
                    ids, rows, held, sequence = [], [], 0, sequence + used
        if rows:
            yield pack(ids, rows, sequence)[0]

    return tokens.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
             "offset bigint, ids binary")


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole documents, end each with ``end_id``, and pack them (see ``pack_tokens``)."""
    end = F.lit(bytearray(int(end_id).to_bytes(4, "little")))
    encoded = encode_texts(docs, vocabulary, id_column, text_column)
    return pack_tokens(settle(encoded.select("doc_id", F.concat("ids", end).alias("ids")), "tokens"), size)
