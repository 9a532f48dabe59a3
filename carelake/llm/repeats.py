"""Passages that an earlier document already has, found by seeds and removed.

A window is a fixed number of consecutive units (words or bytes) of one text. Every window
has a seed: the least hash among the short runs of units inside it. Neighbouring windows
mostly share their seed and form a stretch. Equal windows have equal seeds, so documents
meet on seeds alone:

1. Stretches are compared by seed. One that an earlier document has word for word is
   removed whole. Most of a repeated passage goes here.
2. Where stretches with one seed differ, as at the ends of a passage, windows of words are
   looked up one by one, each by its own hash; the bytes of stretches are compared by sorting
   all their suffixes.

Texts travel in packs of a few megabytes. A pack asks about its own distinct stretches and
windows and gets a byte of answer for each, so a passage that a third of all documents
share is asked about once per pack, not once per document.

"Earlier" means a smaller id. Ids are integers; rows without one come after all others.
Repeats within a document, or between rows with the same id, don't count. Null texts are
empty, texts shorter than a window stay as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import settle
from carelake.llm.suffixes import least_owner
from carelake.llm.words import BYTE_VALUE, Block, hash_words, mix, powers, text_blocks

PACK_BYTES = 4 << 20
PACKS_PER_SHARD = 8
CACHED_UNITS = 1 << 14  # hashed at a time, so that they stay in the processor's cache
LAST = np.iinfo(np.int64).max
REPEATED, UNSURE = 1, 2


@dataclass(frozen=True)
class Unit:
    """What windows are made of: ``words`` or else bytes, windows and the runs that seed them."""

    words: bool
    window: int
    seed: int


WORDS, BYTES = Unit(True, 13, 5), Unit(False, 50, 20)


def run_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive units, put together from runs of powers of two."""
    factor = powers(size + 1)
    out, done, part, width = None, 0, hashes, 1
    while True:
        if size & width:
            out = part if out is None else out[:len(part) - done] * factor[width] + part[done:][:len(out)]
            done += width
        if done == size:
            return mix(out[:max(0, len(hashes) - size + 1)])
        part = part[:-width] * factor[width] + part[width:] if len(part) > width else part[:0]
        width *= 2


def least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - (size - width)], values[size - width:])


@dataclass
class Stretches:
    """Windows of a block that lie in one text, and the stretches they form."""

    at: np.ndarray  # first unit of each window
    windows: np.ndarray
    first: np.ndarray  # first window of each stretch
    seeds: np.ndarray
    wholes: np.ndarray
    rows: np.ndarray  # of each stretch


def stretches(hashes: np.ndarray, row_starts: np.ndarray, unit: Unit) -> Stretches:
    none = np.zeros(0, np.int64)
    if len(hashes) < unit.window:
        return Stretches(none, none.astype(np.uint64), none, none.astype(np.uint64), none.astype(np.uint64), none)
    windows, seeds = (np.empty(len(hashes) - unit.window + 1, np.uint64) for _ in range(2))
    for a in range(0, len(windows), CACHED_UNITS):
        b = min(a + CACHED_UNITS, len(windows))
        some = hashes[a:b + unit.window - 1]
        windows[a:b] = run_of(some, unit.window)
        seeds[a:b] = least_of(run_of(some, unit.seed), unit.window - unit.seed + 1)
    row_of = np.repeat(np.arange(len(row_starts) - 1, dtype=np.int32), np.diff(row_starts))
    at = np.flatnonzero(row_of[:len(windows)] == row_of[unit.window - 1:])
    windows, seeds, rows = windows[at], seeds[at], row_of[at]
    new = np.ones(len(at), bool)
    new[1:] = (seeds[1:] != seeds[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    if not len(first):
        return Stretches(at, windows, first, seeds, windows, rows)
    lengths = np.diff(np.append(first, len(at)))
    within = np.arange(len(at)) - np.repeat(first, lengths)
    wholes = mix(np.add.reduceat(windows * powers(int(lengths.max()))[within], first) + lengths.astype(np.uint64))
    return Stretches(at, windows, first, seeds[first], wholes, rows[first])


class Pack:
    """Some texts with their ids, and what is known about their stretches and windows."""

    def __init__(self, ids: bytes, offsets: bytes, data: bytes, unit: Unit) -> None:
        self.ids = np.frombuffer(ids, np.int64)
        self.block = Block(0, np.frombuffer(data, np.uint8), np.frombuffer(offsets, np.int64))
        self.words = hash_words(self.block) if unit.words else None
        self.row_starts = self.words.row_starts if unit.words else self.block.offsets
        self.unit = unit
        self.found = stretches(self.words.hashes if unit.words else BYTE_VALUE[self.block.data], self.row_starts, unit)

    def stretch_question(self) -> Question:
        return Question(self.found.seeds, self.found.wholes, self.ids[self.found.rows])

    def window_question(self, verdicts: np.ndarray) -> tuple[np.ndarray, Question | Strings]:
        """Windows of stretches that aren't settled, and the question about them."""
        counts = np.diff(np.append(self.found.first, len(self.found.at)))
        open_ones = np.flatnonzero(np.repeat(verdicts == UNSURE, counts))
        if not self.unit.words:
            return open_ones, Strings(self, np.flatnonzero(verdicts == UNSURE), counts)
        owners = np.repeat(self.ids[self.found.rows], counts)[open_ones]
        return open_ones, Question(self.found.windows[open_ones], self.found.windows[open_ones], owners)

    def removed(self, verdicts: np.ndarray, answers: dict[int, bytes], shards: int) -> np.ndarray:
        """Which units some repeated window covers."""
        counts = np.diff(np.append(self.found.first, len(self.found.at)))
        gone = np.repeat(verdicts == REPEATED, counts)
        open_ones, question = self.window_question(verdicts)
        gone[open_ones] |= question.verdicts(answers, shards) == REPEATED
        edges = np.zeros(int(self.row_starts[-1]) + 1, np.int32)
        starts = self.found.at[gone]
        edges[starts] += 1
        edges[starts + self.unit.window] -= 1
        return np.cumsum(edges[:-1]) > 0


class Question:
    """Distinct (group, value) pairs of a pack, each with the least id that has it."""

    def __init__(self, groups: np.ndarray, values: np.ndarray, ids: np.ndarray) -> None:
        both = mix(groups) + values
        order = np.lexsort((ids, both))
        new = np.ones(len(order), bool)
        new[1:] = both[order[1:]] != both[order[:-1]]
        chosen = order[new]
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(new) - 1
        self.later = ids > ids[chosen][self.which] if len(order) else np.zeros(0, bool)
        self.groups, self.values, self.ids = groups[chosen], values[chosen], ids[chosen]

    def parts(self, shards: int) -> Iterator[tuple[int, np.ndarray]]:
        """What goes to each shard, ordered by id."""
        shard = (self.groups >> np.uint64(20)) % np.uint64(shards)
        order = np.lexsort((self.ids, shard))
        edges = np.flatnonzero(np.diff(shard[order])) + 1
        for part in np.split(order, edges):
            if len(part):
                yield int(shard[part[0]]), part

    def sent(self, part: np.ndarray) -> list[bytes]:
        """The groups, values and ids of a part."""
        return [column[part].tobytes() for column in (self.groups, self.values, self.ids)]

    def verdicts(self, answers: dict[int, bytes], shards: int) -> np.ndarray:
        out = np.zeros(len(self.groups), np.uint8)
        for shard, part in self.parts(shards):
            out[part] = np.frombuffer(answers[shard], np.uint8)
        return np.where(self.later, REPEATED, out[self.which]) if len(out) else out


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of some ranges, one range after the other."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class Strings:
    """The distinct open stretches of a pack as bytes; the answer has a byte for each window."""

    def __init__(self, pack: Pack, open_ones: np.ndarray, counts: np.ndarray) -> None:
        found = pack.found
        chosen, self.which = np.unique(mix(found.seeds[open_ones]) + found.wholes[open_ones],
                                       return_index=True, return_inverse=True)[1:]
        chosen = open_ones[chosen]
        self.seeds, self.counts, self.ids = found.seeds[chosen], counts[chosen], pack.ids[found.rows[chosen]]
        self.starts = found.at[found.first[chosen]]
        self.data, self.more = pack.block.data, pack.unit.window - 1

    def parts(self, shards: int) -> Iterator[tuple[int, np.ndarray]]:
        shard = (self.seeds >> np.uint64(20)) % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            if len(part):
                yield int(shard[part[0]]), part

    def sent(self, part: np.ndarray) -> list[bytes]:
        """The lengths, bytes and ids of a part."""
        lengths = self.counts[part] + self.more
        return [lengths.tobytes(), self.data[_spread(self.starts[part], lengths)].tobytes(), self.ids[part].tobytes()]

    def verdicts(self, answers: dict[int, bytes], shards: int) -> np.ndarray:
        out = np.zeros(int(self.counts.sum()), np.uint8)
        begins = np.cumsum(self.counts) - self.counts
        for shard, part in self.parts(shards):
            out[_spread(begins[part], self.counts[part])] = np.frombuffer(answers[shard], np.uint8)
        return out[_spread(begins[self.which], self.counts[self.which])]


def judge_strings(asked: pa.Table) -> pa.Table:
    """Find the windows that a string with a smaller id has too, by sorting the suffixes of all strings."""
    lengths, data, ids = ([np.frombuffer(x.as_py(), kind) for x in asked.column(name)]
                          for name, kind in (("groups", np.int64), ("values", np.uint8), ("ids", np.int64)))
    window = BYTES.window
    every, owners = np.concatenate(lengths), np.concatenate(ids)
    least = least_owner(np.concatenate(data), every, owners, window)
    flags = np.where(least < np.repeat(owners, every - window + 1), REPEATED, 0).astype(np.uint8)
    ends = np.cumsum([int((x - window + 1).sum()) for x in lengths])
    return pa.table({"pack": asked.column("pack"), "shard": asked.column("shard"),
                     "answer": pa.array([a.tobytes() for a in np.split(flags, ends[:-1])], pa.binary())})


def judge(asked: pa.Table) -> pa.Table:
    """Answer all packs' questions to one shard: repeated, unsure (the group has other values) or new."""
    parts = [np.concatenate([np.frombuffer(x.as_py(), kind) for x in asked.column(name)])
             for name, kind in (("groups", np.uint64), ("values", np.uint64), ("ids", np.int64))]
    groups, values, ids = parts
    order = np.lexsort((ids, values, groups))
    groups, values, ids = groups[order], values[order], ids[order]
    new_group = np.ones(len(order), bool)
    new_group[1:] = groups[1:] != groups[:-1]
    new_value = new_group.copy()
    new_value[1:] |= values[1:] != values[:-1]
    least = ids[new_value][np.cumsum(new_value) - 1]
    group = np.cumsum(new_group) - 1
    mixed = np.bincount(group[new_value])[group] > 1
    out = np.empty(len(order), np.uint8)
    out[order] = np.where(ids > least, REPEATED, np.where(mixed, UNSURE, 0))
    ends = np.cumsum([len(x.as_py()) // 8 for x in asked.column("ids")])
    return pa.table({"pack": asked.column("pack"), "shard": asked.column("shard"),
                     "answer": pa.array([a.tobytes() for a in np.split(out, ends[:-1])], pa.binary())})


def _packs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Texts in packs; whatever other columns there are travel along as they came."""
    slim = docs.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("string"), F.struct(*docs.drop(text_column).columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(LAST).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1), PACK_BYTES):
                rest = pa.RecordBatch.from_arrays([batch.column(2).slice(block.first, block.rows)], names=["rest"])
                with pa.BufferOutputStream() as sink:
                    with pa.ipc.new_stream(sink, rest.schema) as stream:
                        stream.write_batch(rest)
                    yield pa.RecordBatch.from_pydict({
                        "pack": [uuid.uuid4().hex], "ids": [ids[block.first:block.first + block.rows].tobytes()],
                        "offsets": [block.offsets.tobytes()], "data": [block.data.tobytes()],
                        "rest": [sink.getvalue().to_pybytes()]})

    return slim.mapInArrow(run, "pack string, ids binary, offsets binary, data binary, rest binary")


def _ask(packs: DataFrame, shards: int, question: Callable[[dict], Question | Strings],
         judge: Callable[[pa.Table], pa.Table] = judge) -> DataFrame:
    """Every pack's question, judged by shard; one row of answers for each pack."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                asked = question(row)
                for shard, part in asked.parts(shards):
                    groups, values, ids = asked.sent(part)
                    yield pa.RecordBatch.from_pydict({"pack": [row["pack"]], "shard": [shard], "groups": [groups],
                                                      "values": [values], "ids": [ids]})

    asked = packs.mapInArrow(run, "pack string, shard bigint, groups binary, values binary, ids binary")
    answered = asked.groupBy("shard").applyInArrow(judge, "pack string, shard bigint, answer binary")
    return answered.groupBy("pack").agg(F.map_from_entries(F.collect_list(F.struct("shard", "answer"))).alias("answers"))


def _answers(found: list | None) -> dict[int, bytes]:
    return dict(found or [])


def whole_characters_only(gone: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Keep characters of which some bytes stay."""
    firsts = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(firsts):
        return gone
    return np.repeat(np.logical_and.reduceat(gone, firsts), np.diff(np.append(firsts, len(data))))


def without_repeats(docs: DataFrame, unit: Unit, id_column: str = "doc_id", text_column: str = "text",
                    whole_characters: bool = False) -> DataFrame:
    """``docs`` with the text replaced by what stays of it, as bytes.

    Adds ``n_units``, ``n_removed`` and ``n_spans`` (runs of removed units); columns of the
    input with these names are replaced. Words that stay are joined by one space. With
    ``whole_characters``, bytes are removed only where the rest is still valid text.
    """
    added = ("n_units", "n_removed", "n_spans")
    docs = docs.drop(*added)
    others = docs.drop(text_column).schema
    names = [*others.names, text_column, *added]
    packs = settle(_packs(docs, id_column, text_column), "packs", packs=True)
    shards = packs.count() // PACKS_PER_SHARD + 1

    def opened(row: dict) -> Pack:
        return Pack(row["ids"], row["offsets"], row["data"], unit)

    def first_verdicts(pack: Pack, row: dict) -> np.ndarray:
        return pack.stretch_question().verdicts(_answers(row["answers"]), shards)

    first = settle(_ask(packs.drop("rest"), shards, lambda row: opened(row).stretch_question()), "stretches", packs=True)
    # answers are mostly zeros: their files are small, but not what a broadcast would hold
    known = packs.join(first.hint("merge"), "pack", "left")

    def windows(row: dict) -> Question:
        pack = opened(row)
        return pack.window_question(first_verdicts(pack, row))[1]

    second = settle(_ask(known.drop("rest"), shards, windows, judge if unit.words else judge_strings), "windows",
                    packs=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                pack = opened(row)
                gone = pack.removed(first_verdicts(pack, row), _answers(row["more"]), shards)
                if whole_characters:
                    gone = whole_characters_only(gone, pack.block.data)
                begins = pack.row_starts
                total = np.append(0, np.cumsum(gone))
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                inner = begins[:-1][begins[:-1] < begins[1:]]
                opens[inner] = gone[inner]
                spans = np.append(0, np.cumsum(opens))
                rest = pa.ipc.open_stream(row["rest"]).read_all().combine_chunks().to_batches()[0].column(0)
                yield pa.RecordBatch.from_arrays(
                    [*rest.flatten(), pa.array(list(_kept(pack, gone)), pa.binary()), pa.array(np.diff(begins)),
                     pa.array(np.diff(total[begins])), pa.array(np.diff(spans[begins]))],
                    names=names)

    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in others]
    text_name = text_column.replace("`", "``")
    return (known.join(second.withColumnRenamed("answers", "more").hint("merge"), "pack", "left")
            .mapInArrow(run, ", ".join([*fields, f"`{text_name}` binary", *(f"{n} bigint" for n in added)])))


def _kept(pack: Pack, gone: np.ndarray) -> Iterator[bytes]:
    data, begins = pack.block.data, pack.row_starts
    if not pack.unit.words:
        for a, b in zip(begins[:-1], begins[1:]):
            yield data[a:b][~gone[a:b]].tobytes()
        return
    raw, starts, ends = data.tobytes(), pack.words.starts, pack.words.starts + pack.words.lengths
    for a, b in zip(begins[:-1], begins[1:]):
        stay = np.flatnonzero(~gone[a:b]) + a
        yield b" ".join([raw[x:y] for x, y in zip(starts[stay].tolist(), ends[stay].tolist())])
