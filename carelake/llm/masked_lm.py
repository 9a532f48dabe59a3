"""Masked pseudo-likelihood: how well each word fits what stands on both sides of it.

A small network sees two words before and two after a hidden word and predicts it. Words
are hashed into 4,096 buckets, each named by two digits of 64; the network predicts the
first digit, then the second given the first. How often each word occurs in the scored
corpus tells the words of a bucket apart.

That prediction is where a word starts from. What the corpus itself has between the same two
neighbours then counts for as much as was seen there: with ``c`` other occurrences of the
neighbours, ``k`` of them around this word, and the prediction ``q``, the word's probability is
``(k + PRIOR * q) / (c + PRIOR)``. So what is known grows with the corpus, and a text that
occurs twice fits better than one that is new. A text's score is the sum of the
log-probabilities of all its words, each hidden in turn.

The network is trained in numpy on every document, in several rounds. In each, every task
goes once through its share of the texts, starting from the last average; the tasks' weights
are averaged in Spark by how many words each has seen. Only the average, of fixed size,
reaches the driver.

For counting, texts travel in packs of a few megabytes. A pack asks once for each distinct
pair of a word and its neighbours, so a very frequent one adds one entry for each pack.

Null texts and texts without words have no words to predict and score 0. Repeated rows are
scored one by one. Texts may have any length; an empty table gives no rows. Only the id and
text columns are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import settle
from carelake.llm.words import Block, Words, hash_words, mix, text_blocks

DIGIT, CODE, HIDDEN = 64, 16, 32
REACH = (-2, -1, 1, 2)
SHAPES = ((len(REACH) * CODE, HIDDEN), (HIDDEN,), (HIDDEN, DIGIT), (DIGIT,), (HIDDEN, DIGIT), (DIGIT, DIGIT))
SIZE = sum(int(np.prod(s)) for s in SHAPES)
PART = 1024  # weights in one row while averaging
MERGED = 64  # tasks whose weights are averaged at a time, at most
PRIOR = 1.0  # how many occurrences the network's prediction counts for
PACK_BYTES = 2 << 20
PACKS_PER_SHARD = 8
WORD_BITS = np.uint64(24)  # of an entry; the others name the neighbours

# fixed random codes of the buckets; the last one stands for the edge of a text
_CODES = np.random.default_rng(11).normal(size=(DIGIT * DIGIT + 1, CODE)).astype(np.float32)
_CODES[-1] = 0


@dataclass(frozen=True)
class Training:
    batch: int = 2048
    rate: float = 0.005
    rounds: int = 3


def start_weights() -> np.ndarray:
    """The weights that every task starts from."""
    return (np.random.default_rng(5).normal(size=SIZE) * 0.05).astype(np.float32)


def _open(flat: np.ndarray) -> list[np.ndarray]:
    ends = np.cumsum([int(np.prod(s)) for s in SHAPES])
    return [part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), SHAPES)]


def masked_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word's bucket and the buckets around it."""
    buckets = (words.hashes >> np.uint64(40)).astype(np.int64) % (DIGIT * DIGIT)
    rows, n = words.rows, len(buckets)
    around = np.full((n, len(REACH)), DIGIT * DIGIT)
    for k, step in enumerate(REACH):
        here = np.arange(max(0, -step), max(0, min(n, n - step)))
        here = here[rows[here] == rows[here + step]]
        around[here, k] = buckets[here + step]
    return buckets, around


def _softmax(x: np.ndarray) -> np.ndarray:
    np.exp(np.clip(x, -80, 80, out=x), out=x)  # hidden values are at most 1, so few inputs ever come near 80
    x /= x.sum(axis=1, keepdims=True)
    return x


def forward(parts: list[np.ndarray], buckets: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, ...]:
    """Inputs, hidden layer and probabilities of both digits."""
    inner, inner_bias, first, first_bias, second, after = parts
    seen = _CODES[around].reshape(len(around), -1)
    hidden = np.tanh(seen @ inner + inner_bias)
    return (seen, hidden, _softmax(hidden @ first + first_bias),
            _softmax(hidden @ second + after[buckets // DIGIT]))


def learn(blocks: Iterator[Block], how: Training, start: np.ndarray) -> tuple[np.ndarray, int]:
    """Go once through the texts with Adam steps; return the weights and the number of words."""
    flat, total, step = start.copy(), 0, 0
    parts, mean, spread = _open(flat), np.zeros(SIZE, np.float32), np.zeros(SIZE, np.float32)
    for block in blocks:
        buckets, around = masked_words(hash_words(block, lower=True))
        for at in range(0, len(buckets), how.batch):
            goal, near = buckets[at:at + how.batch], around[at:at + how.batch]
            seen, hidden, one, two = forward(parts, goal, near)
            each = np.arange(len(goal))
            one[each, goal // DIGIT] -= 1
            two[each, goal % DIGIT] -= 1
            chosen = np.zeros((len(goal), DIGIT), np.float32)
            chosen[each, goal // DIGIT] = 1
            back = (one @ parts[2].T + two @ parts[4].T) * (1 - hidden ** 2)
            slope = np.concatenate([g.ravel() for g in (
                seen.T @ back, back.sum(0), hidden.T @ one, one.sum(0), hidden.T @ two, chosen.T @ two)]) / len(goal)
            step += 1
            mean += 0.1 * (slope - mean)
            spread += 0.001 * (slope ** 2 - spread)
            flat -= how.rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        total += len(buckets)
    return flat, total


def _average(rows: pa.Table) -> pa.Table:
    seen = np.array(rows.column("seen").to_pylist(), float)
    weights = np.array([np.frombuffer(w.as_py(), np.float32) for w in rows.column("weights")])
    mean = (seen / max(seen.sum(), 1)) @ weights if seen.sum() else weights[0]
    return pa.table({"part": rows.column("part")[:1], "task": [rows.column("task")[0].as_py() // MERGED],
                     "seen": [int(seen.sum())], "weights": [mean.astype(np.float32).tobytes()]})


def _train_once(texts: DataFrame, how: Training, start: np.ndarray, turn: int) -> np.ndarray:
    """The average of what all tasks learn from the texts of one round."""
    fields = "part bigint, task bigint, seen bigint, weights binary"
    shared = texts.sparkSession.sparkContext.broadcast(start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        blocks = (block for batch in batches for block in text_blocks(batch.column(0)))
        flat, seen = learn((b for k, b in enumerate(blocks, task) if k % how.rounds == turn), how, shared.value)
        parts = np.split(flat, range(PART, SIZE, PART))
        yield pa.RecordBatch.from_pydict({
            "part": list(range(len(parts))), "task": [task] * len(parts),
            "seen": [seen] * len(parts), "weights": [p.tobytes() for p in parts]})

    learnt = settle(texts.mapInArrow(run, fields), "weights")
    tasks = (learnt.agg(F.max("task")).first()[0] or 0) + 1
    while True:
        learnt = learnt.groupBy("part", F.floor(F.col("task") / MERGED).alias("some")).applyInArrow(_average, fields)
        tasks = -(-tasks // MERGED)
        if tasks == 1:
            break
    found = sorted(learnt.select("part", "weights").collect())
    return np.concatenate([np.frombuffer(r["weights"], np.float32) for r in found]) if found else start


def train(docs: DataFrame, how: Training = Training(), text_column: str = "text") -> np.ndarray:
    """Weights learnt from all of ``docs``, a share in each round; without any rows, the ones to start from."""
    weights = start_weights()
    for turn in range(how.rounds):
        weights = _train_once(docs.select(F.col(text_column).cast("string")), how, weights, turn)
    return weights


def _squeezed(numbers: np.ndarray) -> bytes:
    """Numbers compressed with all lowest bytes first, since their upper bytes are mostly alike."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _opened(raw: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


class Sightings:
    """What a pack asks the corpus: how often each word occurs, and how often between its neighbours."""

    def __init__(self, words: Words, shards: int) -> None:
        hashes, rows = words.hashes, words.rows
        sides = np.zeros((2, len(hashes)), np.uint64)  # 0 stands for the edge of a text
        inner = np.flatnonzero(rows[1:] == rows[:-1])
        sides[0, inner + 1], sides[1, inner] = hashes[inner], hashes[inner + 1]
        groups = np.concatenate([mix(mix(sides[0] + np.uint64(1)) + sides[1]), mix(hashes ^ np.uint64(77))])
        entries = groups >> WORD_BITS << WORD_BITS | np.tile(hashes >> np.uint64(64) - WORD_BITS, 2)
        order = np.argsort(entries)
        new = np.append(True, np.diff(entries[order]) != 0)[:len(order)]
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(new) - 1
        first = order[new]
        self.entries, self.counts = entries[first], np.bincount(self.which, minlength=len(first))
        # the bits of a group that its entry lacks choose the shard
        self.shard = (groups[first] & (np.uint64(1) << WORD_BITS) - np.uint64(1)) % np.uint64(shards)

    def parts(self) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(self.shard, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(self.shard[order])) + 1):
            if len(part):
                yield int(self.shard[part[0]]), part

    def others(self, answers: dict[int, bytes]) -> np.ndarray:
        """For every word: others between its neighbours, the same word among them, the same word anywhere."""
        found = np.empty((2, len(self.entries)), np.int64)
        for shard, part in self.parts():
            found[:, part] = _opened(answers[shard], np.int64).reshape(2, -1)
        near, anywhere = np.split(found[:, self.which], 2, axis=1)
        return np.array([near[0], near[1], anywhere[1]])


def _count_sightings(asked: pa.Table) -> pa.Table:
    """For every entry of a shard, how often its neighbours and it itself occur besides one time."""
    parts = [_opened(x.as_py(), np.uint64) for x in asked.column("entries")]
    ends, entries = np.cumsum([len(p) for p in parts]), np.concatenate(parts)
    counts = np.concatenate([_opened(x.as_py(), np.int64) for x in asked.column("counts")])
    order = np.argsort(entries)
    entries, counts = entries[order], counts[order]
    totals = np.empty((2, len(order)), np.int64)
    for row, names in enumerate((entries >> WORD_BITS, entries)):
        new = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        totals[row, order] = np.repeat(np.add.reduceat(counts, new), np.diff(np.append(new, len(names)))) - 1
    return pa.table({"pack": asked.column("pack"), "shard": asked.column("shard"),
                     "answer": pa.array([_squeezed(t.ravel()) for t in np.split(totals, ends[:-1], axis=1)], pa.binary())})


def _whole(texts: pa.Array) -> Block:
    return next(text_blocks(texts, np.iinfo(np.int64).max // 2))


def _bucket_sizes(packs: DataFrame) -> np.ndarray:
    """How many words of all packs fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(DIGIT * DIGIT, np.int64)
        for batch in batches:
            for raw in batch.column(0):
                sizes += np.frombuffer(raw.as_py(), np.int64)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(len(sizes)), "size": sizes})

    found = packs.select("buckets").mapInArrow(run, "bucket bigint, size bigint").groupBy("bucket").agg(F.sum("size"))
    sizes = np.ones(DIGIT * DIGIT)
    for bucket, size in found.collect():
        sizes[bucket] = max(size, 1)
    return sizes


def score(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (sum over words) and ``per_word`` of every document.

    Every word is judged by the network and by all other words of ``docs``.
    """
    slim = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), PACK_BYTES):
                buckets = masked_words(hash_words(block, lower=True))[0]
                ids, texts = (pa.ListArray.from_arrays([0, block.rows], c.slice(block.first, block.rows))
                              for c in batch.columns)
                sizes = np.bincount(buckets, minlength=DIGIT * DIGIT).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), ids, texts, pa.array([sizes.tobytes()])],
                                                 names=["pack", "ids", "texts", "buckets"])

    packs = settle(slim.mapInArrow(pack, f"pack string, ids array<{kind}>, texts array<string>, buckets binary"), "packs",
                   packs=True)
    shards = packs.count() // PACKS_PER_SHARD + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, texts in zip(batch.column(0).to_pylist(), batch.column(1)):
                asked = Sightings(hash_words(_whole(texts.values), lower=True), shards)
                for shard, part in asked.parts():
                    yield pa.RecordBatch.from_pydict({"pack": [name], "shard": [shard], "entries": [_squeezed(asked.entries[part])],
                                                      "counts": [_squeezed(asked.counts[part])]})

    answers = (packs.select("pack", "texts").mapInArrow(ask, "pack string, shard bigint, entries binary, counts binary")
               .groupBy("shard").applyInArrow(_count_sightings, "pack string, shard bigint, answer binary")
               .groupBy("pack").agg(F.collect_list(F.struct("shard", "answer")).alias("answers")))
    shared = docs.sparkSession.sparkContext.broadcast((weights, _bucket_sizes(packs)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, sizes = _open(shared.value[0]), shared.value[1]
        for batch in batches:
            for ids, texts, answer in zip(*batch.columns):
                words = hash_words(_whole(texts.values), lower=True)
                buckets, around = masked_words(words)
                near, same, anywhere = Sightings(words, shards).others(
                    {a["shard"]: a["answer"] for a in answer.as_py() or []})
                fit = np.zeros(len(buckets) + 1)
                for at in range(0, len(buckets), 8192):
                    some = slice(at, at + 8192)
                    goal = buckets[some]
                    _, _, one, two = forward(parts, goal, around[some])
                    each = np.arange(len(goal))
                    guess = (one[each, goal // DIGIT].astype(float) * two[each, goal % DIGIT]
                             * (anywhere[some] + 1) / sizes[goal])
                    fit[at + 1:at + 1 + len(goal)] = np.log(
                        (same[some] + PRIOR * np.maximum(guess, 1e-300)) / (near[some] + PRIOR))
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(np.diff(words.row_starts)), pa.array(np.diff(np.cumsum(fit)[words.row_starts]))],
                    names=["doc_id", "n_words", "log_likelihood"])

    return (packs.join(answers, "pack", "left").select("ids", "texts", "answers")
            .mapInArrow(judge, f"doc_id {kind}, n_words bigint, log_likelihood double")
            .withColumn("per_word", F.col("log_likelihood") / F.greatest("n_words", F.lit(1))))
