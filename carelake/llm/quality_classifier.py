"""Quality scores from a logistic regression over hashed word n-grams.

Features are single tokens and pairs of neighbours, hashed into a fixed number of weights
and scaled to unit length. A token is a run of letters and digits or a run of other
visible characters, so marks glued to words are seen on their own; a token equal to the
one before it is read as a repeat mark, whatever the word. Weights are learnt with
follow-the-regularised-leader (FTRL-proximal) updates, one document at a time, from a
sample of labelled documents whose size ``max_labelled`` bounds. Scoring is a sparse dot
product per document, over every document.

Null and empty texts have no features and score by the bias alone. Labels other than 0 and
1 are not learnt from; repeated ids are scored row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.words import BYTE_VALUE, WHITE, Block, mix, run_hashes, text_blocks

_KIND = np.ones(256, np.int8)  # 0 white space, 1 letters and digits, 2 other marks
_KIND[:128] = [0 if WHITE[i] or i < 32 else 1 if chr(i).isalnum() else 2 for i in range(128)]
_REPEAT = np.uint64(0x5DEECE66D)


@dataclass(frozen=True)
class Training:
    """Settings of the FTRL-proximal learner and the bound on its labelled sample."""

    weight_bits: int = 18
    max_labelled: int = 20_000
    passes: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01


def block_features(block: Block, weight_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots and values of all texts of a block, and where each row's begin; slot 0 is free."""
    kind = _KIND[block.data]
    change = np.ones(len(kind), bool)
    change[1:] = kind[1:] != kind[:-1]
    change[block.offsets[:-1][block.offsets[:-1] < len(kind)]] = True
    edges = np.flatnonzero(change)
    ends = np.append(edges[1:], len(kind))
    seen = kind[edges] > 0 if len(edges) else np.zeros(0, bool)
    starts, lengths = edges[seen], (ends - edges)[seen]
    tokens = run_hashes(block.data, starts, lengths, BYTE_VALUE)
    rows = np.searchsorted(block.offsets, starts, "right") - 1
    same = np.zeros(len(tokens), bool)
    same[1:] = (tokens[1:] == tokens[:-1]) & (rows[1:] == rows[:-1])
    tokens = np.where(same, _REPEAT, tokens)
    joined = rows[1:] == rows[:-1]
    pairs = mix(tokens[:-1] * np.uint64(3) + tokens[1:])[joined] if len(tokens) else tokens
    grams = np.concatenate([tokens, pairs])
    gram_rows = np.concatenate([rows, rows[1:][joined]])
    slots = 1 + (grams % np.uint64((1 << weight_bits) - 1)).astype(np.int64)
    keys, counts = np.unique((gram_rows << weight_bits) | slots, return_counts=True)
    row, slot = keys >> weight_bits, keys & ((1 << weight_bits) - 1)
    norms = np.sqrt(np.bincount(row, weights=counts.astype(float) ** 2, minlength=block.rows))
    return slot, counts / norms[row], np.searchsorted(row, np.arange(block.rows + 1))


def learn(batches: Iterator[pa.RecordBatch], how: Training) -> np.ndarray:
    """Weights from batches of (text, label); weight 0 is the bias."""
    rows = []
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column(0)):
            slots, values, begins = block_features(block, how.weight_bits)
            slots, values = slots.astype(np.int32), values.astype(np.float32)
            rows += [(np.append(slots[a:b], np.int32(0)), np.append(values[a:b], np.float32(1)), labels[block.first + i])
                     for i, (a, b) in enumerate(zip(begins[:-1], begins[1:]))]
    z, n = np.zeros(1 << how.weight_bits), np.zeros(1 << how.weight_bits)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - how.l1, 0)
        return -shrunk / ((how.beta + np.sqrt(n)) / how.alpha + how.l2)

    for _ in range(how.passes):
        for slots, values, label in rows:
            w = weights(z[slots], n[slots])
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
            grown = n[slots] + gradient ** 2
            z[slots] += gradient - (np.sqrt(grown) - np.sqrt(n[slots])) / how.alpha * w
            n[slots] = grown
    return weights(z, n).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, how: Training = Training(), id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "quality") -> np.ndarray:
    """Learn from the labelled documents, or from ``max_labelled`` of them drawn by id hash."""
    drawn = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
             .filter("id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["id"])
             .orderBy(F.xxhash64("id"), "id").limit(how.max_labelled))
    sample = (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
              .join(F.broadcast(drawn), "id")
              .repartition(1).sortWithinPartitions(F.xxhash64("id"), "id").select("text", "label"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"weights": [learn(batches, how).tobytes()]})

    fitted = sample.mapInArrow(fit, "weights binary").collect()
    return np.frombuffer(fitted[0]["weights"], np.float32) if fitted else np.zeros(1 << how.weight_bits, np.float32)


def score(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (probability of label 1) of every document."""
    bits = len(weights).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    slim = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value.astype(float)
        for batch in batches:
            sums = [np.zeros(0)]
            for block in text_blocks(batch.column(1)):
                slots, values, begins = block_features(block, bits)
                rows = np.repeat(np.arange(block.rows), np.diff(begins))
                sums.append(w[0] + np.bincount(rows, weights=w[slots] * values, minlength=block.rows))
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate(sums), -35, 35)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    id_type = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(run, f"doc_id {id_type}, score double")
