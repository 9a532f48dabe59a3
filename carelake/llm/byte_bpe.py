"""Byte-level BPE as a tree reduction: encode halves, join neighbours at their seam.

Encodings of neighbouring byte strings combine associatively. To join two, a window around
the seam is encoded again and grown until both tokens at its edges hold: two neighbouring
tokens hold if encoding their bytes together gives the same two tokens, and a row of tokens
in which all neighbours hold is the encoding of its bytes. So a very long unbroken string
costs no more than its length times the depth of the tree. Decoding joins the bytes of
halves in the same way.

A text is first cut by the vocabulary's split pattern; encodings of its pieces simply
follow each other. Short pieces recur endlessly and are remembered per task, up to a bound.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.pieces import cut
from carelake.llm.words import Block, run_hashes, text_blocks

LEAF_BYTES = 64
LEAF_TOKENS = 4096
REMEMBERED = 400_000
UNKNOWN = 1 << 40  # above every rank


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte strings and their merge ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        # a piece is never cut again here, so the leaves' pattern takes all there is
        self.leaf = tiktoken.Encoding("leaf", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[bytes, tuple[int, ...]] = {}
        self.holding: dict[tuple[int, int], bool] = {}

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)})

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Encode a short run of bytes at once.

        Bytes that aren't valid text, as where a character lies across a seam, are merged
        here; the library takes the rest.
        """
        try:
            return tuple(self.leaf.encode_ordinary(piece.decode()))
        except UnicodeDecodeError:
            return self.merge_bytes(piece)

    def merge_bytes(self, piece: bytes) -> tuple[int, ...]:
        """Merge neighbours in order of rank, leftmost first, until none can be merged."""
        rank_of = self.ranks.get
        cuts = list(range(len(piece) + 1))
        pairs = [rank_of(piece[i:i + 2], UNKNOWN) for i in range(len(piece) - 1)]
        while pairs and (lowest := min(pairs)) != UNKNOWN:
            i = pairs.index(lowest)
            del cuts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank_of(piece[cuts[i]:cuts[i + 2]], UNKNOWN)
            if i:
                pairs[i - 1] = rank_of(piece[cuts[i - 1]:cuts[i + 1]], UNKNOWN)
        return tuple([self.ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])])

    def holds(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay as they are when encoded together."""
        known = self.holding.get((left, right))
        if known is None:
            if len(self.holding) > REMEMBERED:
                self.holding.clear()
            known = self.merge(self.bytes_of[left] + self.bytes_of[right]) == (left, right)
            self.holding[left, right] = known
        return known

    def join(self, left: Sequence[int], right: Sequence[int]) -> tuple[int, ...]:
        """The encoding of two neighbouring byte strings from their own encodings."""
        if not left or not right or self.holds(left[-1], right[0]):
            return (*left, *right)
        reach = 2
        while True:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            seam = self.merge(b"".join(map(self.bytes_of.__getitem__, (*left[a:], *right[:b]))))
            if (not a or self.holds(left[a - 1], seam[0])) and (b == len(right) or self.holds(seam[-1], right[b])):
                return (*left[:a], *seam, *right[b:])
            reach *= 2

    def encode_bytes(self, piece: bytes) -> tuple[int, ...]:
        """Encode one unbroken piece by halves."""
        found = self.known.get(piece)
        if found is None:
            if len(piece) <= LEAF_BYTES:
                found = self.merge(piece)
            else:
                half = len(piece) // 2
                found = self.join(self.encode_bytes(piece[:half]), self.encode_bytes(piece[half:]))
            if len(piece) <= LEAF_BYTES:
                if len(self.known) > REMEMBERED:
                    self.known.clear()
                self.known[piece] = found
        return found

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """A piece that is a token itself is that token; others are merged."""
        whole = self.ranks.get(piece)
        return (whole,) if whole is not None else self.encode_bytes(piece)

    def encode_block(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and where each text's begin.

        Each distinct piece of the block is encoded once.
        """
        starts = cut(block)
        lengths = np.diff(np.append(starts, len(block.data)))
        _, first, which = np.unique(run_hashes(block.data, starts, lengths), return_index=True, return_inverse=True)
        raw = block.data.tobytes()
        encoded = [self.encode_piece(raw[a:a + n]) for a, n in zip(starts[first].tolist(), lengths[first].tolist())]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
        counts = sizes[which]
        ends = np.cumsum(counts)
        jump = (np.cumsum(sizes) - sizes)[which] - (ends - counts)
        ids = flat[np.arange(len(flat) and ends[-1]) + np.repeat(jump, counts)]
        return ids, np.append(0, ends)[np.searchsorted(starts, block.offsets)]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of one text, as unsigned 32-bit integers."""
        data = np.frombuffer(text.encode(), np.uint8)
        return self.encode_block(Block(0, data, np.array([0, len(data)])))[0]

    def decode(self, ids: Sequence[int]) -> bytes:
        """The bytes of token ids, joined up the tree."""
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@cache
def load(path: str) -> ByteBpe:
    """One encoder for each vocabulary file and Python process."""
    return ByteBpe.from_file(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _per_text(docs: DataFrame, text_column: str, id_column: str, schema: str,
              work: Callable[[np.ndarray], tuple], vocabulary: str) -> DataFrame:
    """Encode every text and return ``doc_id``, ``n_tokens`` and what ``work`` makes of its ids."""
    slim = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, begins = bpe.encode_block(block)
                rows = [work(ids[a:b]) for a, b in zip(begins[:-1], begins[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), pa.array(np.diff(begins)),
                     *map(pa.array, zip(*rows))], names=names)

    kept = f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, {schema}"
    names = [part.split()[0] for part in kept.split(", ")]
    return slim.mapInArrow(run, kept)


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of every text.

    A null text is empty and has no tokens. ``vocabulary`` is a file of tokens and ranks
    that every executor can open.
    """
    return _per_text(docs, text_column, id_column, "ids binary", lambda ids: (ids.tobytes(),), vocabulary)


def round_trip_digests(docs: DataFrame, vocabulary: str, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Encode every text and decode it again; return the number of ids and both digests."""
    def digests(ids: np.ndarray) -> tuple[str, str]:
        return (hashlib.sha256(ids.tobytes()).hexdigest(),
                hashlib.sha256(load(vocabulary).decode(ids.tolist())).hexdigest())

    return _per_text(docs, text_column, id_column, "ids_sha256 string, decoded_sha256 string", digests, vocabulary)
