"""Quality rules as a ledger: measure once, decide by policy later.

``rule_ledger`` reads every text once and stores what each rule measured together with
one integer whose bit *k* says that rule *k* failed. A ``Policy`` is a named, versioned
set of rules; applying it, or asking what each of its rules alone costs, is bit arithmetic
on the ledger and never reads a text again.

Rows with a null or empty text have no words and fail ``few_words``. Repeated rows are
judged one by one. Columns of the input other than id and text are ignored, so their names
cannot clash with those of the ledger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import unused_name
from carelake.llm.words import Block, hash_words, run_hashes, text_blocks, window_hashes, within_rows

MEASURES = ("n_words", "word_chars", "n_symbols", "n_marks", "n_lines", "n_dup_lines",
            "n_repeat_words")

# Each rule: its name and, from the measures, whether a text fails it. The place in this
# list is the rule's bit; new rules go to the end so that stored ledgers keep their meaning.
RULES = (
    ("few_words", lambda m: m["n_words"] < 50),
    ("repeated_words", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    ("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    ("shouting", lambda m: 100 * m["n_marks"] > 50 * m["n_words"]),
    ("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    ("long_words", lambda m: m["word_chars"] > 40 * m["n_words"]),
)


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a text that fails any of them is rejected."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)


BASE_POLICY = Policy("base-1", ("few_words", "repeated_words"))
PROSE_POLICY = Policy("prose-1", tuple(name for name, _ in RULES))


def _char_table(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in chars]] = True
    return table


_SYMBOL, _MARK = _char_table("#*$%&|<>"), _char_table("!?")


def measure_block(block: Block) -> dict[str, np.ndarray]:
    """The measures of every text in a block, as one array each."""
    words, n, data = hash_words(block), block.rows, block.data

    def per_row(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, block.offsets))

    out = {"n_words": np.diff(words.row_starts)}
    # code points are the bytes that don't continue a UTF-8 sequence
    first_bytes = np.flatnonzero((data & 0xC0) != 0x80)
    white = np.flatnonzero(np.isin(data, [9, 10, 11, 12, 13, 32]))
    out["word_chars"] = per_row(first_bytes) - per_row(white)
    out["n_symbols"] = per_row(np.flatnonzero(_SYMBOL[data]))
    out["n_marks"] = per_row(np.flatnonzero(_MARK[data]))

    # lines: cut at each row's start and after each line feed; only those with a word count
    cuts = np.unique(np.concatenate([block.offsets[:-1], np.flatnonzero(data == 10) + 1]))
    cuts = cuts[cuts < len(data)]
    ends = np.append(cuts[1:], len(data))
    ends = ends - (data[ends - 1] == 10)
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, cuts)
    cuts, ends = cuts[has_word], ends[has_word]
    line_rows = np.searchsorted(block.offsets, cuts, "right") - 1
    keys = within_rows(run_hashes(data, cuts, ends - cuts), line_rows)
    order = np.argsort(keys, kind="stable")
    again = order[1:][keys[order[1:]] == keys[order[:-1]]]
    out["n_lines"] = np.bincount(line_rows, minlength=n)
    out["n_dup_lines"] = np.bincount(line_rows[again], minlength=n)

    windows, whole = window_hashes(words, 3)
    at, rows = np.flatnonzero(whole), words.rows
    keys = within_rows(windows[at], rows[at])
    order = np.argsort(keys)
    same = np.zeros(len(at) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    found = at[order[same[1:] | same[:-1]]]
    covered = np.zeros(len(rows), bool)
    for k in range(3):
        covered[found + k] = True
    out["n_repeat_words"] = np.bincount(rows[covered], minlength=n)
    return out


def failed_bits(measures: dict[str, np.ndarray]) -> np.ndarray:
    """Bit k is set where rule k fails."""
    bits = (fails(measures).astype(np.int64) << k for k, (_, fails) in enumerate(RULES))
    return reduce(np.bitwise_or, bits)


def _measure_batches(batches: Iterator[pa.RecordBatch], text_at: int,
                     only_bits: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [measure_block(b) for b in text_blocks(batch.column(text_at))]
        whole = {m: np.concatenate([p[m] for p in parts] or [np.zeros(0, np.int64)]) for m in MEASURES}
        added = {} if only_bits else whole
        added = added | {"failed_rules": failed_bits(whole)}
        kept = batch.columns if only_bits else batch.columns[:1]
        yield pa.RecordBatch.from_arrays(
            [*kept, *(pa.array(v, pa.int64()) for v in added.values())],
            names=[str(k) for k in range(len(kept) + len(added))])


def _with_fields(schema_of: DataFrame, names: list[str]) -> str:
    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema_of.schema]
    return ", ".join([*fields, *(f"`{n}` bigint" for n in names)])


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, every measure, and ``failed_rules`` (bit k: rule k)."""
    slim = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return slim.mapInArrow(lambda batches: _measure_batches(batches, 1, False),
                           _with_fields(slim.select("doc_id"), [*MEASURES, "failed_rules"]))


def passes(failed_rules: Column, policy: Policy) -> Column:
    """True where none of the policy's rules failed."""
    return failed_rules.bitwiseAND(F.lit(policy.mask)) == 0


def keep_by_policy(docs: DataFrame, policy: Policy = PROSE_POLICY, text_column: str = "text") -> DataFrame:
    """The documents that pass ``policy``, with all their columns as they were."""
    bits = unused_name(docs.columns, "failed_rules")
    text_at = docs.columns.index(text_column)
    judged = docs.mapInArrow(lambda batches: _measure_batches(batches, text_at, True),
                             _with_fields(docs, [bits]))
    return judged.filter(passes(F.col(bits), policy)).drop(bits)


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and that fail nothing else.

    The ledger is first counted by its distinct bit patterns, so the rules are compared on
    a table of at most 2**rules rows, whatever the number of documents.
    """
    mask = F.lit(policy.mask)
    patterns = (ledger.select(F.col("failed_rules").bitwiseAND(mask).alias("bits"))
                .groupBy("bits").agg(F.count("*").alias("n")))
    names = [name for name, _ in RULES]
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"))
                      for r in policy.rules))
    return (patterns.select("bits", "n", F.inline(rules))
            .groupBy("rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this"))
            .withColumn("policy", F.lit(policy.name)))
