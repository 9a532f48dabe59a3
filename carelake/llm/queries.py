"""The corpus operators applied to whole tables, with production settings.

Each function takes the session and the folder that holds the tables, and returns one row
per document, page or piece. Texts and token ids are returned as digests, so that results
of two runs can be compared without moving the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (
    byte_bpe,
    exact_dedup,
    html_text,
    masked_lm,
    mixing,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    repeats,
    whitening,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    return byte_bpe.round_trip_digests(_table(spark, data_dir, "documents"),
                                       byte_bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"),
                                    byte_bpe.vocabulary_path("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of every document with the verdicts of the base and prose policies."""
    ledger = quality_rules.rule_ledger(_table(spark, data_dir, "documents"))
    bits = F.col("failed_rules")
    return ledger.withColumns({"base_failed": ~quality_rules.passes(bits, quality_rules.BASE_POLICY),
                               "kept": quality_rules.passes(bits, quality_rules.PROSE_POLICY)})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    judged = exact_dedup.exact_copies(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "keep_id", "group_size", "kept",
                         F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learnt quality score for every document; a third of all ids is held out of training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = quality_classifier.train(docs, _table(spark, data_dir, "labels").filter(~held_out))
    return quality_classifier.score(docs, weights).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its group of texts that share four fifths of their word pairs."""
    return near_dedup.near_copies(_table(spark, data_dir, "documents"), shingle_words=2)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier document has."""
    left = repeats.without_repeats(_table(spark, data_dir, "documents"), repeats.WORDS)
    return left.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-byte strings that an earlier document has."""
    left = repeats.without_repeats(_table(spark, data_dir, "documents"), repeats.BYTES)
    return left.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("text", 256).alias("kept_sha256"))


def masked_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the words of every document fit their surroundings, learnt from all documents."""
    docs = _table(spark, data_dir, "documents")
    return masked_lm.score(docs, masked_lm.train(docs))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of all sources by weight."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "epochs", "last_words")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four main coordinates of every embedding, whitened over all distinct ones."""
    embeddings = _table(spark, data_dir, "embeddings")
    learnt = whitening.fit(embeddings)
    rows = whitening.whiten(embeddings, learnt).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = [] if learnt is None else [float(v / learnt.total_variance) for v in learnt.variances]
    return rows.select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"),
        F.lit(learnt.count if learnt else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*[F.lit(s) for s in shares]).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(learnt.identity_error if learnt else 0.0).alias("identity_error"))
