"""From raw documents to packed training sequences, in five stages.

Every stage takes the session, the documents that the stage before it kept, and the folder
of the tables. All but the last return documents with the columns they came with. ``run``
writes each stage's result as Parquet into the shared folder before the next one reads it,
so that a lost executor never costs more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import byte_bpe, exact_dedup, near_dedup, packing, quality_rules, repeats
from carelake.llm.storage import settle, settle_numbered, unused_name


def reject_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_by_policy(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that share four fifths of their five-word shingles.

    Every row is judged for itself, also where ids are missing or repeated.
    """
    row = unused_name(docs.columns, "row")
    number = unused_name(docs.columns, "row_number")
    numbered = settle_numbered(docs, number, "numbered")
    doc_id = F.col("doc_id")
    rows = numbered.withColumn(row, F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"),
                                             F.col(number).alias("number")))
    copies = near_dedup.near_copies(rows, id_column=row).filter("NOT kept").select(F.col("doc_id.number").alias(number))
    return numbered.join(copies, number, "left_anti").select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 50 bytes or more that an earlier one has."""
    # the operator adds counts under these names; the input's own columns step aside meanwhile
    aside = {c: unused_name(docs.columns, f"own_{c}") for c in docs.columns
             if c.lower() in ("n_units", "n_removed", "n_spans")}
    left = repeats.without_repeats(docs.withColumnsRenamed(aside), repeats.BYTES, whole_characters=True)
    text = F.col("text").cast("string")
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return left.withColumns(new).select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 1,024 ids, as pieces of documents."""
    return packing.pack_documents(docs, byte_bpe.vocabulary_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality_rules", reject_by_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("repeated_strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
