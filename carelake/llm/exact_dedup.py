"""Exact duplicates by progressive refinement: length, then a prefix, then the whole text.

Each level counts groups of documents that still look alike and lets only the members of
groups of two or more go on, so whole texts are hashed only where length and beginning
agree with another document. Survivors are recognised by a fixed number of hash slots,
which bounds what is broadcast whatever the size of the corpus; a slot shared by chance
only sends a document on to the next level, where it is told apart.

A null text counts as empty. ``exact_copies`` judges ids: documents with a null id take no
part and stay alone in their group, rows repeated with one id share one verdict.
``drop_exact_copies`` judges rows, whatever their ids: one of each group of equal texts stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import settle_numbered, unused_name

SLOTS = 1 << 20
PREFIX_CHARS = 256


def _slot(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS))


def _crowded(docs: DataFrame, keys: list[Column]) -> DataFrame:
    """Slots (at most ``SLOTS`` rows) of the key values that two or more documents have."""
    named = [k.alias(f"k{i}") for i, k in enumerate(keys)]
    names = [f"k{i}" for i in range(len(keys))]
    return (docs.select(*named).groupBy(*names).agg(F.count("*").alias("n"))
            .filter("n > 1").select(_slot(*map(F.col, names)).alias("slot")).distinct())


def _split(docs: DataFrame, text_column: str) -> tuple[DataFrame, DataFrame]:
    """Documents that may have a copy, and those that have none."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    length, prefix = F.octet_length(text), F.xxhash64(F.substring(text, 1, PREFIX_CHARS))

    def among(frame: DataFrame, keys: list[Column], slots: DataFrame, how: str) -> DataFrame:
        return frame.join(F.broadcast(slots), _slot(*keys) == slots["slot"], how)

    by_length = _crowded(docs, [length])
    alike = among(docs, [length], by_length, "left_semi")
    by_prefix = _crowded(alike, [length, prefix])
    return (among(docs, [length, prefix], by_prefix, "left_semi"),
            among(docs, [length, prefix], by_prefix, "left_anti"))


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept``; the largest id of a group stays.

    All columns of ``docs`` stay, but for those that already have one of the three names.
    Columns that the caller doesn't use, the text included, are never moved.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    maybe, alone = _split(docs.filter(F.col(id_column).isNotNull()), text_column)
    alone = alone.unionByName(docs.filter(F.col(id_column).isNull()))
    digest = unused_name(docs.columns, "digest")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    hashed = maybe.withColumn(digest, F.unhex(F.sha2(text, 256)))
    groups = hashed.groupBy(digest).agg(F.max(id_column).alias("keep_id"), F.count("*").alias("group_size"))
    judged = hashed.join(groups, digest).drop(digest)
    return (judged.unionByName(alone.withColumns({"keep_id": F.col(id_column), "group_size": F.lit(1).cast("long")}))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("keep_id"), F.lit(True))))


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of equal texts, with its columns as they were.

    The one with the largest id stays; of rows repeated with that id, any one. Rows that may
    have a copy are numbered and stored first, so that the choice holds when they are read again.
    """
    maybe, alone = _split(docs, text_column)
    number = unused_name(docs.columns, "row_number")
    maybe = settle_numbered(maybe, number, "alike")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    keepers = (maybe.select(F.struct(F.col(id_column).alias("id"), F.col(number).alias("row")).alias("keep"),
                            F.unhex(F.sha2(text, 256)).alias("digest"))
               .groupBy("digest").agg(F.max("keep").alias("keep"))
               .select(F.col("keep.row").alias(number)))
    return maybe.join(keepers, number, "left_semi").drop(number).unionByName(alone)
