"""Mixing the sources of a corpus to target weights, counted in words.

``source_targets`` shares a budget of words among the sources by weight. A source can give
at most a few times its own size; what it can't give goes to the others by their weights.

``mix_sources`` then says how often each document goes into the mix. A source whose target
exceeds its size first passes through whole, as often as that fits (complete epochs). The
rest of the target is drawn without replacement by Efraimidis-Spirakis sampling: every
document gets an exponential key divided by its quality weight, documents are sorted by key
within their source, and they are taken as long as the running sum of their sizes stays in
the budget. The document at the edge gives only as many of its first words as still fit,
so that every source meets its target to the word.

Keys come from a hash of id and text, so a rerun takes the same documents. Documents are
sorted by Spark's range partitioning on (source, key): a source with most of the rows is
spread over many tasks, and only the partition that holds the budget's edge is summed row
by row. All work is DataFrame expressions.

Null and empty texts have size 0 and are taken 0 words of. Rows without a source form a
source of their own, sorted last. Repeated rows are judged one by one. An empty table gives
no rows. Only the id, text and source columns are read, so other columns can't clash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.storage import settle

BLANKS = "\t\n\x0b\x0c\r"
LEAST_WEIGHT = 0.01


def count_words(text: Column) -> Column:
    """Number of runs of characters other than the six ASCII white-space characters."""
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    # splitting at one literal character needs no regular expression
    return F.coalesce(F.size(F.array_remove(F.split(text, " "), "")), F.lit(0)).cast("long")


def prose_weight(text: Column, words: Column) -> Column:
    """Quality weight of a text, up to 1: the share of its lines that repeat no other line,
    halved where words have fewer than 3 or more than 12 characters on average."""
    lines = F.split(text, "\n")
    fresh = F.size(F.array_distinct(lines)) / F.size(lines)
    usual = F.try_divide(F.length(text), words).between(4, 13)  # with the blank after each word
    return F.coalesce(F.when(usual, fresh).otherwise(fresh / 2), F.lit(0.0))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0,
                   most_epochs: int = 3) -> DataFrame:
    """``sizes`` (source, source_size) with the words that each source should give (target).

    ``share`` times the sum of all sizes is spread over the sources. Sorted by name, nulls
    last, they weigh ``weights`` in turn. No target exceeds ``most_epochs`` times its source's
    size. With w for a source's weight and c for its most, targets are min(c, level * w) for
    the one level that spends the budget: if the sources with the least c / w are filled
    first, the level is the greatest that any number of filled ones leaves to the others.
    The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = sizes.withColumns({
        "weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn),
        "most": F.col("source_size") * float(most_epochs)})
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * float(share)
    filled = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levelled = weighed.withColumn("level", (budget - filled) / F.sum("weight").over(onward))
    return levelled.select("source", "source_size", F.least(
        "most", F.max("level").over(everything) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, most_epochs: int = 3,
                quality: Column | None = None, seed: int = 0, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How many words of every document the mix takes.

    ``quality`` is a weight above 0 for each document (default ``prose_weight`` of its text):
    with twice the weight, a document is twice as likely to come next. Returns doc_id, source,
    size, source_size, target, epochs (how often the whole document is taken), last_words (how
    many of its first words are taken once more) and taken, the sum of words.
    """
    text = F.col(text_column).cast("string")
    weight = quality if quality is not None else prose_weight(text, F.col("size"))
    # the upper 53 bits of the hash, as a number above 0 and below 1
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), text), 11) + 0.5) / float(1 << 53)
    keyed = (docs.withColumn("size", count_words(text)).select(
        F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"), "size",
        (-F.ln(chance) / F.greatest(weight, F.lit(LEAST_WEIGHT))).alias("key"),
        F.monotonically_increasing_id().alias("row")))  # parts rows that repeat whole
    # stored before sorting, since range partitioning reads its input twice
    in_order = settle(settle(keyed, "keyed").repartitionByRange(F.col("source").asc_nulls_last(), "key", "row")
                      .withColumn("slice", F.spark_partition_id()), "in_order")

    slices = in_order.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, share, most_epochs)
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    planned = (slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
               .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
               .withColumn("epochs", whole)
               .withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
               .select(F.col("source").alias("of"), F.col("slice").alias("at"), "source_size", "target", "epochs",
                       (F.col("budget") - F.col("slice_start")).alias("room"), "slice_size"))

    rows = in_order.join(planned, (F.col("slice") == F.col("at")) & F.col("source").eqNullSafe(F.col("of")))
    edge = (F.col("room") > 0) & (F.col("room") < F.col("slice_size"))
    running = (Window.partitionBy("source", "slice").orderBy("key", "row")
               .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("room") - F.coalesce(F.sum("size").over(running), F.lit(0))
    at_edge = rows.filter(edge).withColumn("last_words", F.greatest(F.lit(0), F.least("size", left)))
    inside = rows.filter(~edge).withColumn("last_words", F.when(F.col("room") > 0, F.col("size")).otherwise(0))
    return inside.unionByName(at_edge).select(
        "doc_id", "source", "size", "source_size", "target", "epochs", "last_words",
        (F.col("epochs") * F.col("size") + F.col("last_words")).alias("taken"))
