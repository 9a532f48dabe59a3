"""Shares of sources in a mix, and which documents fill them."""

import math
import re

from pyspark.sql import functions as F

from carelake.llm.mixing import count_words, mix_sources, source_targets

SCHEMA = "doc_id long, text string, source string, size string, target int"


def reshared(sizes, weights=(5, 2, 1), most=3):
    """Targets by handing the excess of full sources to the others until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    budget, full = sum(sizes.values()), set()
    while True:
        left = budget - sum(most * sizes[n] for n in full)
        open_weight = sum(weight[n] for n in names if n not in full)
        target = {n: most * sizes[n] if n in full else left * weight[n] / open_weight for n in names}
        above = {n for n in names if n not in full and target[n] > most * sizes[n]}
        if not above:
            return target
        full |= above


def test_targets_equal_repeated_resharing(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 5, None: 40}, {"a": 7}, {"a": 1, "b": 2, "c": 3, "d": 900, "e": 0},
                  {"a": 0, None: 0}):
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in source_targets(table).collect()}
        expected = reshared(sizes)
        assert found.keys() == expected.keys()
        assert all(math.isclose(found[n], expected[n], abs_tol=1e-9) for n in found)


def test_words_are_runs_between_ascii_blanks(spark):
    texts = [None, "", " \t\n", "one", " a  b\tc\x0bd\x0ce\r\nf ", "no break 　 é"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    counts = [r.n for r in table.select("i", count_words(F.col("text")).alias("n")).orderBy("i").collect()]
    assert counts == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_every_source_meets_its_target_and_reruns_agree(spark):
    rows = [(i, "word " * (i % 17), "abc"[min(i % 10, 2)], "x", 1) for i in range(600)]
    rows += [(1000, "long " * 5000, "b", None, None), (1001, None, None, None, None), (None, "no id", None, None, 2)]
    rows += [(7, "same row", "a", "x", 3)] * 50
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mix_sources(docs).collect()
    assert len(mix) == len(rows)
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
        assert all(r.taken == r.epochs * r.size + r.last_words <= 3 * r.size for r in own)
        assert sum(0 < r.last_words < r.size for r in own) <= 1
    again = mix_sources(docs.repartition(5)).collect()
    key = lambda r: str((r.doc_id, r.source, r.size, r.taken))
    assert [key(r) for r in sorted(again, key=key)] == [key(r) for r in sorted(mix, key=key)]
    assert mix_sources(docs.limit(0)).count() == 0


def test_heavier_documents_come_first_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"),
                                    F.when(F.col("id") < 2000, "x").otherwise("y").alias("source"))
    heavy = F.col("doc_id") % 2 == 0
    mix = mix_sources(docs, weights=(1, 3), quality=F.when(heavy, 9.0).otherwise(1.0)).filter("source = 'x'")
    taken = {r.even: r.n for r in mix.groupBy((F.col("doc_id") % 2 == 0).alias("even")).agg(F.sum("taken").alias("n")).collect()}
    # half of all words are wanted: with weights 9 and 1, about 87% of the heavy half and 20% of the other go
    assert taken[True] > 3 * taken[False]
