"""The corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carelake.llm import (
    byte_bpe,
    exact_dedup,
    html_text,
    masked_lm,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    repeats,
)
from carelake.llm.words import hash_words, text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, n_removed string, keep_id string"


def invented_texts():
    """Random prose with copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéü漢", k=rng.randint(2, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    passage = prose(60)
    texts = [prose(rng.randint(20, 200)) for _ in range(30)]
    texts += [f"{prose(30)} {passage}\n{prose(30)}" for _ in range(8)]
    texts += [texts[0]] * 3 + [texts[1] + " " + prose(3), texts[1].upper()]
    return [*texts, None, "", " \n\t", "one", "One", "a" * 300, "a" * 200 + "b" * 90, "x y " * 400]


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", "taken", "taken") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


@pytest.mark.parametrize("unit", [repeats.WORDS, repeats.BYTES])
def test_repeats_match_comparing_every_window(docs, texts, empty, unit, monkeypatch):
    monkeypatch.setattr(repeats, "PACKS_PER_SHARD", 1)
    found, first = by_id(repeats.without_repeats(docs, unit)), {}
    for i, text in enumerate(texts):
        units = [w.encode() for w in WORD.findall(text or "")] if unit.words else [
            bytes([b]) for b in (text or "").encode()]
        gone = [False] * len(units)
        for k in range(len(units) - unit.window + 1):
            if first.setdefault(tuple(units[k:k + unit.window]), i) < i:
                gone[k:k + unit.window] = [True] * unit.window
        left = (b" " if unit.words else b"").join(u for u, g in zip(units, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        row = found[i]
        assert (bytes(row["text"]), row["n_units"], row["n_removed"], row["n_spans"], row["lang"]) == (
            left, len(units), sum(gone), spans, "xx")
    assert repeats.without_repeats(empty, unit).count() == 0


def test_near_copies_match_comparing_all_pairs(docs, texts, empty):
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append(set(zip(words, words[1:])) or ({tuple(words)} if words else set()))
    parent = list(range(len(sets)))
    for _ in parent:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    found = by_id(near_dedup.near_copies(docs, shingle_words=2))
    assert {i: (r["component_id"], r["n_shingles"], r["kept"]) for i, r in found.items()} == {
        i: (p, len(sets[i]), p == i) for i, p in enumerate(parent)}
    assert near_dedup.near_copies(empty).count() == 0


@pytest.mark.parametrize("pairs, own_words, percent", [(10_000, 1, 80), (100, 3, 50)])
def test_near_copies_leave_out_no_link_at_the_threshold(spark, pairs, own_words, percent):
    """Invented texts of ten words; the two of a pair end differently but are similar enough."""
    shared = " ".join(f"word{k}" for k in range(10 - own_words))
    rows = [(2 * i + side, " ".join(f"{i}{w}" for w in shared.split()) + f" {i}x{side}" * own_words)
            for i in range(pairs) for side in range(2)]
    found = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"), 2, percent)
    assert found.filter("component_id = doc_id - doc_id % 2").count() == 2 * pairs


def test_star_components_join_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = near_dedup.star_components(links).collect()
    assert len(found) == 199 and {r["component_id"] for r in found} == {0}


def test_exact_copies(docs, texts, empty):
    found = by_id(exact_dedup.exact_copies(docs))
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(same), len(same), i == max(same))
    assert exact_dedup.drop_exact_copies(docs).count() == len({t or "" for t in texts})
    assert exact_dedup.exact_copies(empty).count() == 0


def test_copies_go_where_ids_are_repeated_or_missing(spark, docs, texts):
    loaded_twice = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("bigint")))
    once = corpus_pipeline.drop_exact_copies(spark, loaded_twice, "")
    assert sorted(r["text"] or "" for r in once.collect()) == sorted({t or "" for t in texts})
    words = [f"word{k}" for k in range(200)]
    near = [(None, " ".join(words)), (None, " ".join(words[1:])), (7, " ".join(words[2:])), (7, " ".join(words[3:])),
            (7, "another text with the same id")]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(near, "doc_id bigint, text string"), "")
    assert left.count() == 2 and left.filter("text LIKE 'another%'").count() == 1


def test_cutting_strings_keeps_other_columns(spark):
    passage = "a passage of more than fifty bytes that two invented documents share"
    rows = [(1, passage, "mine", 68), (2, f"{passage} and more", "too", 77)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_removed string, n_chars int")
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_strings(spark, docs, "").collect()}
    assert (cut[1].n_removed, cut[2].n_removed) == ("mine", "too")
    assert cut[1].text == passage and cut[2].text == " and more" and cut[2].n_chars == 9


def test_bpe_equals_the_library_and_decodes_back(docs, texts, empty):
    import tiktoken

    path = byte_bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    bpe = byte_bpe.load(path)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    for text in [*filter(None, texts), "it's  we'll 'd 12ab  \n\n x!?", "漢" * 200, "🙂🙃" * 40]:
        ids = bpe.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids.tolist()).decode() == text
    assert by_id(byte_bpe.encode_texts(docs, path)).keys() == set(range(len(texts)))
    assert byte_bpe.encode_texts(empty, path).count() == 0


def test_packing_loses_no_token_and_pads_nothing(docs, texts, empty):
    path = byte_bpe.vocabulary_path("byte_bpe_50k.tiktoken")
    pieces, sequences = {}, {}
    for row in packing.pack_documents(docs, path, size=128).collect():
        pieces.setdefault(row["doc_id"], []).append((row["start"], bytes(row["ids"])))
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for i, text in enumerate(texts):
        assert b"".join(ids for _, ids in sorted(pieces[i])) == byte_bpe.load(path).encode(text or "").tobytes() + bytes(4)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 128 and end & (end - 1) == 0
    assert packing.pack_documents(empty, path).count() == 0


def test_rules_and_ablations(docs, texts, empty):
    ledger = quality_rules.rule_ledger(docs)
    found = by_id(ledger)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        assert (found[i]["n_words"], found[i]["word_chars"]) == (len(words), sum(map(len, words)))
    few = sum(len(WORD.findall(t or "")) < 50 for t in texts)
    failed = {r["rule"]: r["n_failed"] for r in quality_rules.ablations(ledger, quality_rules.BASE_POLICY).collect()}
    assert failed["few_words"] == few
    assert quality_rules.keep_by_policy(docs).columns == docs.columns
    assert quality_rules.rule_ledger(empty).count() == 0


def test_page_text_leaves_furniture_out():
    page = ("<html><body><nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>First &amp; long enough sentence."
            "<p>Second\n one.</article><div class='comments'>Nice!</div><footer>(c)</footer></body></html>")
    assert html_text.main_text(page) == "Title First & long enough sentence. Second one."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p>") == ""


@pytest.mark.parametrize("start", [
    "<div class='content has-sidebar'>", "<div class='page sidebar-right'>", "<form action='/'>",
    "<div style='overflow:hidden' aria-hidden='false'>", "<div><p class='notice'>Please note.", "<head><title>T</title>"])
def test_page_text_survives_marked_wrappers(start):
    story = [f"Sentence {k} of a story that fills the page." for k in range(9)]
    page = f"<html>{start}{''.join(f'<p>{s}</p>' for s in story)}<div class='sidebar'>Side</div><div hidden>Unseen</div>"
    assert html_text.main_text(page) == " ".join(story)


def test_page_text_keeps_every_block_of_an_article():
    long, short = "A long paragraph of the text. " * 10, "A short one."
    sections = [[long] * 5, [short, long, short], [short]]
    marked_up = "".join(f"<section>{''.join(f'<p>{p}</p>' for p in s)}</section>" for s in sections)
    links = "<ul>" + "<li><a href='/'>Some other page</a></li>" * 5 + "</ul>"
    text = " ".join(p.strip() for s in sections for p in s)
    assert html_text.main_text(f"<article><h1>Title</h1>{marked_up}{links}</article>{links}") == f"Title {text}"
    body = f"<p>An introduction.</p><div>{f'<p>{long}</p>' * 5}</div>{links}"
    assert html_text.main_text(f"<h1>Title</h1>{body}") == " ".join(["Title An introduction.", *[long.strip()] * 5])


@pytest.mark.parametrize("kind", ["<div class='comments'>", "<section id='comment-list'>", "<article class='comment'>"])
def test_page_text_never_returns_comments(kind):
    comments = f"{kind}{'<p>A reader has much to say about this story.</p>' * 12}</{kind[1:].split()[0]}>"
    story = "<p>A short story.</p><p>It ends here.</p>"
    for page in (f"<article>{story}{comments}</article>", f"<form><div>{story}</div>{comments}</form>"):
        assert html_text.main_text(page) == "A short story. It ends here."


def test_page_text_compares_whole_class_names():
    story = "<p>A paragraph of the story.</p>" * 4
    page = (f"<header><p>Site name</p></header><article><header><h1>Title</h1></header>{story}"
            "<section class='social-policy'><p>On social policy.</p></section>"
            "<div class='site-footer'>Imprint</div><div class='cookie-notice'>We use cookies</div></article>")
    assert html_text.main_text(page) == " ".join(["Title", *["A paragraph of the story."] * 4, "On social policy."])


def test_page_table(spark):
    page = "<nav>Menu</nav><article><p>" + "A very long text. " * 100_000 + "</p></article>"
    rows = [(1, "a", page, "x"), (1, "a", page, "x"), (2, None, None, None), (None, "b", "", "y")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = sorted(html_text.extract_text(pages).collect(), key=lambda r: (r["page_id"] or 0, r["n_chars"]))
    whole = ("A very long text. " * 100_000).strip()
    assert [tuple(r) for r in found] == [(None, "b", "", 0), (1, "a", whole, len(whole)), (1, "a", whole, len(whole)),
                                         (2, None, "", 0)]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_classifier_on_held_out_labels(spark, sf, empty):
    docs = spark.read.parquet(os.path.join(sf("sf0.01"), "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf("sf0.01"), "labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = quality_classifier.train(docs, labels.filter(~held_out))
    judged = quality_classifier.score(docs, weights).join(labels.filter(held_out), "doc_id")
    right = judged.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    assert quality_classifier.score(empty, weights).count() == 0


def test_language_model_prefers_words_in_their_order(spark, docs, empty):
    rng = random.Random(9)
    phrases = [[f"w{p}x{k}" for k in range(6)] for p in range(12)]
    known = [sum(rng.choices(phrases, k=40), []) for _ in range(300)]
    unseen = [sum(rng.choices(phrases, k=40), []) for _ in range(20)]
    mixed = [rng.sample(words, len(words)) for words in unseen]
    frames = [spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id bigint, text string")
              for rows in (known, unseen, mixed)]
    weights = masked_lm.train(frames[0].coalesce(2), masked_lm.Training(batch=128))
    fit, worse = ({i: r["per_word"] for i, r in by_id(masked_lm.score(d, weights)).items()} for d in frames[1:])
    assert all(fit[i] > worse[i] + 0.5 for i in fit)
    odd = by_id(masked_lm.score(docs, weights))
    assert all(r["log_likelihood"] == 0 for r in odd.values() if not r["n_words"]) and len(odd) == docs.count()
    assert np.array_equal(masked_lm.train(empty), masked_lm.start_weights())


def test_both_ways_of_hashing_words_agree(texts, monkeypatch):
    block = next(text_blocks(pa.array(texts)))
    summed = hash_words(block, lower=True)
    monkeypatch.setattr("carelake.llm.words.SUMMED_BYTES", 0)
    assert (hash_words(block, lower=True).hashes == summed.hashes).all() and len(summed.hashes)


def test_language_model_equals_a_direct_computation(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(masked_lm, "PACK_BYTES", 2000)
    weights = masked_lm.start_weights() * 20
    inner, inner_bias, first, first_bias, second, after = masked_lm._open(weights.astype(float))
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    rows = [WORD.findall((t or "").translate(lower)) for t in texts]
    buckets = {w: int(masked_lm.masked_words(hash_words(next(text_blocks(pa.array([w])))))[0][0]) for r in rows for w in r}
    anywhere = Counter(w for r in rows for w in r)
    sizes = Counter(buckets[w] for r in rows for w in r)
    beside = [list(zip(["", *r], r, [*r[1:], ""])) for r in rows]
    same, near = Counter(t for r in beside for t in r), Counter((a, b) for r in beside for a, _, b in r)

    def softmax(x):
        return np.exp(x) / np.exp(x).sum()

    def fit(row, at):
        word, (before, _, behind) = rows[row][at], beside[row][at]
        seen = [masked_lm._CODES[buckets[rows[row][k]] if 0 <= k < len(rows[row]) else -1]
                for k in (at - 2, at - 1, at + 1, at + 2)]
        hidden = np.tanh(np.concatenate(seen) @ inner + inner_bias)
        one, two = divmod(buckets[word], 64)
        guess = softmax(hidden @ first + first_bias)[one] * softmax(hidden @ second + after[one])[two]
        guess *= anywhere[word] / sizes[buckets[word]]
        return np.log((same[before, word, behind] - 1 + guess) / near[before, behind])

    found = by_id(masked_lm.score(docs, weights))
    assert len(found) == len(texts)
    for i, words in enumerate(rows):
        assert found[i]["n_words"] == len(words)
        assert found[i]["log_likelihood"] == pytest.approx(sum(fit(i, k) for k in range(len(words))), rel=1e-4)


def test_language_model_knows_texts_that_occur_twice(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdef", k=4)) for _ in range(300)]
    rows = [" ".join(rng.choices(words, k=80)) for _ in range(60)]
    frame = spark.createDataFrame(list(enumerate(rows + rows[:5])), "doc_id bigint, text string")
    found = by_id(masked_lm.score(frame, masked_lm.train(frame)))
    twice = [i for i in found if i < 5 or i >= 60]
    assert min(found[i]["per_word"] for i in twice) > max(found[i]["per_word"] for i in found if i not in twice) + 1


def test_pipeline_stages_keep_columns(spark, sf, docs):
    for frame in (docs, spark.read.parquet(os.path.join(sf("sf0.001"), "documents.parquet"))):
        kept = frame
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, "")
            assert kept.schema.names == frame.schema.names
        assert kept.count() <= frame.count()
