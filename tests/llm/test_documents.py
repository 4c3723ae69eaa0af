"""Operators on documents against plain Python, on small tables with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bazaarlytics.llm import near_duplicates, packing, perplexity_rules, quality_model, sharding, word_order
from bazaarlytics.llm.trie_encoding import encode_texts

SCHEMA = "doc_id long, text string, lang string, kept string, component_id string, shard string"
VOCABULARY = [a + b for a in ("ba", "de", "ki", "lo", "mu", "na", "po", "ri", "su", "te") for b in ("n", "r", "s", "la", "mi", "to")]


def sentence(random_: random.Random, words: int) -> str:
    return " ".join(random_.choice(VOCABULARY) for _ in range(words))


def edited(random_: random.Random, text: str, words: int) -> str:
    parts = text.split(" ")
    for k in random_.sample(range(len(parts)), words):
        parts[k] = "changed%d" % random_.randrange(10**6)
    return " ".join(parts)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: near copies at many distances, exact copies, and odd texts."""
    r = random.Random(4)
    texts = [sentence(r, r.randrange(5, 120)) for _ in range(60)]
    base = sentence(r, 150)
    texts += [edited(r, base, k % 9) for k in range(60)] + [base] * 5
    texts += [None, "", "  \n\t ", "one", "ONE", "two words", "two  words", "a b c", "x" * 50_000, sentence(r, 6000), "é É ß İ", "<|endoftext|> it's 'S 12½"]
    lines = "\n".join(["same line here", "", "same line here", " same line here", "other # line $"])
    texts += [lines, "a b c d a b c e " * 20]
    return [(k, t, None if k % 7 == 0 else "en", "clash", "clash", "clash") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None) -> frozenset:
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))) if found else frozenset()


def expected_components(rows: list[tuple]) -> dict[int, int]:
    sets = {row[0]: shingles(row[1]) for row in rows}
    component = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]))[::-1]
                component = {k: new if c == old else c for k, c in component.items()}
    return component


@pytest.mark.parametrize("limit", [4096, 8])
def test_near_duplicates_match_all_pairs(docs, rows, limit):
    found = near_duplicates.near_duplicates(docs, node_limit=limit).collect()
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {row[0]: len(shingles(row[1])) for row in rows}
    assert {r["doc_id"]: r["component_id"] for r in found} == expected_components(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_large_sets_are_compared_block_by_block(spark, docs, rows):
    found = near_duplicates.near_duplicates(docs, block_shingles=300).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected_components(rows)


def test_copies_alike_only_through_their_original(spark):
    """Every copy meets the original, whose id is the largest, and nodes don't multiply."""
    r = random.Random(6)
    base = sentence(r, 1000)
    texts = [edited(r, base, 16) for _ in range(150)] + [base]
    sets = [shingles(t) for t in texts]
    assert all(len(s & sets[-1]) >= 0.75 * len(s | sets[-1]) for s in sets)
    assert sum(len(s & sets[0]) >= 0.75 * len(s | sets[0]) for s in sets) < 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = near_duplicates.near_duplicates(docs, trees=1, node_limit=8).collect()
    assert {r["component_id"] for r in found} == {0}
    members = near_duplicates.sketched(docs, "doc_id", "text").select("doc", "sketch")
    assert near_duplicates.small_nodes(members, trees=1, limit=8).count() < 4 * len(texts) ** 2 / 8 * near_duplicates.BRANCHES


def test_rows_without_an_id_or_with_a_repeated_one(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (5, "A b c d e f")], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect())
    assert found == [(0, None, True), (3, 3, True), (3, 3, True), (5, 3, False)]


def test_base_counts_match_plain_python(docs, rows):
    found = {r["doc_id"]: r for r in perplexity_rules.quality_rules(docs).collect()}
    assert len(found) == len(rows)
    for key, text, *_ in rows:
        text, own = text or "", words(text)
        lines = [line for line in text.split("\n") if words(line)]
        runs = [tuple(own[k : k + 3]) for k in range(len(own) - 2)]
        repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)} if len(runs) < 1000 else None
        assert found[key]["n_words"] == len(own)
        assert found[key]["word_chars"] == sum(map(len, own))
        assert found[key]["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert found[key]["n_dup_lines"] == len(lines) - len(set(lines))
        if repeated is not None:
            assert found[key]["n_repeat_words"] == len(repeated)
            assert found[key]["base_failed"] == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))


def test_perplexity_rejects_what_reads_unlike_its_language(spark):
    r = random.Random(1)
    texts = [sentence(r, 120) for _ in range(300)] + [" ".join("".join(r.choice("XQZW#") for _ in range(7)) for _ in range(120)) for _ in range(4)]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in perplexity_rules.quality_rules(docs).where("kept").collect()}
    assert kept == set(range(300))


def kept_by_rules(spark, texts: list[str]) -> set[int]:
    docs = spark.createDataFrame([(k, t, "xx") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    return {r["doc_id"] for r in perplexity_rules.quality_rules(docs).where("kept").collect()}


def test_ordinary_words_in_random_order_are_rejected(spark):
    """Made-up texts in which six words can follow each word, and four of them shuffled."""
    r = random.Random(7)
    follows = {w: r.sample(VOCABULARY, 6) for w in VOCABULARY}

    def text() -> list[str]:
        out = [r.choice(VOCABULARY)]
        while len(out) < 150:
            out.append(r.choice(follows[out[-1]]))
        return out

    clean = [text() for _ in range(300)]
    shuffled = [r.sample(t, len(t)) for t in clean[:4]]
    assert kept_by_rules(spark, [" ".join(t) for t in clean + shuffled]) == set(range(300))


def test_unknown_words_of_other_scripts_are_rejected(spark):
    """Made-up Cyrillic words; four texts hold random letters instead."""
    r = random.Random(8)
    word = lambda: "".join(r.choice("абвгдежз") for _ in range(6))
    known = [word() for _ in range(60)]
    texts = [" ".join(r.choice(known) for _ in range(150)) for _ in range(300)] + [" ".join(word() for _ in range(150)) for _ in range(4)]
    assert kept_by_rules(spark, texts) == set(range(300))


def test_model_is_a_distribution():
    codes, counts = np.unique(np.random.default_rng(2).integers(0, 64**4, 5000) % (64**3 * 3), return_counts=True)
    model = perplexity_rules.NgramModel.estimate(codes, counts)
    for context in (int(codes[0]) // 64, int(codes[70]) // 64, 7, 64**3 - 1):
        assert np.exp(model.score((context * 64 + np.arange(64)).astype(np.uint32))).sum() == pytest.approx(1, abs=0.02)


def test_classifier_learns_and_scores_every_text(spark):
    r = random.Random(3)
    rows = [(k, sentence(r, 40) if k % 2 else sentence(r, 40).upper().replace(" ", "!! "), k % 2) for k in range(400)]
    docs = spark.createDataFrame(rows + [(400, None, None), (401, "", None)], "doc_id long, text string, label int")
    labels = docs.where("doc_id < 300").select("doc_id", "label")
    scores = {r["doc_id"]: r["score"] for r in quality_model.score_quality(docs, labels).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[k] >= 0.5) == (k % 2 == 1) for k in range(300, 400)]) > 0.95


def test_classifier_without_labels(docs):
    labels = docs.where("false").select("doc_id", F.lit(1).alias("label"))
    assert {round(r["score"], 3) for r in quality_model.score_quality(docs, labels).collect()} == {0.5}


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_matches_the_tokenizers_library(docs, rows, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    found = {r["doc_id"]: r for r in encode_texts(docs, tokenizer_file).collect()}
    for key, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[key]["ids"], "<u4").tolist() == ids
        assert found[key]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_patterned_long_words_keep_their_own_ids(spark, tokenizer_file):
    """Made-up words whose letters follow the parity of their place's bits, a pattern that plain sums mistake for its opposite."""
    words = ["".join("ab"[(k.bit_count() + side) % 2] for k in range(2048)) for side in (0, 1)]
    library = Tokenizer.from_file(tokenizer_file)
    found = encode_texts(spark.createDataFrame([(0, " ".join(words))], "doc_id long, text string"), tokenizer_file).first()
    assert np.frombuffer(found["ids"], "<u4").tolist() == library.encode(" ".join(words), add_special_tokens=False).ids


def test_packing_places_every_token_once(docs, rows, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    pieces = packing.pack(docs, tokenizer_file, size=256, window_tokens=3000).toPandas()
    for key, text, *_ in rows:
        own = pieces[pieces.doc_id == key].sort_values("start")
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and set(own.doc_tokens) == {len(ids)}
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    filled = pieces.groupby("sequence_id").length.sum()
    assert filled.max() <= 256 and filled.mean() > 0.9 * 256


def test_packing_balances_cost():
    lengths = [100] * 8 + [10] * 80
    cost: dict[int, float] = {}
    for _, _, length, sequence, _ in packing.pack_lengths(lengths, 400, 1 / 100):
        cost[sequence] = cost.get(sequence, 0) + length + length**2 / 100
    assert max(cost.values()) - min(cost.values()) < 0.05 * max(cost.values())


def test_sharding_moves_rows_only_to_the_new_shard(docs, rows):
    found = sharding.place(docs, sharding.shard_tree()).toPandas()
    assert len(found) == len(rows)
    moved = found[found.shard != found.grown_shard]
    assert set(moved.grown_shard) == {8}
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    sizes = {row[0]: len((row[1] or "").encode()) + 1 for row in rows}
    assert dict(zip(found.doc_id, found["size"])) == sizes


def test_sharding_follows_weights(spark):
    tree = {"a": {"r": {"0": 1.0, "1": 3.0}}, "b": {"r": {"2": 4.0}}}
    shares = spark.range(20_000).select(sharding.descend(F.col("id"), tree).alias("s")).groupBy("s").count().collect()
    assert {r["s"]: round(r["count"] / 2500) for r in shares} == {0: 1, 1: 3, 2: 4}


def test_empty_tables(empty, tokenizer_file):
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert perplexity_rules.quality_rules(empty).count() == 0
    assert quality_model.score_quality(empty, empty.selectExpr("doc_id", "1 AS label")).count() == 0
    assert encode_texts(empty, tokenizer_file).count() == 0
    assert packing.pack(empty, tokenizer_file).count() == 0
    assert sharding.place(empty, sharding.shard_tree()).count() == 0


def expected_log_p(texts: list[str | None]) -> list[float]:
    """Modified Kneser-Ney over pairs of whole words, each pair scored without one of its occurrences."""
    sequences = [list(zip(["", *found], found)) for found in map(words, texts)]
    pairs = Counter(pair for sequence in sequences for pair in sequence)
    kinds = Counter(pairs.values())
    y = kinds[1] / (kinds[1] + 2 * max(kinds[2], 1))
    cut = [0.0] + [min(max(k - (k + 1) * y * max(kinds[k + 1], 1) / max(kinds[k], 1), 0), top) for k, top in ((1, 0.95), (2, 1.9), (3, 2.9))]
    followed, mass, preceded = Counter(), Counter(), Counter()
    for (v, w), n in pairs.items():
        followed[v] += n
        mass[v] += cut[min(n, 3)]
        preceded[w] += 1

    def p(v: str, w: str) -> float:
        n, left = pairs[v, w], followed[v] - 1
        below = (preceded[w] - (n == 1) + 0.5) / (len(pairs) + 0.5 * word_order.CLASSES)
        own = cut[min(n - 1, 3)]
        return (n - 1 - own + max(mass[v] - cut[min(n, 3)] + own, 1e-3) * below) / left if left else below

    return [sum(math.log(p(*pair)) for pair in sequence) for sequence in sequences]


@pytest.mark.parametrize("size", [1 << 22, 64])
def test_word_order_matches_plain_model(spark, docs, rows, monkeypatch, size):
    """A small size gives many ranges and blocks, and makes most pairs frequent ones."""
    monkeypatch.setattr(word_order, "RANGE_WORDS", size)
    monkeypatch.setattr(word_order, "BLOCK_WORDS", size)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    scored = word_order.word_log_p(docs).groupBy("text_key").agg(F.min("log_p").alias("log_p"))
    found = {r["doc_id"]: r["log_p"] for r in keyed.join(scored, "text_key").collect()}
    assert found == pytest.approx(dict(zip((row[0] for row in rows), expected_log_p([row[1] for row in rows]))), rel=1e-3, abs=0.01)


def test_shuffled_words_read_worse_than_sentences(spark):
    """Made-up text: the same few sentences in ever new order, and one document of their words at random."""
    r = random.Random(8)
    known = [sentence(r, 12) for _ in range(40)]
    texts = [" ".join(r.sample(known, 12)) for _ in range(200)]
    mixed = " ".join(r.sample(texts[0].split(), len(texts[0].split())))
    judged = perplexity_rules.quality_rules(spark.createDataFrame(list(enumerate([*texts, mixed])), "doc_id long, text string").withColumn("lang", F.lit("en")))
    assert {r["doc_id"] for r in judged.where("NOT kept").collect()} == {len(texts)}
