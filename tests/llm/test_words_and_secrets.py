"""Spelling variants, target sampling and secret scans against plain Python on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from bazaarlytics.llm import queries, secret_scan, spelling_variants, target_sampling

SCHEMA = "doc_id long, text string, word string, n long, row string, rank string"


def rows_of(texts: list[str | None]) -> list[tuple]:
    return [(k, t, "clash", 7, "clash", "clash") for k, t in enumerate(texts)]


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# Spelling variants


@pytest.fixture(scope="module")
def spelled() -> list[str | None]:
    r = random.Random(5)
    stems = ["".join(r.choice("aeinrstéß") for _ in range(r.randrange(6, 10))) for _ in range(25)]
    texts: list[str | None] = [None, "", "short", "Über" * 200 + " " + "Über" * 200, "straßen Straßen STRAßEN", "日本abcdefgh日本 abcdefgh_abcdefgi abcdefgi"]
    for _ in range(150):
        words = []
        for _ in range(30):
            word = stems[min(int(r.expovariate(0.3)), 24)]
            if r.random() < 0.4:
                at = r.randrange(len(word))
                word = word[:at] + r.choice(["", "e", "ñ", word[at] * 2]) + word[at + 1 :]
            words.append(word.upper() if r.random() < 0.1 else word)
        texts.append(" ".join(words))
    return texts


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected_variants(texts: list[str | None]) -> dict[str, tuple]:
    found = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lowered(t)) if len(w) >= 7)
    words = {w: n for w, n in found.items() if n >= 2}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    result = {}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        result[w] = (form[w], root, n, len(near[w]), words.get(form[w]))
    return result


@pytest.mark.parametrize("cell, leaf", [(40_000, 48), (20, 4)])
def test_variants_match_all_pairs(spark, spelled, monkeypatch, cell, leaf):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling_variants, "LEAF_WORDS", leaf)
    docs = spark.createDataFrame(rows_of(spelled), SCHEMA).repartition(3)
    found = spelling_variants.spelling_variants(spelling_variants.count_words(docs)).collect()
    expected = expected_variants(spelled)
    assert any(form for form, *_ in expected.values())
    assert {r["word"]: tuple(r)[1:] for r in found} == expected
    assert len(found) == len(expected)


def test_chain_of_forms_leads_to_its_end(spark):
    chain = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb", "aaabbbb", "aabbbbb"]
    words = spark.createDataFrame([(w, 2 * 10**k) for k, w in enumerate(chain)], "word string, n long")
    found = {r["word"]: r for r in spelling_variants.spelling_variants(words).collect()}
    assert {r["root"] for r in found.values()} == {chain[-1]}
    assert [found[w]["form"] for w in chain] == [*chain[1:], None]


def test_no_words(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert spelling_variants.spelling_variants(spelling_variants.count_words(docs)).count() == 0


# Target sampling


@pytest.fixture(scope="module")
def scored_texts() -> list[str | None]:
    r = random.Random(6)
    kinds = ["sun sea sand wave boat 12 Été".split(), "rock hill snow pine É path 7".split()]
    texts: list[str | None] = [None, "", "...", "one", " ".join(["tie tie"] * 15), " ".join(["tie tie"] * 15)]
    return texts + [" -.\x00"[k % 4].join(r.choice(kinds[k % 3 == 0]) for _ in range(r.randrange(5, 60))) for k in range(80)]


def features_of(text: str | None, longest: int) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    runs = [" ".join(words[k : k + size]) for size in range(1, longest + 1) for k in range(len(words) - size + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


@pytest.mark.parametrize("longest, piece", [(1, 1 << 19), (3, 40)])
def test_draw_matches_plain_python(spark, scored_texts, monkeypatch, longest, piece):
    monkeypatch.setattr(target_sampling, "PIECE_CHARACTERS", piece)
    target = ["rock snow hill 7", None, "pine path path"]
    docs = spark.createDataFrame(rows_of(scored_texts), SCHEMA).repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = target_sampling.draw_like_target(docs, wanted, features=target_sampling.Features(longest)).collect()

    own = [features_of(t, longest) for t in scored_texts]
    s, t = Counter(b for _, f in own for b in f), Counter(b for x in target for b in features_of(x, longest)[1])
    total, total_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total + 10_000) / ((s[b] + 1) * (total_t + 10_000)))) for b in s}
    expected = {}
    for k, (n, f) in enumerate(own):
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        expected[k] = [n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((k for k in expected if expected[k][0] >= 20), key=lambda k: (-expected[k][3], k))
    for rank, k in enumerate(able[: len(able) // 10], 1):
        expected[k][4] = rank
    assert {r["doc_id"]: list(r)[1:] for r in found} == expected


def test_draw_from_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert target_sampling.draw_like_target(empty, empty.select("text")).count() == 0


# Secret scans.  All credentials here are made up.

HEX = "0123456789abcdef" * 2
RANDOM_KEYS = ["aB3xK9qLmZ2pR7tYw5VnQ8", "Zk4/9sWq+Lx7Rb2TgVh5Yc=="]
SECRETS = [
    None, "", "nothing here", f"é😀 token = \"{HEX}\" and PassWord:abcdefgh", f"{HEX}{HEX} {HEX}", "secret: token: abcdefghij", "token=token=abcdefgh12",
    "AKIA1234567890AB AKIA1234 xAKIAABCDEFGHIJKLMNO", "api_key='short' apikey = \"long-enough.1\"", "\n".join(f"{k:032x}" for k in range(3000)),
    f"the key is {RANDOM_KEYS[0]}, keep it", f"and {RANDOM_KEYS[1]} 😀 {RANDOM_KEYS[0]}", "x" * 3000, "-" * 60, "plain_words_joined_by_underscores are fine",
]


def base_spans(text: str) -> list[tuple]:
    key = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(key, text, re.I | re.A) if len(m[2]) >= 8]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def ratios(spark):
    r = random.Random(7)
    words = "the plain words are joined by underscores and fine here nothing keep key is it".split()
    texts = [" ".join(r.choice(words) for _ in range(200)) for _ in range(50)]
    return secret_scan.fit_log_ratios(secret_scan.labelled_samples(spark.createDataFrame(rows_of(texts), SCHEMA)))


def test_secrets_match_plain_patterns_and_random_keys_are_added(spark, ratios):
    docs = spark.createDataFrame(rows_of(SECRETS), SCHEMA).repartition(3)
    found = secret_scan.find_secrets(docs, ratios)
    spans = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in found.collect()}
    assert len(spans) == len(SECRETS)
    for k, text in enumerate(SECRETS):
        keys = [("random", m.start(), m.end()) for key in RANDOM_KEYS for m in re.finditer(re.escape(key), text or "")]
        assert spans[k] == sorted(base_spans(text or "") + keys, key=lambda s: s[1]), text

    digests = {r["doc_id"]: r for r in queries.secret_digests(found).collect()}
    listed = ",".join(":".join(map(str, s)) for s in base_spans(SECRETS[3]))
    assert digests[3]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest() and digests[3]["spans"] == listed
    assert (digests[3]["n_assign"], digests[3]["n_access"], digests[3]["n_hex"]) == (2, 0, 1)


def test_models_tell_random_strings_from_identifiers(spark, ratios):
    tokens = [(k, True) for k in RANDOM_KEYS] + [(t, False) for t in ("words_joined_by_underscores", "plainWordsAreJoined", "here/nothing/is/plain", "=" * 30)]
    scored = spark.createDataFrame(tokens, "token string, secret boolean").withColumn("ratio", secret_scan.log_ratio(F.col("token"), ratios))
    assert all((r["ratio"] >= secret_scan.MIN_LOG_RATIO) == r["secret"] for r in scored.collect())


def test_scan_of_nothing(spark):
    assert secret_scan.scan(spark.createDataFrame([], SCHEMA)).count() == 0
