"""Kernels checked against brute force: exact rounding, distributed NTILE, accent folding,
and the boundary cases of lateness buckets and seller tiers."""

from __future__ import annotations

import random
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bazaarlytics.functions.ranking import exact_ntiles, tile_end
from bazaarlytics.functions.ratios import pct, rounded_ratio
from bazaarlytics.functions.text import fold
from bazaarlytics.operators.delivery import late_bucket


def brute_ntile(n_rows: int, n: int) -> list[int]:
    k, m = divmod(n_rows, n)
    out = []
    for tile in range(1, n + 1):
        out += [tile] * (k + 1 if tile <= m else k)
    return out


def test_tile_formula_matches_definition(spark):
    for total in range(1, 61):
        ends = [r["e"] for r in spark.range(1, 6).select(tile_end(F.col("id"), F.lit(total), 5).alias("e")).collect()]
        assert [1 + sum(rank > e for e in ends) for rank in range(1, total + 1)] == brute_ntile(total, 5)


def test_exact_ntile_with_heavy_ties_and_nulls(spark):
    rng = random.Random(7)
    rows = []
    for i in range(997):
        metric = None if i % 97 == 0 else (1 if rng.random() < 0.8 else rng.randint(2, 40))
        rows.append((f"{rng.getrandbits(64):016x}{i:04d}", metric))
    rows.append((None, 3))
    schema = StructType([StructField("pid", StringType()), StructField("x", LongType())])
    df = spark.createDataFrame(rows, schema).repartition(7)
    got = {r["pid"]: r["tile"] for r in exact_ntiles(df, {"tile": F.col("x")}, "pid", 5).collect()}

    def sort_key(r):
        pid, x = r
        return (x is not None, x if x is not None else 0, pid is not None, pid or "")

    ordered = sorted(rows, key=sort_key)
    want = dict(zip([r[0] for r in ordered], brute_ntile(len(rows), 5)))
    assert got == want


def test_exact_ntile_fewer_rows_than_tiles(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 1)], "pid string, x long")
    got = {r["pid"]: r["t"] for r in exact_ntiles(df, {"t": F.col("x")}, "pid", 5).collect()}
    assert got == {"c": 1, "a": 2, "b": 3}


def test_seven_tied_rows_get_tiles_in_id_order(spark):
    df = spark.createDataFrame([(f"id{i}", 1) for i in range(7)], "pid string, x long")
    got = [r["t"] for r in exact_ntiles(df, {"t": F.col("x")}, "pid", 5).orderBy("pid").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]


def test_ties_among_ids_with_one_long_prefix(spark):
    ids = [f"person-of-the-same-region-{i:05d}" for i in range(1203)] + ["person-of-the-same-region-", "", None]
    random.Random(5).shuffle(ids)
    df = spark.createDataFrame([(i, 1, len(i or "") % 2) for i in ids], "pid string, x long, y long").repartition(5)
    tiles = exact_ntiles(df, {"a": F.col("x"), "b": -F.col("y")}, "pid", 5)
    plan = tiles._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and plan.count("Exchange") == 1  # the one that the input's repartition makes
    got = {r["pid"]: (r["a"], r["b"]) for r in tiles.collect()}
    by_id = sorted(ids, key=lambda i: (i is not None, i or ""))
    by_y = sorted(by_id, key=lambda i: -(len(i or "") % 2))
    want_b = dict(zip(by_y, brute_ntile(len(ids), 5)))
    assert got == {i: (t, want_b[i]) for i, t in zip(by_id, brute_ntile(len(ids), 5))}


def test_rows_equal_in_metric_and_id_share_a_tile(spark):
    df = spark.createDataFrame([("a", 1)] * 6 + [("b", 1)], "pid string, x long")
    got = [r["t"] for r in exact_ntiles(df, {"t": F.col("x")}, "pid", 5).orderBy("pid").collect()]
    assert got == [1, 1, 1, 1, 1, 1, 5]


def test_cut_search_gathers_neither_values_nor_tied_rows(spark, monkeypatch):
    df = spark.range(1000).selectExpr("md5(CAST(id AS string)) AS pid", "id AS x", "1 AS y")
    plans, collect = [], type(df).collect

    def kept(self):
        plans.append(self._jdf.queryExecution().executedPlan().toString().splitlines())
        return collect(self)

    monkeypatch.setattr(type(df), "collect", kept)
    tiles = exact_ntiles(df, {"a": F.col("x"), "b": F.col("y")}, "pid", 5)
    monkeypatch.undo()
    assert len(plans) > 2
    for lines in plans:
        assert not any("SortMergeJoin" in line for line in lines)  # it would bring all rows of one value together
        for line, below in zip(lines, lines[1:]):
            if re.search(r"Exchange hashpartitioning\(name#\d+, \d+\)", line):
                assert "part#" in below, below  # sums of ranges, not a row per value
    assert [r["n"] for r in tiles.groupBy("a").agg(F.count("*").alias("n")).collect()] == [200] * 5


def test_tiles_of_no_rows(spark):
    df = spark.createDataFrame([], "pid string, x long")
    assert exact_ntiles(df, {"t": F.col("x")}, "pid", 5).collect() == []


def test_rounding_is_half_away_from_zero(spark):
    rng = random.Random(3)
    pairs = [(1005, 1000), (-1005, 1000), (2675, 1000), (1, 3), (2, 3), (0, 5)]
    pairs += [(rng.randint(-10**9, 10**9), rng.randint(1, 10**6)) for _ in range(300)]
    df = spark.createDataFrame(pairs + [(5, 0), (None, 3)], "n long, d long")
    got = [(r["n"], r["d"], r["v"], r["p"]) for r in
           df.select("n", "d", rounded_ratio("n", "d").alias("v"), pct("n", "d").alias("p")).collect()]
    for n, d, v, p in got:
        if n is None or d == 0:
            assert v is None and p is None
            continue
        exact = Decimal(n) / Decimal(d)
        assert v == float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP)), (n, d, v)
        assert p == float((exact * 100).quantize(Decimal("0.01"), ROUND_HALF_UP)), (n, d, p)


def test_fold_matches_canonical_decomposition(spark):
    # Made-up city spellings with accents, case and outer white space.
    samples = ["  São Paulo ", "SAO PAULO", "Bípônísô", "Záhürüés\t", "Ñandú", "Crème Brûlée", "Ærø", "école"]

    def reference(s):
        d = unicodedata.normalize("NFD", s.strip())
        return "".join(ch for ch in d if not unicodedata.combining(ch)).lower()

    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r["f"] for r in df.select(fold(F.col("s")).alias("f")).collect()]
    assert got == [reference(s) for s in samples]


def test_late_bucket_boundaries(spark):
    days = [-1, 0, 1, 3, 4, 7, 8, 10, 11, 14, 15, 40]
    df = spark.createDataFrame([(d,) for d in days], "late int")
    got = {r["late"]: r["b"] for r in df.select("late", late_bucket(F.col("late")).alias("b")).collect()}
    assert got[-1] is None and got[0] is None
    assert got[1] == got[3] == "1 - 3 days late"
    assert got[4] == got[7] == "4 - 7 days late"
    assert got[8] == got[10] == got[11] == got[14] == "8 - 14 days late"
    assert got[15] == got[40] == "14+ days late"


def test_outer_space_of_any_kind_is_trimmed(spark):
    names = ["\u00a0São Paulo\u3000", "\t sao paulo\n", "SÃO PAULO"]
    folded = spark.createDataFrame([(n,) for n in names], "name string").select(fold(F.col("name"))).distinct().collect()
    assert [r[0] for r in folded] == ["sao paulo"]
