"""Find passwords, keys and other secrets in texts.

Fixed patterns find assigned values, access keys and long hexadecimal strings.  Two Markov
models of characters, one of random strings and one of ordinary words and identifiers, find
the rest: a long token counts as a secret if the first model explains it much better.  Both
are trained from labelled samples.

Positions count code points.  A null text counts as empty; very many secrets in one text are
sorted by Spark, never held in one row before the result.  Rows with equal ids are each
judged on their own text.  Everything is built-in expressions, and texts never move.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlytics.llm.sampling import bounded_sample
from bazaarlytics.sources.sinks import saved

TOKEN = "A-Za-z0-9+/_=-"
STATES = 128  # ASCII; 0 stands before the first character
SMOOTHING = 10

SAMPLE_DOCUMENTS = 400  # documents whose words train the model of ordinary tokens
RANDOM_SAMPLES = 2_000  # random strings made in each alphabet
MIN_TOKEN = 20
MIN_LOG_RATIO = 20.0  # how much likelier, as a logarithm, a secret is under the model of random strings


@dataclass(frozen=True)
class Kind:
    """A kind of secret: the pattern of the whole match, and of which group how many characters it needs."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE = (
    Kind("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    Kind("access", "AKIA[A-Z0-9]{12,}"),
    Kind("hex", "[0-9a-f]{32,}"),
)
LONG_TOKEN = f"[{TOKEN}]{{16,}}"  # every access key, hexadecimal string and random token holds one
RANDOM = Kind("random", rf"(?<![{TOKEN}])[{TOKEN}]{{{MIN_TOKEN},}}")


def _pairs(token: Column) -> Column:
    """The different pairs of neighbouring characters in a token, the first after a NUL.

    A pair counts once however often it occurs, so rulers and padding don't pass for random.
    """
    return F.array_distinct(F.regexp_extract_all(F.concat(F.lit("\0"), token), F.lit("(?=(..))"), F.lit(1)))


def _number(pair: Column) -> Column:
    return F.ascii(pair) * STATES + F.ascii(F.substring(pair, 2, 1))


def labelled_samples(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens to learn from (token, secret).

    Random strings are digests written in the alphabets that keys use.  Ordinary ones are the
    words of at most SAMPLE_DOCUMENTS documents, alone or joined as identifiers are; words that
    a fixed pattern takes for a secret are labelled so.
    """
    spark = docs.sparkSession
    digest = F.sha2(F.col("id").cast("string"), 256)
    coded = F.base64(F.unhex(digest))
    plain = F.regexp_replace(coded, "[+/=]", "")
    made = spark.range(RANDOM_SAMPLES).select(F.explode(F.array(digest, F.upper(digest), coded, plain, F.upper(plain), F.lower(plain))).alias("token"), F.lit(True).alias("secret"))

    some = bounded_sample(docs.select(id_column, F.col(text).cast("string").alias("text")), id_column, SAMPLE_DOCUMENTS)
    words = some.select(F.filter(F.split("text", f"[^{TOKEN}]+"), lambda w: w != "").alias("words")).where(F.size("words") > 0)
    pairs = words.select(F.explode(F.arrays_zip("words", F.slice("words", 2, F.size("words")).alias("next"))).alias("pair")).select(
        F.col("pair.words").alias("a"), F.coalesce("pair.next", F.lit("")).alias("b"),
    )
    forms = F.array("a", *(F.concat_ws(mark, "a", "b") for mark in "_-/"), F.concat(F.lower("a"), F.initcap("b")), F.upper(F.concat_ws("_", "a", "b")))
    ordinary = pairs.distinct().select(F.get(forms, F.pmod(F.xxhash64("a", "b"), F.lit(6)).cast("int")).alias("token"))
    return made.union(ordinary.select("token", F.col("token").rlike("|".join(kind.pattern for kind in BASE[1:])).alias("secret")))


def fit_log_ratios(samples: DataFrame) -> list[float]:
    """For each transition, the log ratio of its chances in secrets and in ordinary tokens.

    The table has STATES squared entries whatever the number of samples.
    """
    spark = samples.sparkSession
    counts = (
        samples.select("secret", F.explode(_pairs(F.col("token"))).alias("pair"))
        .groupBy(_number(F.col("pair")).alias("id")).agg(F.count_if("secret").alias("random"), F.count_if(~F.col("secret")).alias("plain"))
    )
    table = spark.range(STATES * STATES).join(counts, "id", "left").na.fill(0)
    # What follows a character, smoothed by how often the second one occurs at all.
    alone = "(sum({0}) OVER (PARTITION BY id % {2}) + 0.5) / (sum({0}) OVER () + 0.5 * {2})"
    chance = f"ln(({{0}} + {{1}} * {alone}) / (sum({{0}}) OVER (PARTITION BY id div {{2}}) + {{1}}))"
    ratio = " - ".join(chance.format(column, SMOOTHING, STATES) for column in ("random", "plain"))
    return [row.ratio for row in table.selectExpr("id", f"round({ratio}, 4) AS ratio").orderBy("id").collect()]


def log_ratio(token: Column, ratios: list[float]) -> Column:
    """How much likelier a token is as a random string than as an ordinary one, as a logarithm."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    return F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total + F.get(table, _number(pair)))


def _no_matches() -> Column:
    return F.array().cast("array<struct<kind:int,place:int,gap:bigint,length:bigint,valid:boolean,token:string>>")


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """All matches in order: the kind, how far each begins after the last one's end, its length, and the token.

    Matches that are too short stay, as later positions build on them.
    """
    whole, value = (F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(group)) for group in (0, kind.group))
    # The text between matches has one more part than there are matches; its last part meets no match.
    zipped = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))

    def match(found: Column, k: Column) -> Column:
        return F.struct(
            F.lit(number).alias("kind"), k.alias("place"), F.char_length(found["gap"]).cast("long").alias("gap"),
            F.char_length(found["whole"]).cast("long").alias("length"), (F.char_length(found["value"]) >= kind.min_length).alias("valid"),
            (found["whole"] if kind is RANDOM else F.lit(None).cast("string")).alias("token"),
        )

    found = F.transform(F.filter(zipped, lambda found: found["whole"].isNotNull()), match)
    return F.when(text.rlike(kind.pattern), found).otherwise(_no_matches())


def find_secrets(docs: DataFrame, ratios: list[float], id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The secrets of every document.

    Returns a row per document: the id and ``secrets``, an array of (kind, start, end) sorted by start,
    then by kind in the order of BASE with ``random`` last; ends are exclusive.  A random token
    that overlaps an earlier secret or holds one is left to that one.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    kinds = (*BASE, RANDOM)
    assigned, *strings = (_matches(content, k, kind) for k, kind in enumerate(kinds))
    # Most texts hold neither a word that introduces a secret nor a long token, which is quickly seen.
    introduced = reduce(or_, (F.lower(content).contains(word) for word in ("passw", "secret", "token", "api")))
    matches = F.concat(F.when(introduced, assigned).otherwise(_no_matches()), F.when(content.rlike(LONG_TOKEN), F.concat(*strings)).otherwise(_no_matches()))
    found = saved(docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), matches.alias("matches")))
    placed = found.where(F.size("matches") > 0).select("row", F.inline("matches")).selectExpr(
        "*", "sum(gap + length) OVER (PARTITION BY row, kind ORDER BY place) AS end",
    )
    held = "|".join(kind.pattern for kind in BASE[1:])
    likely = F.col("token").isNull() | (~F.col("token").rlike(held) & (log_ratio(F.col("token"), ratios) >= MIN_LOG_RATIO))
    spans = placed.where(F.col("valid") & likely).selectExpr(
        "row", "kind", "end - length AS start", "end",
        "max(if(token IS NULL, end, 0)) OVER (PARTITION BY row ORDER BY end - length, kind) AS reached", "token",
    )
    names = F.array(*(F.lit(kind.name) for kind in kinds))
    named = F.transform(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))),
        lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    some = spans.where("token IS NULL OR reached <= start").groupBy("row").agg(named.alias("secrets"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return found.select("id", "row").join(some, "row", "left").select(F.col("id").alias(id_column), F.coalesce("secrets", none).alias("secrets"))


def scan(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Train the character models on the documents' own words and find the secrets of every document."""
    return find_secrets(docs, fit_log_ratios(labelled_samples(docs, id_column, text)), id_column, text)
