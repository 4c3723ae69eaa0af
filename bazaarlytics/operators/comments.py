"""What customers write about: terms of review comments with their mean score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlytics.functions.ratios import rounded_ratio
from bazaarlytics.functions.text import strip_accents


def terms(text: Column) -> Column:
    """The different words of a text, and its pairs of words with only white space between them, in lower case without accents.

    A word is a run of letters of any script.
    """
    plain = F.lower(F.regexp_replace(strip_accents(text), r"\p{M}+", ""))
    spaced = F.regexp_replace(plain, r"(?U)\s+", " ")
    words = F.regexp_extract_all(spaced, F.lit(r"\p{L}+"), F.lit(0))
    pairs = F.regexp_extract_all(spaced, F.lit(r"(?<!\p{L})(?=(\p{L}++ \p{L}++))"), F.lit(1))
    return F.array_distinct(F.concat(words, pairs))


def review_term_scores(reviews: DataFrame) -> DataFrame:
    """Every term of all comments: the reviews that hold it, each once, and their mean score."""
    found = reviews.where(F.col("review_comment_message").isNotNull()).select(F.explode(terms(F.col("review_comment_message"))).alias("term"), "review_score")
    return found.groupBy("term").agg(F.count("*").alias("total_review"), F.sum("review_score").alias("_sum"), F.count("review_score").alias("_n")).select(
        "term", "total_review", rounded_ratio("_sum", "_n").alias("avg_score")
    )
