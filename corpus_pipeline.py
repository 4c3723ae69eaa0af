"""From raw documents to packed training sequences.

Quality rules, the quality classifier and near-duplicate removal each drop documents; what
they keep is packed.  Every stage takes the documents its predecessor kept and is written
before the next one starts, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bazaarlytics.llm import queries
from bazaarlytics.llm.near_duplicates import near_duplicates
from bazaarlytics.llm.packing import pack
from bazaarlytics.llm.perplexity_rules import quality_rules
from bazaarlytics.llm.quality_model import score_quality
from bazaarlytics.sources.sinks import saved


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ids are in ``kept``; a document without an id has no verdict and goes."""
    return docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi")


def drop_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or read unlike their language."""
    return _only(docs, quality_rules(docs).where("kept"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for low quality."""
    labels = queries.learnable_labels(queries.table(spark, sf_dir, "labels"))
    return _only(docs, score_quality(docs, labels).where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each document."""
    return _only(docs, near_duplicates(docs).where("kept")).dropDuplicates(["doc_id"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences, a row per piece with its token ids."""
    return pack(docs, queries.tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_by_rules),
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
