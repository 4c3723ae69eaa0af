"""Each operator over its whole table: functions of a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlytics.llm import (
    capture_archive, chat_template, lattice_links, main_text, near_duplicates, packing, perplexity_rules, quality_model, secret_scan, sharding,
    target_sampling, trie_encoding,
)

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and sum up what was read and what is learnt."""
    read = chat_template.read_conversations(chat_template.format_conversations(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.encode(lines, "utf-8"), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2(F.encode("learnt", "utf-8"), 256).alias("loss_sha256"), "formatted_chars",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are three quarters the same."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def learnable_labels(labels: DataFrame) -> DataFrame:
    """Quality labels to learn from: a third of the ids is held out to measure the scores."""
    return labels.where(~held_out(F.col("doc_id"))).select("doc_id", "quality")


def held_out(doc_id) -> F.Column:
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "utf-8")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality."""
    scored = quality_model.score_quality(table(spark, folder, "documents"), learnable_labels(table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract_main_text(table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, a row per piece."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written to WARC archives and read back through the capture index."""
    pages = table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    return capture_archive.archive_and_read(pages).select(
        F.expr("nullif(page, '')").cast(kind).alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", F.col("refers_to").cast(kind).alias("refers_to"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = trie_encoding.encode_texts(table(spark, folder, "documents"), tokenizer_file())
    return encoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's base counts and whether the quality rules keep it."""
    judged = perplexity_rules.quality_rules(table(spark, folder, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "log_perplexity", "lower", "upper")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards, and the shard it would have among nine."""
    placed = sharding.place(table(spark, folder, "documents"), sharding.shard_tree())
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that nearly point the same way."""
    return lattice_links.link_vectors(table(spark, folder, "embeddings"))


def like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts; all documents with their scores."""
    drawn = target_sampling.draw_like_target(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, and how many of each fixed kind."""
    return secret_digests(secret_scan.scan(table(spark, folder, "documents")))


def secret_digests(found: DataFrame) -> DataFrame:
    """Count and list the secrets of each document (doc_id, secrets)."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    base = [kind.name for kind in secret_scan.BASE]
    return found.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of_kind(*base)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )
