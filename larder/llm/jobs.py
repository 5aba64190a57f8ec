"""Ready-made corpus jobs: each takes ``(spark, data_dir)`` and reads the tables there."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (decontaminate, jaccard_join, line_dedup, packed_ids, personal_data,
                        quality, secrets, sharding, source_terms, spelling, tokens, url_trust)
from larder.llm.common import table
from larder.session import new_work_folder


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and the verdict of the quality rules for every document."""
    return quality.quality_measures(table(spark, data_dir, "documents"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, and the SHA-256 of the text that stays."""
    return (line_dedup.without_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return jaccard_join.near_duplicates(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the evidence."""
    return decontaminate.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for every document in one of 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids, and of the text decoded from them."""
    return bpe_digests(tokens.encode(table(spark, data_dir, "documents"), decoded=True))


def bpe_digests(decoded: DataFrame) -> DataFrame:
    """``n_tokens`` and the SHA-256 of the ids in decimal and of the bytes decoded from them."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL, by rules or by its host's place in the link graph."""
    return url_trust.judge_pages(table(spark, data_dir, "pages"))


def span_digests(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Counts of the ``base`` spans by kind, their SHA-256 as text, and all spans as text."""
    def written(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, kinds), F.sha2(written("base"), 256).alias("base_sha256"),
                        written("found").alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return span_digests(personal_data.personal_data(table(spark, data_dir, "documents")), personal_data.KINDS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of passwords, keys and other secrets in every document."""
    return span_digests(secrets.secrets(table(spark, data_dir, "documents")), tuple(secrets.PATTERNS))


def word_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every longer word of the documents, some of them misspelt on purpose, with the word it misspells."""
    return spelling.spelling_groups(spelling.word_counts(table(spark, data_dir, "documents"), slips=True))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each source's words differ from those of its language's other sources, and in which terms."""
    return source_terms.source_divergence(table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to Simple-8b files; read back where each lies, and a checksum."""
    path = new_work_folder(spark, "packed-ids")
    packed_ids.write_packed(table(spark, data_dir, "documents"), path)

    read = packed_ids.read_packed(spark, path, as_bytes=True).select(
        "part", "block", "offset", "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return (read.join(packed_ids.block_starts(spark, path), ["part", "block"])
            .select("doc_id", (F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def context_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each context limit keeps of the documents, from their exact token counts."""
    return tokens.length_histogram(tokens.token_lengths(table(spark, data_dir, "documents")))
