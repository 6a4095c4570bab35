"""The corpus operators as jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.llm import (
    collocations, filter_audit, fingerprints, licenses, mixing, packing, quality, secrets, sharding, simhash, token_files, tokens, urls)
from candlestack.session import fresh_folder, prepare
from candlestack.sources import tables


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read(prepare(spark), root, name)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The counts, ratios and verdict of the quality rules for every document."""
    counts = [f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    judged = quality.judge(_read(spark, root, "documents"))
    more = [f"quality.{c}" for c in judged.schema["quality"].dataType.names if f"quality.{c}" not in counts]
    return judged.select("doc_id", *counts, "base_failed", "kept", *more)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of every document."""
    return mixing.mix(_read(spark, root, "documents")).drop("source")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, root, "documents")).drop("text_hash")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, and how alike they and the next document are."""
    return fingerprints.compare_with_next(_read(spark, root, "documents"))


def length_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Padded batches of all documents, with lengths in tokens."""
    return packing.pack_texts(_read(spark, root, "documents"), tokens.default_vocabulary(), keep_text=False)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge(_read(spark, root, "pages"))


def shard_documents(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Write all documents to shuffled shards and report where each one is.

    ``grown_shard`` is the shard a document would have with one more shard.
    """
    docs = _read(spark, root, "documents")
    path = sharding.write_shards(docs, shards)
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema(sharding.with_places(docs.schema)).parquet(path).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        sharding.shard_of(F.col("doc_id"), shards + 1, sharding.SEED).alias("grown_shard"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document carries."""
    found = licenses.scan(_read(spark, root, "documents"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"),
                        F.array_join(F.transform("licenses", lambda m: m["name"]), ", ").alias("licenses"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = secrets.scan(_read(spark, root, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(secrets.KINDS)]
    base = secrets.as_text(F.filter("spans", lambda s: s["kind"] < 3))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), secrets.as_text(F.col("spans")).alias("spans"))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to binary files, and report from these where each document's ids are."""
    path = fresh_folder(spark, "token-ids")
    token_files.write(_read(spark, root, "documents"), token_files.default_vocabulary(), path)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from every language's documents, at each step of each of their orders."""
    return filter_audit.audit(filter_audit.judge(_read(spark, root, "documents"), _read(spark, root, "labels")))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of every language whose words keep company most."""
    return collocations.best(collocations.phrase_counts(_read(spark, root, "documents")))
