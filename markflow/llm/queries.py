"""Entry points: each applies one operator, with its production parameters, to
a whole table of a corpus folder and returns a digest of the result."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markflow.llm import archives, language_model, packing, quality, repeats, resampling, sharding, tokens, url_rules, whitening, word_bpe
from markflow.llm import near_documents as near_docs
from markflow.llm import near_vectors as near_vecs
from markflow.session import work_dir

SHARDS = 16
# The site's crawl policy: host, path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judges every page's URL by the crawl policy."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document to byte-level BPE ids and decodes them again."""
    return tokens.token_digests(_table(spark, folder, "documents"), tokens.read_ranks())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), word_bpe.read_vocabulary())


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Puts all documents into contiguous shards of equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document's quality; one fold of four is never learnt from."""
    docs = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 4) == 2
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return quality.score_documents(docs, quality.fit(docs, labels)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups near-duplicate documents by their four-word shingles."""
    return near_docs.group_near_documents(_table(spark, folder, "documents"), words=4).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Removes repeated passages of 20 words and more from all documents."""
    cleaned = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document by a model of all documents but a held-out seventh."""
    held_out = F.coalesce(_fold("doc_id", 7) == 2, F.lit(False))
    scores = language_model.score_documents(_table(spark, folder, "documents"), ~held_out)
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links near-duplicate embeddings of one label."""
    return near_vecs.link_vectors(_table(spark, folder, "embeddings")).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives in the work folder and reads these back."""
    place = f"{work_dir(spark)}/corpus/{uuid.uuid4().hex}/archives"
    archives.write_pages(_table(spark, folder, "pages"), place)
    return archives.read_pages(spark, place).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("stored_page_id").alias("refers_to")
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draws the documents most like the benchmark's texts."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Projects all embeddings on their first components, at unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"))
