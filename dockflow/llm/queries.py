"""Jobs over the tables of a data folder, one function of (spark, root) for each operator.

``TOKENIZER_DIR`` names the folder that holds the public vocabulary files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import (bpe, clustering, exact_dedup, language_model, license_scan, main_text, near_dedup, packing,
                          phrases, quality_model, quality_rules, sharding, simhash)
from dockflow.session import saved


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    return bpe.token_digests(bpe.encode_documents(table(spark, root, "documents"), word_vocabulary()))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(table(spark, root, "documents"), word_vocabulary())
    return packing.pack(pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of those with its text."""
    docs = table(spark, root, "documents")
    return exact_dedup.exact_groups(docs.select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"), "text")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of all documents, nearly equal in bytes, with equal texts side by side."""
    records = table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        sharding.text_key().alias("key"))
    return sharding.shard_by_size(records, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    docs = table(spark, root, "documents").select("doc_id", "lang", "source", "text")
    measured = saved(quality_rules.measures(docs).drop("text"), "measures")
    return quality_rules.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def remainder(of: int) -> Column:
    """The fold that a document belongs to: CRC-32 of its id's digits, modulo ``of``."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % of


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by a model fitted on the labels outside fold 2 of 4."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = quality_model.fit(docs, labels.where(remainder(4) != 2))
    return quality_model.score(docs.select("doc_id", "text"), model).select(
        "doc_id", (remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, by a model of those outside fold 1 of 5 and by word counts."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return language_model.score(docs, remainder(5) != 1, vocabulary).select(
        "doc_id", (remainder(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    model = main_text.train(main_text.labelled_pages())
    return main_text.extract(table(spark, root, "pages").select("page_id", "url", "html"), model).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicates of every document, and which of the class stays."""
    return near_dedup.near_groups(table(spark, root, "documents"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return license_scan.scan_licenses(table(spark, root, "documents"))


def linked_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document, and the smallest document that links of similar ones lead to."""
    return simhash.linked_groups(table(spark, root, "documents"))


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return phrases.collocations(table(spark, root, "documents"))


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding after three rounds of k-means with 16 centroids."""
    return clustering.cluster_vectors(table(spark, root, "embeddings"))
