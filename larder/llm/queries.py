"""The corpus operators on the tables of a folder: documents, pages and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.llm import encoding, extraction, forest, jaccard, languages, licences, lines, metric_tree, packing, ranking, sharding, warc
from larder.llm.storage import Workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _every_fiftieth(vec_id):
    return vec_id % 50 == 0


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages in WARC archives, read these back, and tell what each record holds."""
    records = warc.read_archives(warc.archive_pages(_table(spark, folder, "pages")))
    page = lambda name: F.regexp_extract(name, f"^<{warc.PAGE_ID}(-?[0-9]+)>$", 1).try_cast("long")
    response = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("headers")["http:content-length"].try_cast("long")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1)).alias("payload_digest"),
        "record_type",
        page(F.col("headers")["warc-refers-to"]).alias("refers_to"),
        "uri", "archive", F.col("offset").alias("record_offset"), F.col("length").alias("record_length"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from filters learned on three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    filters = languages.fit_languages(docs.filter(~languages.held_out()))
    return languages.identify_languages(docs.select("doc_id", "text"), filters).select(
        "doc_id", languages.held_out().alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = extraction.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the five nearest others by cosine."""
    return forest.nearest_by_cosine(_table(spark, folder, "embeddings"), _every_fiftieth)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document under links of nine tenths or more of shared three-word shingles."""
    return jaccard.near_duplicate_groups(_table(spark, folder, "documents"), words=3, percent=90)


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that are kept elsewhere, and where each of these is kept."""
    return lines.strip_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "removed")


def largest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner product, exactly."""
    return metric_tree.top_inner_products(_table(spark, folder, "embeddings"), _every_fiftieth)


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a document that states a licence, with the licence family."""
    docs = _table(spark, folder, "documents")
    return licences.find_licences(docs, licences.fit_licences(docs))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    decoded = encoding.decode_ids(encoding.encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 24 shards of near-equal bytes and tell what each shard holds."""
    stored = sharding.write_shards(_table(spark, folder, "documents"), Workspace(spark, "sharded").folder("documents"), shards=24)
    text = F.coalesce("text", F.lit(""))
    return stored.select(
        "doc_id", sharding.document_bytes(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item, the ten documents that match its words best."""
    return ranking.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
