"""Text-preparation jobs over a table folder: each takes (spark, root) and reads ``<root>/<table>.parquet``.

Tokenizer files are looked up in the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.settings import new_run_folder

from .byte_pairs import decode_texts, encode_texts
from .contamination import benchmark_matches, found_items, n_hit_words
from .licenses import license_scan
from .main_text import learn_labeller, main_text as extract_main_text
from .near_duplicates import near_duplicates
from .packing import pack_documents
from .passages import repeated_passages
from .quality import quality_rules
from .token_counts import over_budget, token_counts
from .toxicity import learn_lexicon, toxicity_scores
from .web_archive import read_archive, write_archive


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score per document, learnt from three quarters of the labels (by crc32 of the id)."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read(spark, root, "labels").where(~held_out).select("doc_id", "toxic")
    lexicon = learn_lexicon(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity_scores(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_hits"
    )


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    pages = read(spark, root, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, learn_labeller(pages))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and exact tokens of every document, and whether it exceeds a context of 4096."""
    counted = token_counts(read(spark, root, "documents").select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        over_budget(4096).alias("over_limit"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and the verdict of the quality rules."""
    n, repeated = F.col("n_words"), F.col("n_repeat_words")
    base_failed = (n < 50) | (100 * repeated > 50 * n)
    return quality_rules(read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & F.col("kept")).alias("kept"), "failed_rules",
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence texts and notices found in documents."""
    return license_scan(read(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat a benchmark passage, and the items they come from."""
    found = benchmark_matches(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    items = found_items()
    return found.withColumn("items", items).select(
        "doc_id", "n_words", n_hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hit_spans") > 0).alias("contaminated"),
        "matches",
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 4096 tokens."""
    return pack_documents(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def copied_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat passages of others, with the places and the documents copied from."""
    return repeated_passages(read(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to web archives with each payload once, and reads the records back."""
    path = new_run_folder(spark, "archives")
    write_archive(read(spark, root, "pages"), path)
    return read_archive(spark, path)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read(spark, root, "documents").select("doc_id", "text"), file).drop("text")
    return decode_texts(encoded, file).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
