"""Corpus queries that run each operator on a full table in `data_dir` with production settings.

Each query returns one narrow row per input row.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.llm.decontamination import BenchmarkIndex, is_contaminated
from shiplag.llm.exact_dedup import find_exact_duplicates
from shiplag.llm.language import identify_languages, train_language_model
from shiplag.llm.main_text import extract_main_text
from shiplag.llm.mixing import SourceMixer, assign_round_robin_weights
from shiplag.llm.simhash import NearDuplicates
from shiplag.llm.substring_dedup import remove_repeated_passages
from shiplag.llm.token_counts import count_tokens
from shiplag.llm.token_records import read_token_records, write_token_records
from shiplag.llm.warc import read_warc, write_warc
from shiplag.llm.workers import text_bytes
from shiplag.runtime import new_scratch_dir
from shiplag.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
CONTEXT_TOKENS = 512
SOURCE_WEIGHTS = (1, 2, 3)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to the TOKENIZER_DIR environment variable."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training to measure accuracy."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, then read them back and return each record's metadata."""
    docs = read_table(spark, data_dir, "documents")
    return write_and_audit_tokens(docs, new_scratch_dir(spark, "tokens")).drop("path")


def write_and_audit_tokens(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write token records and read back each record's token stream offset, length, checksum and file path."""
    write_token_records(docs, output_dir, tokenizer_path(), END_OF_DOCUMENT_ID)
    records = read_token_records(docs.sparkSession, output_dir)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"), "path"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context length."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path()
    ).select(
        "doc_id",
        F.octet_length(text_bytes("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages, and return each document's word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from that group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, using round-robin source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    mixer = SourceMixer(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), volume=1.0, max_epochs=3
    )
    return mixer.shares().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    near_duplicates = NearDuplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return near_duplicates.components().withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap and matching items, flagging an overlap of 5% or more."""
    benchmark_index = BenchmarkIndex(
        read_table(spark, data_dir, "benchmark"), window=13
    )
    return benchmark_index.overlap(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated(percent=5).alias("contaminated"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read them back and return each record's metadata."""
    archive_dir = new_scratch_dir(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
