"""Queries that run the corpus operators with production settings on a data folder's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import bpe
from footfall.llm.boosting import TreeEnsemble
from footfall.llm.decontamination import flag_contamination
from footfall.llm.identifiers import IDENTIFIER_KINDS
from footfall.llm.jaccard_join import jaccard_join
from footfall.llm.pii import sanitise
from footfall.llm.quality import MIN_SCORE, fit_quality_model, quality_score
from footfall.llm.tables import read_table
from footfall.llm.token_files import read_tokens, write_tokens
from footfall.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_table
from footfall.llm.warc import read_records, write_archives
from footfall.sources.scratch import create_scratch_folder

# Curated URL rules as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the curated rules, falling back to rules mined from their verdicts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, create_rules_table(spark, URL_RULES)).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, deduplicating payloads, and read back each record's metadata."""
    folder = f"{create_scratch_folder(spark)}/archives"
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_records(index, folder).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "target_uri",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return jaccard_join(read_table(spark, data_dir, "documents")).drop("class_size")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return encode_documents(read_table(spark, data_dir, "documents")).drop("id_bytes")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item with the highest coverage."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(train_quality_model(docs, data_dir))
    scored_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids, then read them back and summarise each one."""
    docs = read_table(spark, data_dir, "documents")
    folder = f"{create_scratch_folder(spark)}/tokens"
    index = write_tokens(docs, folder, tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT)
    return read_tokens(index, folder, as_bytes=True).select(
        "doc_id",
        "start",
        _count_token_ids("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts, identifier span digest and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> TreeEnsemble:
    """Train the quality classifier on ``docs`` with the labels in ``data_dir`` that are not held out."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return each document's token ids as ``id_bytes``, with the token count and round-trip digests."""
    return bpe.round_trip(
        docs.select("doc_id", "text"), tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        _count_token_ids("id_bytes").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "id_bytes",
    )


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    """Hold out a deterministic third of all ids. A null id is never held out and cannot be labelled."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _count_token_ids(id_bytes_col: str) -> Column:
    return (F.length(id_bytes_col) / 4).cast("long")
