"""Queries that run each corpus operator with production settings on `documents` and return verifiable digests."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.corpus import text_or_empty
from tagloom.llm.exact_dedup import find_exact_copies
from tagloom.llm.jaccard_join import link_near_copies
from tagloom.llm.mixing import mix_sources
from tagloom.llm.packing import pack_documents
from tagloom.llm.personal_data import HIGH_CONFIDENCE_KINDS, find_personal_data
from tagloom.llm.quality import judge_quality
from tagloom.llm.repeated_passages import remove_repeated_passages
from tagloom.llm.secret_scan import GENERIC_RULES, find_secrets
from tagloom.llm.sharding import write_shards

NUM_SHARDS = 40
# Per-record overhead in a shard, excluding the text.
RECORD_HEADER_BYTES = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def piece_digests(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return packed pieces with a checksum of their token ids and any `extra_cols`."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    return piece_digests(pack_documents(read_documents(spark, data_dir)), "size_class")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with identical text after whitespace normalization."""
    return find_exact_copies(read_documents(spark, data_dir))


def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 1, 2, 3."""
    mix = mix_sources(read_documents(spark, data_dir))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the results of the threshold and outlier checks for its cohort."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge_quality(read_documents(spark, data_dir)).select(
        "doc_id", *stat_cols, "base_failed", "kept", "distance"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 40 shuffled shards with equal row counts and return each document's position, read back from the files."""
    text_bytes = text_or_empty().cast("binary")
    return write_shards(read_documents(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: counts and a digest of the certain spans, and the list of all spans."""
    return _span_digests(
        find_personal_data(read_documents(spark, data_dir)), HIGH_CONFIDENCE_KINDS
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all credential spans per document, with counts and a digest of the generic rule matches."""
    return _span_digests(find_secrets(read_documents(spark, data_dir)), GENERIC_RULES)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first in its near-duplicate cluster, linked by five-word shingle Jaccard >= 0.8."""
    return link_near_copies(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring seen earlier in the corpus and summarize the removals per document."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _span_digests(detections: DataFrame, kinds: Iterable[str]) -> DataFrame:
    def filter_spans(*span_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*span_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
