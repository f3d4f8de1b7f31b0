"""From a raw corpus to packed training sequences: filter, deduplicate, mix and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the last
preserve the input schema. Rows with a null id are dropped, and rows with the same id are treated as one document until
source mixing intentionally upsamples them. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tagloom.llm.corpus import exclude_documents
from tagloom.llm.exact_dedup import find_exact_copies
from tagloom.llm.jaccard_join import link_near_copies
from tagloom.llm.mixing import apply_mix, mix_sources
from tagloom.llm.packing import pack_documents
from tagloom.llm.quality import judge_quality
from tagloom.llm.queries import piece_digests, read_documents
from tagloom.scaling.scratch import stored
from tagloom.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return exclude_documents(docs, judge_quality(docs).filter("NOT kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalized text, keeping the first document. Null and empty texts compare equal."""
    return exclude_documents(docs, find_exact_copies(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Documents with no words are always kept."""
    return exclude_documents(
        docs, link_near_copies(docs).filter("doc_id != component_id")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times with its original id."""
    return apply_mix(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates. Return one row per piece with its token ids."""
    return piece_digests(pack_documents(docs), "token_ids")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output_dir
    )
