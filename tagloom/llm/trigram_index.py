"""Inverted index that maps each byte trigram of the lowercased texts to the documents containing it."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.corpus import documents
from tagloom.llm.trigram_query import Query
from tagloom.scaling.scratch import new_scratch_dir

# Each posting is a bitmap over a block of 64 consecutive document ids.
BLOCK_ID_SQL = "shiftright(doc_id, 6)"
BIT_MASK_SQL = "shiftleft(1L, CAST(doc_id & 63 AS int))"

# Split texts into overlapping chunks of this many bytes before exploding, to bound array sizes for long texts.
_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class TrigramIndex:
    """Index stored as Parquet files with columns `trigram`, `block` and `holders` (a bitmap), sorted by trigram.

    Data is partitioned by block, so the postings of a trigram found in every document are spread across all files.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, docs_df: DataFrame, output_dir: str | None = None) -> "TrigramIndex":
        """Index the full texts in a new directory. Null texts and texts under three bytes produce no postings."""
        index = cls(
            docs_df.sparkSession,
            output_dir or new_scratch_dir(docs_df.sparkSession, "trigrams"),
        )
        texts_df = (
            documents(docs_df)
            .selectExpr(f"{BLOCK_ID_SQL} AS block", f"{BIT_MASK_SQL} AS bit", "text")
            .repartition("block")
        )
        lowercase_df = texts_df.sortWithinPartitions("block").selectExpr(
            "block", "bit", "CAST(lower(text) AS binary) AS bytes"
        )
        starts_sql = f"sequence(1, greatest(length(bytes) - 2, 1), {_CHUNK_SIZE})"
        chunks_df = lowercase_df.selectExpr(
            "block",
            "bit",
            f"explode(transform({starts_sql}, start -> substr(bytes, start, {_CHUNK_SIZE + 2}))) AS piece",
        )
        positions_df = chunks_df.filter("length(piece) > 2").selectExpr(
            "*", "explode(sequence(1, length(piece) - 2)) AS place"
        )
        postings_df = positions_df.groupBy(
            F.expr("substr(piece, place, 3) AS trigram"), "block"
        ).agg(F.bit_or("bit").alias("holders"))
        postings_df.sortWithinPartitions("trigram").write.parquet(index.folder)
        return index

    def candidates(self, queries: Mapping[str, Query]) -> DataFrame:
        """Return one row per `block` that has candidates, with a bitmap column of matching documents per query.

        The trigram filter is pushed down to the scan. Every query must reference at least one trigram.
        """
        trigrams = sorted(
            set().union(*(query.trigrams() for query in queries.values()))
        )
        postings_df = self.spark.read.schema(
            "trigram binary, block bigint, holders bigint"
        ).parquet(self.folder)
        hex_codes = [trigram.encode().hex() for trigram in trigrams]
        filtered_df = postings_df.filter(
            f"trigram IN ({', '.join(f"X'{code}'" for code in hex_codes)})"
        )
        bitmaps_df = filtered_df.groupBy("block").agg(
            *(
                F.expr(f"bit_or(IF(trigram = X'{code}', holders, 0L)) AS has_{code}")
                for code in hex_codes
            )
        )
        matches_df = bitmaps_df.selectExpr(
            "block",
            *(f"{_to_bitwise_sql(query)} AS {name}" for name, query in queries.items()),
        )
        return matches_df.filter(" OR ".join(f"{name} != 0" for name in queries))


def _to_bitwise_sql(term: Query | str) -> str:
    if isinstance(term, str):
        return f"has_{term.encode().hex()}"
    return f"({(' & ' if term.needs_all else ' | ').join(sorted(map(_to_bitwise_sql, term.terms)))})"
