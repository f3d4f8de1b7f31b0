"""Document selection and word tokenization shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.quoting import sql_name
from tagloom.scaling.bounded import broadcast_if_small
from tagloom.scaling.scratch import stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per non-null ID, keeping the row whose text sorts first (nulls last).

    The duplicate check shuffles only the IDs; if they are already unique, the full rows are not shuffled.
    """
    df = df.filter(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    row_struct = F.struct(*map(sql_name, df.columns))
    sort_key = F.struct(F.col("text").isNull(), "text", F.to_json(row_struct))
    return (
        df.groupBy(id_col)
        .agg(F.min_by(row_struct, sort_key).alias("chosen"))
        .select("chosen.*")
    )


def documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `doc_id`, `text` and any extra `columns`, deduplicating by ID and replacing null text with ''."""
    deduplicated = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("bigint"), "text", *columns)
    )
    return deduplicated.withColumn("text", text_or_empty())


def exclude_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return documents whose `doc_id` is not in `ids`, keeping all columns. `ids` is broadcast only if it is small."""
    excluded = stored(ids.select("doc_id"))
    remaining = deduplicate_by_id(docs).join(
        broadcast_if_small(excluded, excluded.count()), "doc_id", "left_anti"
    )
    return remaining.select(*map(sql_name, docs.columns))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
