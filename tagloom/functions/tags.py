"""Column expressions for tag arrays. A null array is treated as empty throughout."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagloom.functions.quoting import sql_name, sql_text
from tagloom.functions.text import WHITE_SPACE, or_blank


def or_empty(tags: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(tags, F.expr("CAST(array() AS array<string>)"))


def tag_set(column: str) -> Column:
    """Normalize a tag array: trim, drop nulls and blanks, deduplicate and sort ascending. Tags are case-sensitive."""
    tags = f"coalesce({sql_name(column)}, array())"
    # Fast path: a single regex check on the whole array skips per-element trimming when the tags are already clean.
    is_clean = rf"concat_ws('', {tags}) RLIKE r'\A[!-~]*+\z'"
    trimmed = f"IF({is_clean}, {tags}, transform({tags}, entry -> btrim(entry, {sql_text(WHITE_SPACE)})))"
    return F.expr(f"sort_array(array_except({trimmed}, array('', NULL)))")


def join_tags(tags: Column | str) -> Column:
    """Join the non-null tags with commas, preserving their values and order."""
    return or_blank(F.array_join(tags, ","))


def parse_tag_literal(literal: Column | str) -> Column:
    """Parse a spreadsheet cell like `['A', 'B']`. Drops brackets and single quotes; keeps spaces and empty entries."""
    return or_empty(F.split(F.translate(literal, "[]'", ""), ","))
