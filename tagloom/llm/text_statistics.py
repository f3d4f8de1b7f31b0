"""Per-document text statistics, computed row by row without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.quoting import sql_text
from tagloom.llm.corpus import WORD_PATTERN, words

SYMBOLS = "#*$%&|<>"

# Sorting makes equal windows adjacent, so a text of n words costs O(n log n) however repetitive it is. Integers sort
# much faster than strings, so each window is first packed into a bigint: hash in the high 32 bits, position in the low.
_SORTED_KEYS_SQL = """
    IF(size(words) < 4, NULL, sort_array(transform(
        sequence(0, size(words) - 3),
        place -> shiftleft(CAST(hash(words[place], words[place + 1], words[place + 2]) AS bigint), 32) | place)))
"""
_DUPLICATE_HASH_POSITIONS_SQL = """
    transform(
        filter(keys, (this, i) -> (this ^ get(keys, i - 1)) >> 32 = 0 OR (this ^ get(keys, i + 1)) >> 32 = 0),
        this -> CAST(this & 4294967295 AS int))
"""
# Only windows that share a hash can be duplicates. Compare their words to rule out hash collisions.
_SORTED_WINDOWS_SQL = f"""
    sort_array(transform(
        {_DUPLICATE_HASH_POSITIONS_SQL},
        place -> struct(concat_ws(' ', words[place], words[place + 1], words[place + 2]) AS phrase, place)))
"""
_REPEATED_WINDOWS_SQL = """
    filter(windows, (this, i) -> this.phrase = get(windows, i - 1).phrase OR this.phrase = get(windows, i + 1).phrase)
"""
_COVERED_WORDS_SQL = f"flatten(transform({_REPEATED_WINDOWS_SQL}, this -> array(this.place, this.place + 1, this.place + 2)))"


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the non-null `text` column with the following counts, preserving other columns.

    - `n_words` and `word_chars`: the number of words and their total length in code points.
    - `n_symbols` and `n_capitals`: the number of characters in `SYMBOLS` and of uppercase letters.
    - `n_lines` and `n_dup_lines`: the number of lines containing a word, and how many duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by a three-word window that occurs more than once in the text.
    """
    other_columns = [name for name in texts.columns if name != "text"]
    hashed = texts.withColumn("words", words("text")).withColumn(
        "keys", F.expr(_SORTED_KEYS_SQL)
    )
    tokenized = hashed.selectExpr(
        "*",
        f"filter(split(text, '\\n'), line -> line RLIKE {sql_text(WORD_PATTERN)}) AS lines",
        f"{_SORTED_WINDOWS_SQL} AS windows",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count(text, {sql_text(f'[{SYMBOLS}]')})",
        "n_capitals": f"regexp_count(text, {sql_text(r'\p{Lu}')})",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"IF(windows IS NULL, 0, size(array_distinct({_COVERED_WORDS_SQL})))",
    }
    return tokenized.selectExpr(
        *other_columns,
        *(f"CAST({expr} AS bigint) AS {name}" for name, expr in count_exprs.items()),
    )
