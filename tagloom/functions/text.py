"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's built-in `trim` removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def or_blank(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def fingerprint(*values: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash to use as a compact join key for long values."""
    fields = [
        (F.col(value) if isinstance(value, str) else value).alias(str(i))
        for i, value in enumerate(values)
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
