"""Splitting the experiment sheet's researcher lists.

The sheet separates names with ``;`` followed by at most one whitespace
character. The split follows the rules of the original jobs, which trimmed the
field Java-style and split it with Java's ``String.split``:

1. a null field counts as the empty string;
2. leading and trailing characters up to U+0020 are removed;
3. a trailing run of separators is removed, and if that empties a non-empty
   string there are no names at all;
4. otherwise the text is split on every separator, so ``''`` gives the single
   name ``''``, ``';;'`` yields an empty name and names are not trimmed further.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Java regular expressions define \s (ASCII only).
_WS = r"[\t\n\x0B\f\r ]"
# A separator: a semicolon and at most one whitespace character.
SEPARATOR = ";" + _WS + "?"
# \z is the very end; $ would also match before a last line separator such as U+2028.
_OUTER = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_TRAILING_SEPARATORS = "(" + SEPARATOR + r")+\z"


def split_researchers(col: Column | str) -> Column:
    """Array of researcher names from a raw researcher list."""
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(F.coalesce(c, F.lit("")), _OUTER, "")
    body = F.regexp_replace(stripped, _TRAILING_SEPARATORS, "")
    return F.when(
        (body == F.lit("")) & (stripped != F.lit("")),
        F.array().cast("array<string>"),
    ).otherwise(F.split(body, SEPARATOR, -1))
