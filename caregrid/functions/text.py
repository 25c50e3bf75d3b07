"""Text cleaning rules.

The feeds pad values with spaces, tabs and no-break spaces. Cleaning removes
only the ASCII space character, so a trailing tab or no-break space still makes
a value distinct; this is what Spark's ``trim`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_trim(col: Column | str) -> Column:
    """Strip leading and trailing ASCII spaces; NULL stays NULL."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def is_blank(col: Column | str) -> Column:
    """True for a value that is empty after removing ASCII spaces (NULL for NULL)."""
    return ascii_trim(col) == F.lit("")
