"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as Java regular expressions see it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware, not just ' ')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty after removing white space."""
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(r"(?U)^\s*$")


def normalized_type(c: Column | str) -> Column:
    """An event type with surrounding white space removed and lower-cased."""
    return F.lower(strip_space(c))
