"""Label clean-up shared by reports and classifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_label(c: Column | str) -> Column:
    """Class text with surrounding white space removed and lower-cased; '' becomes null."""
    v = F.col(c) if isinstance(c, str) else c
    t = F.lower(F.regexp_replace(v, r"^\s+|\s+$", ""))
    return F.when(t != "", t)
