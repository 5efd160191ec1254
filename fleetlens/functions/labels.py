"""Display labels for numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal(c: Column | str, suffix: str = "") -> Column:
    """One decimal, half away from zero from the shortest decimal form, no grouping.

    Java's formatter (which ``format_string`` uses, in the US locale) rounds the
    shortest decimal form half up, so 0.25 gives '0.3' and -0.25 gives '-0.3'.
    A NULL value gives a NULL label.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.concat(F.format_string("%.1f", c), F.lit(suffix)))
