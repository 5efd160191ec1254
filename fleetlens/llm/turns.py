"""What operators on conversations share: which turns are equal, and in which order they come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def turn_key(role: Column, text: Column) -> Column:
    """Sixteen bytes that are the same for turns of equal role and text alone; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)


def turn_start(role: Column, text: Column) -> Column:
    """Orders turns of one number: by role, then by how the text begins. Beyond that their keys decide."""
    return F.concat(F.coalesce(role, F.lit("")), F.lit("\0"), F.left(F.coalesce(text, F.lit("")), F.lit(32)))


def with_turnless(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Add a row without ``key`` for each conversation that is to appear even if it has no turns."""
    if conversations is None:
        return turns
    return turns.unionByName(conversations.select("conv_id").filter("conv_id is not null").distinct(), allowMissingColumns=True)
