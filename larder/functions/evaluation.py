"""Control over how often an expensive expression is evaluated."""

from pyspark.sql import Column, functions as F


def parse_once(*columns: Column) -> Column:
    """Expand named columns through a one-row generator so each is computed once per row.

    Catalyst inlines a projected expression into every filter pushed below
    the projection; for a JSON decode that means one parse per referenced
    field.  Filters cannot move below a generator's output, so values
    produced this way are evaluated exactly once, and filters run after.
    """
    return F.inline(F.array(F.struct(*columns)))
