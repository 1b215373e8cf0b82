"""Code-to-label lookups as literal maps evaluated inside the JVM."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup(mapping: dict, key: Column) -> Column:
    """Label of ``key`` in ``mapping``; null when the key is absent or null."""
    literal = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(literal, key)
