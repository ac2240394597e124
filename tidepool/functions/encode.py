"""Column expressions that encode rows as message payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(columns: Sequence[str | Column]) -> Column:
    """A JSON object text of the given columns with nulls written out (not dropped)."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def json_of_struct(c: Column) -> Column:
    """JSON text of a struct column with null fields kept; null for a null struct."""
    return F.when(c.isNotNull(), F.to_json(c, {"ignoreNullFields": "false"}))


def utf8_bytes(c: str | Column) -> Column:
    """Text as its UTF-8 bytes."""
    return F.encode(F.col(c) if isinstance(c, str) else c, "UTF-8")
