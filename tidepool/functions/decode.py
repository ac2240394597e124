"""Column expressions that decode message payloads.

Every decoder is a built-in Spark expression, so decoding stays inside
whole-stage code generation and never leaves the JVM.  Decoders never fail
on a bad payload: they return null and a separate flag or reason says why.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: ColumnOrName) -> Column:
    """Bytes as UTF-8 text; null when null or when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(_col(c).cast("string"))


def is_valid_utf8(c: ColumnOrName) -> Column:
    """True when the bytes are valid UTF-8 (null for null input)."""
    return F.is_valid_utf8(_col(c).cast("string"))


def json_variant(text: ColumnOrName) -> Column:
    """Parse JSON text to a VARIANT, null when it does not parse."""
    return F.try_parse_json(_col(text))


def is_json_object(text: ColumnOrName) -> Column:
    """True when the text is a JSON object (not an array, scalar, ``null`` or broken JSON).

    Null input gives false, so callers test for tombstones separately.  The
    parser ignores what follows a value, so the text is parsed as the first of
    two array elements, and the second, a hash of it, must be where it belongs.
    """
    t = _col(text)
    mark = F.md5(t.cast("binary"))
    both = F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), mark, F.lit('"]')))
    return F.coalesce(t.rlike(r"^\s*\{") & (F.try_variant_get(both, "$[1]", "string") == mark), F.lit(False))


def json_field(v: ColumnOrName, path: str, type_: str) -> Column:
    """One field of a parsed JSON value, cast to ``type_``; null when absent or not convertible.

    ``path`` is a JSON path such as ``$.amount_cents`` or ``$['display-name']``.
    """
    return F.try_variant_get(_col(v), path, type_)


def json_text_field(v: ColumnOrName, path: str) -> Column:
    """A field as text: strings unquoted, other JSON values in their JSON form."""
    return json_field(v, path, "string")


def iso_timestamp(text: ColumnOrName) -> Column:
    """ISO-8601 text (``2026-01-01T00:00:00.123456Z``) as a timestamp; null when unparsable."""
    return _col(text).try_cast("timestamp")


#: Text that a cast to a type may take; casts alone also accept NaN, 1d or a time without its date.
STRICT = {
    "double": r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$",
    "timestamp": r"^\s*\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}:?\d{2})?)?\s*$",
}


def typed_field(text: ColumnOrName, type_: str) -> Column:
    """Text as a number or time in full, null if it is anything else."""
    t = _col(text)
    return F.when(t.rlike(STRICT[type_]), t.try_cast(type_)) if type_ in STRICT else t.try_cast(type_)


def split_fields(text: ColumnOrName, sep: str = ",") -> Column:
    """Delimited text split into an array of fields (no quoting rules)."""
    import re

    return F.split(_col(text), re.escape(sep), -1)


def decimal_text(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Decimal text such as ``"1047.37"`` as ``decimal(precision, scale)``; null when not convertible."""
    return _col(text).try_cast(f"decimal({precision},{scale})")
