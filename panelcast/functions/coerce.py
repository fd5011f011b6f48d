"""Column expressions that turn loosely typed feed text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
Feed fields arrive as JSON text: numbers as written, strings without their quotes, booleans as
``true``/``false`` and JSON null as SQL NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with optional exponent and surrounding blanks.
# Java's double parser would also take "NaN", "Infinity" and suffixes such as "1d"; those are
# not numbers in the feeds and must read as NULL.
DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_numeric(c) -> Column:
    """Read feed text as DOUBLE: numbers and numeric strings parse, ``true``/``false`` give
    1/0, anything else (``-``, ``E``, ``NaN``, empty) is NULL."""
    c = _col(c)
    return (F.when(c == "true", F.lit(1.0))
            .when(c == "false", F.lit(0.0))
            .when(c.rlike(DECIMAL_NUMBER), F.trim(c).try_cast("double")))


def parse_whole_id(c) -> Column:
    """Read an id written as 7, 7.0 or "7" as BIGINT; anything else is NULL.

    The test is on the value, not the spelling: Spark's JSON reader hands a float token such
    as ``10000037.0`` to a STRING field re-serialized as ``1.0000037E7``.
    """
    c = _col(c)
    num = F.when(c.rlike(DECIMAL_NUMBER), F.trim(c).try_cast("decimal(38,6)"))
    return F.when(num == F.floor(num), num.cast("bigint"))


def map_values(c, mapping: Mapping[str, int], default=0) -> Column:
    """Dictionary encoding with an exact match; unknown and NULL values get ``default``."""
    c = _col(c)
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    coded = F.try_element_at(lookup, c)
    return coded if default is None else F.coalesce(coded, F.lit(default))


def yyyymmdd_to_date(c) -> Column:
    """``yyyyMMdd`` INT (or string) to DATE."""
    return F.to_date(_col(c).cast("string"), "yyyyMMdd")


def date_to_yyyymmdd(c) -> Column:
    """DATE to ``yyyyMMdd`` INT."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def nan_to_null(c) -> Column:
    """NaN to NULL, so that aggregates skip it instead of propagating it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def sqrt_label(c) -> Column:
    """Training scale for skewed labels: sqrt(y) / 10, NULL for NULL or negative y."""
    c = _col(c)
    return F.when(c >= 0, F.sqrt(c) / 10.0)


def unsqrt_label(c) -> Column:
    """Inverse of :func:`sqrt_label`: (10 p)^2."""
    return F.pow(_col(c) * 10.0, 2)
