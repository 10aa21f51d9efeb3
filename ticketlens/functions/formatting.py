"""Display texts and rounding, as native Spark expressions (no Python UDF).

Reports show numbers Brazilian style: ``.`` between thousands and ``,`` before
decimals (``R$ 1.173,91``).  ``format_number`` rounds the binary value to the
nearest, ties to even, so ``2.675`` shows as ``2,67``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder shown where a ranked hour is absent (an em dash).
NO_VALUE = "—"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def br_number(x: Column | str, decimals: int) -> Column:
    """``1234567.891`` → ``1.234.567,89``: dot between thousands, comma before decimals."""
    return F.translate(F.format_number(_col(x), decimals), ",.", ".,")


def br_integer(x: Column | str) -> Column:
    """Integer part (truncated toward zero) with a dot between thousands: ``581817`` → ``581.817``."""
    return br_number(_col(x).cast("long"), 0)


def br_money(x: Column | str, decimals: int = 2, space: bool = True) -> Column:
    """Currency text: ``R$ 1.173,91``; ``space=False`` gives ``R$1.173,91``."""
    return F.concat(F.lit("R$ " if space else "R$"), br_number(x, decimals))


def point_number(x: Column | str, decimals: int) -> Column:
    """A number with a decimal point and no thousands separator: ``1.77``."""
    return F.regexp_replace(F.format_number(_col(x), decimals), ",", "")


def percent(x: Column | str, decimals: int = 1, scale: float = 100.0) -> Column:
    """A fraction as a percentage text: ``0.645`` → ``64.5%``; ``scale=1`` for values already 0-100."""
    value = _col(x) * F.lit(scale) if scale != 1 else _col(x)
    return F.concat(point_number(value, decimals), F.lit("%"))


def hour_label(hour: Column | str) -> Column:
    """``8`` → ``08h00``; NULL stays NULL."""
    h = _col(hour)
    return F.when(h.isNotNull(), F.format_string("%02dh00", h))


def segment_label(segment: Column | str) -> Column:
    """``2`` → ``Cluster 2``; NULL stays NULL."""
    s = _col(segment)
    return F.when(s.isNotNull(), F.concat(F.lit("Cluster "), s.cast("string")))


def round_half_up(x: Column | str, decimals: int) -> Column:
    """Round to ``decimals`` places, halves away from zero (Spark's ``round``)."""
    return F.round(_col(x), decimals)


# Rounding half up in DuckDB the way Spark does it: on the shortest decimal text of the double.
def round_half_up_sql(expr: str, decimals: int) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {decimals}) AS DOUBLE)"
