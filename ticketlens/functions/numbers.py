"""Parsing numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, digits, optional point and digits.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def parse_plain_number(text: Column | str) -> Column:
    """The number written in ``text`` when the whole text is a plain decimal, else NULL.

    ``'885.83'`` and ``'12'`` parse; ``'1,5'``, ``'12d'``, ``'NaN'``, words, the
    empty string and NULL give NULL.  The pattern guard matters: a bare cast
    would accept ``'12d'`` as 12.0 and ``'NaN'`` as a NaN that poisons sums.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(PLAIN_NUMBER), t.cast("double"))


PLAIN_NUMBER_SQL = "CASE WHEN regexp_full_match({0}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({0} AS DOUBLE) END"
