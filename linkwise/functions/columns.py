"""Scalar column expressions used across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
# No currency sign, thousands separator or exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
EDGE_WHITESPACE = r"^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines).

    ``trim`` only removes spaces.
    """
    return F.regexp_replace(c, EDGE_WHITESPACE, "")


def normalize_label(c: Column) -> Column:
    """Lower-case and strip a category label."""
    return F.lower(strip_ws(c))


def parse_price(c: Column) -> Column:
    """Catalogue price text as a double, or null unless it is a plain decimal number."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def sample_key(seed, purpose: str, *ids: Column | str) -> Column:
    """Repeatable pseudo-random key: lower-case hex MD5 of ``seed|purpose|id...``.

    Ordering rows by this key gives a draw that does not depend on the
    partitioning, the number of machines or the order rows arrive in.
    """
    parts = [F.lit(str(seed)) if not isinstance(seed, Column) else seed.cast("string"), F.lit(purpose)]
    parts += [F.col(i) if isinstance(i, str) else i for i in ids]
    return F.md5(F.concat_ws("|", *parts))


def hash_fraction(key: Column) -> Column:
    """Map a hex digest to [0, 1) using its first 13 hex digits (52 bits)."""
    return F.conv(F.substring(key, 1, 13), 16, 10).cast("double") / float(1 << 52)


def round_score(c: Column, places: int = 9) -> Column:
    """Scores are rounded before ranking so that summation order cannot change ranks."""
    return F.round(c, places)
