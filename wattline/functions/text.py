"""Text expressions: display names, addresses and field checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end of a text.
SURROUNDING_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_name(a: Column | str, b: Column | str) -> Column:
    """``a``, one space, ``b``; NULL when either part is NULL."""
    return F.concat(_col(a), F.lit(" "), _col(b))


def full_address(unit: Column | str, address: Column | str, zcode: Column | str) -> Column:
    """'unit, address, zcode'; NULL when any part is NULL."""
    return F.concat(_col(unit), F.lit(", "), _col(address), F.lit(", "), _col(zcode).cast("string"))


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only white space (any Unicode space); never NULL itself."""
    c = _col(c)
    return F.coalesce(~c.rlike(r"(?U)\S"), F.lit(True))


def length_outside(c: Column | str, low: int, high: int) -> Column:
    """Character length outside [low, high]; False for NULL."""
    n = F.length(_col(c))
    return F.coalesce((n < low) | (n > high), F.lit(False))


def longer_than(c: Column | str, limit: int) -> Column:
    return F.coalesce(F.length(_col(c)) > limit, F.lit(False))


def sha256_hex(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes."""
    return F.sha2(_col(c), 256)


def error_list(*checks: tuple[Column, str]) -> Column:
    """An array of the codes whose condition holds, in the given order."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]),
        lambda x: x.isNotNull(),
    )
