"""Event labels and the store's comparison rule for them.

Labels are compared the way the operational store compares text: ignoring
case and accents, but not white space, so 'Energy Use' and 'énergy use' mean
'energy use' while 'energy use ' does not.  Spark's ``UNICODE_CI_AI`` collation
implements exactly that rule.  The exact spelling is tested first, so the
collation only runs for the rare rows that are spelled differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"

# The five labels devices send, as the store spells them.
ENERGY_USE = "energy use"
SWITCHED_ON = "switched on"
SWITCHED_OFF = "switched off"
DOOR_OPENED = "door opened"
DOOR_CLOSED = "door closed"
KNOWN_LABELS = (ENERGY_USE, SWITCHED_ON, SWITCHED_OFF, DOOR_OPENED, DOOR_CLOSED)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def same_text(c: Column | str, text: str) -> Column:
    """``c`` equals ``text`` ignoring case and accents; NULL for a NULL ``c``."""
    c = _col(c)
    return (c == F.lit(text)) | (F.collate(c, COLLATION) == F.lit(text))


def is_label(c: Column | str, label: str) -> Column:
    """True when ``c`` means ``label`` under the store's rule; False for NULL."""
    return F.coalesce(same_text(c, label), F.lit(False))


def is_energy_use(c: Column | str = "label") -> Column:
    return is_label(c, ENERGY_USE)


def canonical_label(c: Column | str = "label") -> Column:
    """The known label that ``c`` means, or NULL."""
    expr = None
    for label in KNOWN_LABELS:
        cond = is_label(c, label)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
