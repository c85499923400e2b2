"""Customer id normalisation: ids are compared as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(text) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def normalize_id(text) -> Column:
    """Id text as a BIGINT: white space around it and leading zeros do not matter.

    Text that is not all digits after trimming gives null, as does a number
    too large for BIGINT.
    """
    t = stripped(text)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def optional_int(text) -> Column:
    """A numeric code field: empty or malformed text gives null."""
    t = stripped(text)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))


def optional_number(text) -> Column:
    """A numeric field as a double: empty or malformed text gives null."""
    t = stripped(text)
    return F.when(t != "", t.try_cast("double"))
