"""Date parsing and labelling for report, event and failure dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_date(c: Column | str, strict: bool = False) -> Column:
    """Parse a compact ``yyyyMMdd`` report date.

    Only text of exactly eight ASCII digits that forms a real calendar date
    parses; blanks, dashes, padding and impossible days such as ``20230231``
    give NULL. With ``strict=True`` an unparseable value raises instead.
    """
    text = _col(c).cast("string")
    well_formed = text.rlike("^[0-9]{8}$") & (F.length(text) == 8)
    if strict:
        return F.to_date(text, "yyyyMMdd")
    return F.when(well_formed, F.try_to_date(text, "yyyyMMdd"))


def iso_date(c: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` date; anything else gives NULL."""
    text = _col(c)
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def us_date(c: Column | str) -> Column:
    """Parse a month/day/year date (``M/d/yyyy``, one or two digit month and day)."""
    text = _col(c)
    return F.when(
        text.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(text, "M/d/yyyy")
    )


def quarter_number(d: Column | str) -> Column:
    """Calendar quarter of a date, 1 to 4."""
    return F.quarter(_col(d))


def fiscal_quarter(d: Column | str) -> Column:
    """Label such as ``2023-Q3``: four-digit year, ``-Q`` and the calendar quarter."""
    d = _col(d)
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-Q"), F.quarter(d).cast("string"))
