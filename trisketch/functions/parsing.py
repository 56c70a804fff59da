"""Validation of raw text lines into signed 64-bit integers.

A field is an integer when, after stripping spaces, tabs, carriage returns and
line feeds from both ends, it is an optional sign followed by ASCII digits only
and the value fits a signed 64-bit integer. Anything else (decimals, exponents,
underscores, words, non-ASCII digits, overflow) is malformed and gets a reason
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign-and-ASCII-digits form of an integer field; \A and \z anchor the whole
# string (a plain $ would also match before a trailing line separator).
INTEGER_FORM = r"\A[+-]?[0-9]+\z"
# Characters stripped from both ends of a field or line.
EDGE_WHITESPACE = r"\A[ \t\r\n]+|[ \t\r\n]+\z"


def strip_line(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.regexp_replace(c, EDGE_WHITESPACE, "")


def int64_or_null(stripped: Column) -> Column:
    """The BIGINT value of an already stripped field, or null when malformed."""
    return F.when(stripped.rlike(INTEGER_FORM), stripped.try_cast("bigint"))


def edge_line_fields(value: Column) -> dict[str, Column]:
    """Parse an edge-list line: the first two comma-separated fields are the endpoints.

    Returns the columns ``src``, ``dst`` (null unless the line is well formed),
    ``reason`` (null for a well-formed line, else blank / one_field /
    out_of_range / not_integer, the first that applies) and ``n_fields``.
    """
    fields = F.split(value, ",")
    first = strip_line(F.get(fields, 0))
    second = strip_line(F.get(fields, 1))
    first_form = first.rlike(INTEGER_FORM)
    second_form = second.rlike(INTEGER_FORM)
    src = int64_or_null(first)
    dst = int64_or_null(second)
    blank = strip_line(value) == ""
    one_field = ~value.contains(",")
    valid = ~blank & ~one_field & src.isNotNull() & dst.isNotNull()
    reason = (
        F.when(valid, F.lit(None).cast("string"))
        .when(blank, "blank")
        .when(one_field, "one_field")
        .when(first_form & second_form, "out_of_range")
        .otherwise("not_integer")
    )
    return {
        "src": F.when(valid, src),
        "dst": F.when(valid, dst),
        "reason": reason,
        "n_fields": F.size(fields),
    }


def item_line_fields(value: Column) -> dict[str, Column]:
    """Parse an item-stream line holding one integer.

    Returns ``item`` (null unless well formed) and ``reason`` (null, blank,
    out_of_range or not_integer).
    """
    stripped = strip_line(value)
    form = stripped.rlike(INTEGER_FORM)
    item = int64_or_null(stripped)
    reason = (
        F.when(item.isNotNull(), F.lit(None).cast("string"))
        .when(stripped == "", "blank")
        .when(form, "out_of_range")
        .otherwise("not_integer")
    )
    return {"item": item, "reason": reason}
