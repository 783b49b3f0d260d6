"""Text rules shared by the log parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks recognised when a tool's output is split into lines: CRLF,
# LF, CR and the other separators Python's str.splitlines honours.
LINE_BREAKS = "\\r\\n|[\\n\\r\\u000b\\u000c\\u001c\\u001d\\u001e\\u0085\\u2028\\u2029]"
# Leading or trailing white space.
EDGE_SPACE = "^\\s+|\\s+$"


def strip(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF...)."""
    return F.regexp_replace(text, EDGE_SPACE, "")


def lines_of(text: Column) -> Column:
    """Split a tool's output into its lines (array, in order)."""
    return F.split(text, LINE_BREAKS)


def tokens_of(line: Column) -> Column:
    """White-space separated tokens of a line; an empty array when blank."""
    return F.filter(F.split(line, "\\s+"), lambda t: t != "")


def mac_key(mac: Column) -> Column:
    """A MAC compared with case ignored and dashes equal to colons."""
    return F.translate(F.lower(mac), "-", ":")


def non_empty(col: Column) -> Column:
    """True when the value is neither null nor the empty string."""
    return col.isNotNull() & (col != "")
