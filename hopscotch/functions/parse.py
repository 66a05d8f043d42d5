"""Column expressions for reading edge-list lines.

An edge-list line is ``<int> DELIM <int>`` with any further fields ignored.
Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# Reasons given to a data line that yields no edge.
TOO_FEW_FIELDS = "too_few_fields"
NOT_AN_INTEGER = "not_an_integer"

# One id field: optional spaces, an optional sign, ASCII digits, optional spaces.
# \z anchors at the very end, so a trailing line break does not slip through.
_ID_FIELD = r"^ *[+-]?[0-9]+ *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_data_line(value: Column | str = "value") -> Column:
    """True for a line that is neither empty nor starts with ``#``.

    Only an empty string or a ``#`` as the very first character marks a line
    as skipped; whitespace-only lines and indented comments are data lines
    (and later fail to parse).
    """
    v = _col(value)
    return (F.length(v) > 0) & ~v.startswith("#")


def field(value: Column | str, n: int, delimiter: Column | str = TAB) -> Column:
    """The ``n``-th (1-based) field of ``value`` split on a literal delimiter.

    ``delimiter`` may be a column, so each row can carry its own.
    """
    d = delimiter if isinstance(delimiter, Column) else F.lit(delimiter)
    return F.split_part(_col(value), d, F.lit(n))


def parse_id(text: Column) -> Column:
    """A 64-bit id from one field, or null when the field is not a valid id.

    Valid: space padding, an optional sign, ASCII digits, within signed 64 bits.
    Leading zeros, signs and padding are removed by the cast.
    """
    return F.when(text.rlike(_ID_FIELD), text.try_cast("long"))


def has_delimiter(value: Column | str, delimiter: Column | str = TAB) -> Column:
    d = delimiter if isinstance(delimiter, Column) else F.lit(delimiter)
    return F.contains(_col(value), d)


def parsed_src(value: Column | str = "value", delimiter: Column | str = TAB) -> Column:
    return parse_id(field(value, 1, delimiter))


def parsed_dst(value: Column | str = "value", delimiter: Column | str = TAB) -> Column:
    return parse_id(field(value, 2, delimiter))


def invalid_reason(value: Column | str = "value", delimiter: Column | str = TAB) -> Column:
    """Why a data line yields no edge, or null when it yields one.

    ``too_few_fields`` when the line holds no delimiter at all, otherwise
    ``not_an_integer`` when either of the first two fields is not a valid id.
    """
    src = parsed_src(value, delimiter)
    dst = parsed_dst(value, delimiter)
    return (
        F.when(~has_delimiter(value, delimiter), F.lit(TOO_FEW_FIELDS))
        .when(src.isNull() | dst.isNull(), F.lit(NOT_AN_INTEGER))
    )
