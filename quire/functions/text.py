"""String rules for author strings, request URLs and tokens.

All helpers return Spark ``Column`` expressions built from JVM functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's ``str.isspace`` accepts: ASCII white space, the
# information separators U+001C-U+001F, NEXT LINE U+0085 and every Unicode
# space separator (U+00A0, U+3000, U+2000-U+200A, ...).  Java's ``trim`` and
# Spark's ``trim`` leave most of these in place.
UNICODE_SPACE = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]"

_STRIP_PATTERN = rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$"


def ustrip(col: Column) -> Column:
    """Strip Unicode white space from both ends of a string."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def author_name(raw: Column) -> Column:
    """Text before the first ``(`` (the whole string without one), stripped.

    Only the ASCII bracket counts; a full-width bracket is ordinary text.
    """
    return ustrip(F.substring_index(raw, "(", 1))


def author_affiliation(raw: Column) -> Column:
    """Text between the first ``(`` and the first ``)``, stripped.

    NULL when either bracket is missing; ``''`` when the closing bracket comes
    first or nothing lies between.  Brackets need not balance, so
    ``Kim(Univ(Seoul))`` gives ``Univ(Seoul``.
    """
    open_at = F.instr(raw, "(")
    close_at = F.instr(raw, ")")
    inner = F.substring(raw, open_at + 1, close_at - open_at - 1)
    return (
        F.when(raw.isNull() | (open_at == 0) | (close_at == 0), F.lit(None).cast("string"))
        .when(close_at > open_at, ustrip(inner))
        .otherwise(F.lit(""))
    )


def percent_encode(col: Column) -> Column:
    """UTF-8 percent-encoding that keeps only ``A-Z a-z 0-9 - . _ ~``.

    Spark's ``url_encode`` follows HTML form encoding (space as ``+``, ``*``
    kept, ``~`` escaped), so its output is post-edited into strict RFC 3986
    form.  A literal ``+`` in the input is already ``%2B`` at that point.
    """
    enc = F.url_encode(col)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))
