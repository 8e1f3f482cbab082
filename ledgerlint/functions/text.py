"""Column expressions for text keys, headers and lenient numbers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a cell: every code point with the
# Unicode White_Space property, plus the separators U+001C..U+001F.
STRIP_CHARS = ("\t\n\u000b\f\r\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
# Unicode White_Space code points alone, removed anywhere when folding keys.
_WHITE_SPACE = (r"[\t\n\u000B\f\r\u0020\u0085\u00A0\u1680\u2000-\u200A"
                r"\u2028\u2029\u202F\u205F\u3000]+")

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.  Infinity words are accepted separately.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY = r"^(?i)[+-]?(inf|infinity)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Trimmed text of a cell: null becomes '', Unicode white space is removed
    from both ends; case and inner text stay.  Idempotent."""
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(STRIP_CHARS))


def strip_keep_null(c) -> Column:
    """Like :func:`strip_text` but a null stays null."""
    return F.btrim(_col(c), F.lit(STRIP_CHARS))


def is_blank(c) -> Column:
    """True when the cell is null, empty or white space only."""
    return strip_text(c) == F.lit("")


def header_norm(c) -> Column:
    """Letters and digits of a header only, lower-cased: the spelling that
    header aliases are matched on."""
    return F.lower(F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"[^\p{L}\p{N}]", ""))


def fold_key(c) -> Column:
    """A trimmed key with every white space character removed and lower-cased,
    used to find codes that differ only by case or spacing."""
    return F.lower(F.regexp_replace(strip_text(c), _WHITE_SPACE, ""))


def lenient_double(c, default: float = 0.0) -> Column:
    """Parse text as a double the forgiving way: a decimal number (with sign,
    fraction and exponent) or an infinity word; anything else is ``default``."""
    t = strip_text(c)
    return (F.when(t.rlike(_DECIMAL), t.try_cast("double"))
            .when(t.rlike(_INFINITY),
                  F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
            .otherwise(F.lit(default)))
