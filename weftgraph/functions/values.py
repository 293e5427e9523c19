"""Column functions for typed values: lenient number parsing, defaults, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weftgraph.functions.text import strip_outer

# Sign, digits, digits of the fraction and exponent of a decimal number.
DECIMAL_TEXT = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$"


def integer_from_text(c: Column | str) -> Column:
    """Parse text as a decimal number truncated toward zero, else null.

    Outer white space is ignored; '800.0' gives 800 and '2.5e3' 2500, while
    '~3000', '1,500', 'unknown', empty text and values beyond a 64-bit
    integer give null. Never raises.
    """
    text = strip_outer(F.col(c) if isinstance(c, str) else c)
    whole, fraction = (F.regexp_extract(text, DECIMAL_TEXT, group) for group in (2, 3))
    # The exponent moves the decimal point. Beyond the length of the text it
    # makes no difference whether the number is 0 or too large.
    power = F.regexp_extract(text, DECIMAL_TEXT, 4)
    far = F.when(power.startswith("-"), -F.length(text)).otherwise(F.length(text) + 20)
    moves = F.when(power == "", F.lit(0)).otherwise(F.coalesce(power.try_cast("int"), far))
    moves = F.greatest(-F.length(text), F.least(F.length(text) + 20, moves))
    digits = F.when(moves >= 0, F.concat(whole, F.rpad(fraction, moves, "0"))).otherwise(
        F.substring(whole, F.lit(1), F.greatest(F.length(whole) + moves, F.lit(0))))
    exact = F.concat(F.regexp_extract(text, DECIMAL_TEXT, 1), F.lit("0"), digits).try_cast("decimal(38,0)")
    return F.when(text.rlike(DECIMAL_TEXT), exact.try_cast("bigint"))


def opposing_outcome(c: Column | str) -> Column:
    """The other side's outcome: 'loss' when this side won, otherwise 'win'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.lit("win"), F.lit("loss")).otherwise(F.lit("win"))


def map_label(c: Column | str, mapping: dict[str, str], default: str) -> Column:
    """Exact lookup of a value in ``mapping``; anything else, null included,
    gets ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    expr = F.lit(default)
    for key, label in reversed(list(mapping.items())):
        expr = F.when(col == F.lit(key), F.lit(label)).otherwise(expr)
    return expr
