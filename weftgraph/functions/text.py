"""Column functions for text: cleaning, tokens, hashed and checksum features.

Everything here is a built-in Spark expression (regular expressions, higher
order array functions, ``md5``), so it runs inside the JVM and needs no
Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for stripping: every Unicode white space character plus the
# information separators U+001C..U+001F, which common string libraries also
# treat as white space.
_WS = r"[\s\x{1c}-\x{1f}]"
# A run of white space is tried once, from its start, so long inner runs cost no more than their length.
_OUTER_WS = rf"(?U)^{_WS}++|(?<!{_WS}){_WS}++\z"

TOKEN_PATTERN = "[a-z0-9-]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware); keep inner."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def clean_text(c: Column | str) -> Column:
    """Strip outer white space and lowercase; missing text becomes empty."""
    return F.lower(strip_outer(F.coalesce(_col(c), F.lit(""))))


def split_names(c: Column | str, separator: str) -> Column:
    """Split a delimited list, strip each name and drop empty names.

    A null list gives an empty array.
    """
    parts = F.split(F.coalesce(_col(c), F.lit("")), _quote(separator))
    return F.filter(F.transform(parts, strip_outer), lambda x: F.length(x) > 0)


def _quote(separator: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)


def tokenize(c: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Maximal runs of ``pattern`` in the lowercased text, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))), F.lit(pattern), 0)


def _let(value: Column, body) -> Column:
    """Bind ``value`` to a lambda variable so ``body`` can reuse it."""
    return F.element_at(F.transform(F.array(value), body), 1)


_DEC = "decimal(38,0)"


def round_to(c: Column, digits: int = 4) -> Column:
    """Round a double to ``digits`` places, judged by its exact binary value.

    This is the rounding of Python's ``round``: the nearest multiple of
    10^-digits to the exact value of the double, ties (exact in binary) to the
    even digit. So 1/160, stored just above 0.00625, gives 0.0063 while 1/32
    (exactly 0.03125) gives 0.0312. The magnitude is written exactly as
    B / 2^F with integer B, and the decision is made in exact decimal
    arithmetic. Meant for values below 2^10; values below 2^-60 round to 0.
    """
    x = c.cast("double")
    scale = 10 ** digits
    one = F.lit(1).cast("bigint")

    def on_abs(a: Column) -> Column:
        def on_shift(shift: Column) -> Column:
            low = F.least(shift, F.lit(62))
            denom = (F.call_function("shiftleft", one, low).cast(_DEC)
                     * F.call_function("shiftleft", one, shift - low).cast(_DEC)).cast(_DEC)
            scaled = ((a * F.pow(F.lit(2.0), shift)).cast("bigint").cast(_DEC) * F.lit(scale)).cast(_DEC)

            def on_parts(p: Column) -> Column:
                def on_floor(n: Column) -> Column:
                    twice = ((p["scaled"] - n.cast(_DEC) * p["denom"]) * F.lit(2)).cast(_DEC)
                    up = (F.when(twice > p["denom"], F.lit(1)).when(twice < p["denom"], F.lit(0))
                          .otherwise(F.pmod(n, F.lit(2))))
                    return (n + up).cast("double") / F.lit(float(scale))
                return _let(F.floor(p["scaled"] / p["denom"]).cast("bigint"), on_floor)
            return _let(F.struct(scaled.alias("scaled"), denom.alias("denom")), on_parts)
        return _let((F.lit(56) - F.floor(F.log(2.0, a))).cast("int"), on_shift)

    magnitude = _let(F.abs(x), on_abs)
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(F.abs(x) < F.lit(2.0 ** -60), F.lit(0.0))
            .when(x < 0, -magnitude).otherwise(magnitude))


def l1_normalize(values: Column, digits: int = 4) -> Column:
    """Divide by the sum (or by 1 when it is 0) and round each element."""
    def on_values(vs: Column) -> Column:
        total = F.aggregate(vs, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
        return _let(F.when(total == 0, F.lit(1.0)).otherwise(total),
                    lambda divisor: F.transform(vs, lambda v: round_to(v / divisor, digits)))
    return _let(values, on_values)


def hash_bucket(token: Column, size: int) -> Column:
    """First 8 hex digits of the token's MD5 as an integer, modulo ``size``."""
    return F.pmod(F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint"), F.lit(size))


def hash_embed(tokens: Column, size: int = 12, digits: int = 4) -> Column:
    """Feature hashing: token counts per bucket, normalised to sum to one."""
    def on_buckets(buckets: Column) -> Column:
        total = F.greatest(F.size(buckets), F.lit(1)).cast("double")
        counts = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                             lambda i: F.size(F.filter(buckets, lambda b: b == i)).cast("double"))
        return _let(total, lambda t: F.transform(counts, lambda v: round_to(v / t, digits)))
    return _let(F.transform(tokens, lambda t: hash_bucket(t, size)), on_buckets)


def code_point_sum(c: Column | str) -> Column:
    """Sum of the Unicode code points of the text (0 for empty or null)."""
    chars = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit("(?s)."), 0)
    return F.aggregate(chars, F.lit(0).cast("bigint"), lambda acc, ch: acc + F.ascii(ch).cast("bigint"))


def checksum_features(c: Column | str, size: int = 6, digits: int = 4) -> Column:
    """Deterministic text features from the code point sum.

    raw_i = ((seed + 17 i) mod 100) / 100 for i in 0..size-1, then L1
    normalised and rounded.
    """
    def on_seed(seed: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                           lambda i: F.pmod(seed + F.lit(17) * i, F.lit(100)).cast("double") / F.lit(100.0))
    return l1_normalize(_let(code_point_sum(c), on_seed), digits)


def first_match(c: Column | str, pattern: str) -> Column:
    """Leftmost match of ``pattern`` in the text, or null."""
    text = _col(c)
    found = F.regexp_substr(text, F.lit(pattern))
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(found)


def find_known(c: Column | str, names: list[str]) -> Column:
    """First of ``names``, in list order, that occurs in the lowercased text."""
    text = F.lower(_col(c))
    candidates = F.array(*[F.lit(n) for n in names])
    return F.get(F.filter(candidates, lambda n: text.contains(n)), 0)
