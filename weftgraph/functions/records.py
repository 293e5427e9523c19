"""Column functions for JSON request bodies.

Bodies are checked with Spark's JSON functions, so a malformed body yields
nulls and a reason, never a failed task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number as the JSON grammar defines it.
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def parse_json(body: Column) -> Column:
    """The value under ``$.body`` when the text is exactly one valid JSON value,
    else null.

    The parser ignores what follows a complete value, so the text is parsed
    inside an array and inside an object; no trailing text closes both.
    """
    member = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    element = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    return F.when(element.isNotNull(), member)


def json_type(parsed: Column, path: str) -> Column:
    """Type name of a part of a parsed value (``OBJECT<...>``, ``ARRAY<...>``,
    ``STRING``, ...), null when it is missing."""
    return F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))


def is_json_object(body: Column) -> Column:
    """True when the text is one valid JSON object (false for null)."""
    return F.coalesce(json_type(parse_json(body), "$.body").startswith("OBJECT"), F.lit(False))


def _depth(text: Column) -> Column:
    """Objects and arrays that a piece of JSON without strings leaves open."""
    return F.length(F.translate(text, "}]", "")) - F.length(F.translate(text, "{[", ""))


def json_member_text(body: Column, member: str) -> Column:
    """A top-level member as text: strings unquoted, numbers as they are
    written in the body, other values as JSON."""
    text = F.get_json_object(body, f"$.{member}")
    kind = json_type(parse_json(body), f"$.body.{member}")
    # Without strings other than the member's name, brackets tell how deep each
    # place with that name lies.
    bare = F.regexp_replace(body, rf'("{member}"(?=\s*:))|"(?:[^"\\]|\\.)*+"', "$1")
    parts = F.split(bare, rf'"{member}"\s*:')
    places = F.transform(parts, lambda part, i: F.struct(
        _depth(F.array_join(F.slice(parts, F.lit(1), i), "")).alias("depth"),
        F.regexp_extract(part, rf"^\s*({JSON_NUMBER})(?=\s*[,}}])", 1).alias("number")))
    same = F.get(F.filter(places, lambda p: (p["depth"] == 1) & (
        p["number"].try_cast("double") == text.try_cast("double"))), F.lit(0))["number"]
    return F.when(kind.rlike("^(BIGINT|DOUBLE|DECIMAL|FLOAT|INT)"), F.coalesce(same, text)).otherwise(text)


def number_array_pattern(length: int) -> str:
    item = rf"\s*{JSON_NUMBER}\s*"
    return r"^\[" + ",".join([item] * length) + r"\]$"


def vector_check(body: Column, member: str = "features", length: int = 4) -> tuple[Column, Column, Column]:
    """Validate ``member`` as an array of ``length`` JSON numbers.

    Returns ``(accepted, values, reason)``: ``values`` is the array of
    doubles when accepted, else null; ``reason`` says why a row is rejected.
    """
    raw = F.get_json_object(body, f"$.{member}")
    is_array = F.coalesce(json_type(parse_json(body), f"$.body.{member}").startswith("ARRAY"), F.lit(False))
    well_formed = is_array & raw.rlike(number_array_pattern(length))
    obj = is_json_object(body)
    accepted = F.coalesce(obj & well_formed, F.lit(False))
    reason = (F.when(body.isNull(), F.lit("null body"))
              .when(~obj, F.lit("body is not a JSON object"))
              .when(raw.isNull(), F.lit(f"missing or null {member}"))
              .when(~well_formed, F.lit(f"{member} is not an array of {length} numbers")))
    values = F.when(accepted, F.from_json(raw, "array<double>"))
    return accepted, values, F.when(~accepted, reason)
