"""JSON text to typed values, checking each field's JSON type first.

``from_json`` coerces silently (it turns the number 5 into the string "5"
and nulls the string "12" for an integer field), so payload fields are read
through Spark's VARIANT type: the body is parsed once, each field's JSON type
is inspected with ``schema_of_variant`` and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_object(text: Column) -> Column:
    """The variant of ``text`` when it is exactly one JSON object, else null.

    Surrounding JSON white space is allowed; anything after the object, a
    byte-order mark, or any other top-level value gives null. The parser
    stops after the first value, so the text is parsed inside ``[...]``: a
    trailing token then breaks the array or adds a second element. Text that
    closes the array itself breaks ``{"v": ...}``, which must parse as well
    wherever an object's end is followed by that of an array.
    """
    arr = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    closed = F.when(text.rlike(r"\}\s*\]"), F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()).otherwise(True)
    single = F.try_variant_get(arr, "$[1]", "variant").isNull() & closed
    first = F.try_variant_get(F.when(single, arr), "$[0]", "variant")
    return F.when(F.coalesce(type_name(first).startswith("OBJECT"), F.lit(False)), first)


def keep_where(df, flag: str):
    """Rows of ``df`` whose boolean column ``flag`` is true.

    A plain ``filter`` on a computed column is pushed below the projection
    that computes it by substituting the expression, so every parse feeding
    the flag would run again inside the scan filter. A generator is not
    pushed through, so the projection is evaluated once per row.
    """
    return df.select(F.inline(F.when(F.col(flag), F.array(F.struct(*[F.col(c) for c in df.columns])))))


def field(obj: Column, key: str) -> Column:
    """The value of top-level ``key`` as a variant; SQL null when the key is absent."""
    return F.try_variant_get(obj, f"$.{key}", "variant")


def type_name(value: Column) -> Column:
    """JSON type of a variant: 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE',
    'BOOLEAN', 'VOID' (JSON null), 'OBJECT<...>', 'ARRAY<...>'; null when absent."""
    return F.schema_of_variant(value)


def is_json_null(value: Column) -> Column:
    return type_name(value) == F.lit("VOID")


def is_string(value: Column) -> Column:
    return type_name(value) == F.lit("STRING")


def is_object(value: Column) -> Column:
    return type_name(value).startswith("OBJECT")


def _is_number(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | (t == F.lit("DOUBLE")) | (t == F.lit("FLOAT"))


def whole_number(value: Column, t: Column | None = None) -> Column:
    """The number as bigint when it is a JSON number with no fraction, else null.
    ``t`` is the value's type name when already computed."""
    t = type_name(value) if t is None else t
    as_long = F.try_variant_get(value, "$", "bigint")
    as_double = F.try_variant_get(value, "$", "double")
    return F.when(_is_number(t) & (as_long.cast("double") == as_double), as_long)


def lenient_integer(value: Column, t: Column | None = None) -> Column:
    """Integer in the payload schema's lax sense, as bigint, else null.

    Accepts a JSON integer, a number with zero fraction, true or false (1, 0)
    and a string of ASCII digits with an optional sign. ``t`` is the value's
    type name when already computed.
    """
    t = type_name(value) if t is None else t
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(t == F.lit("BOOLEAN"), F.try_variant_get(value, "$", "boolean").cast("bigint"))
        .when(t == F.lit("STRING"), _digits_to_long(text))
        .otherwise(whole_number(value, t))
    )


def _digits_to_long(text: Column) -> Column:
    digits = F.when(text.rlike(r"^[+-]?[0-9]+\z"), F.regexp_replace(text, r"^\+", ""))
    return digits.try_cast("bigint")


# A JSON text's tokens: strings, numbers, and what stands between them.
_TOKENS = r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++|-'


def with_plain_numbers(text: Column) -> Column:
    """JSON text in which every number with a fraction or an exponent is
    spelled one way, whole ones as integers; strings stay as they are."""
    def plain(token: Column) -> Column:
        number = token.try_cast("double")
        whole = number.try_cast("bigint")
        return F.when(token.rlike("^-?[0-9]+[.eE]"), F.when(whole.cast("double") == number, whole.cast("string")).otherwise(
            number.cast("string"))).otherwise(token)

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(0)), plain), "")


TOKEN_KEYS = ["prompt_tokens", "completion_tokens", "total_tokens"]


def usage_counts(usage_obj: Column) -> list[Column]:
    """prompt, completion and total token counts from a parsed usage object
    (see ``json_object``; parse once into a column and pass that column).

    Each is the top-level key's value when it is an integer (zero fraction
    allowed); anything else, and any key not named exactly, gives null.
    Provider-specific names such as ``input_tokens`` are not mapped.
    """
    return [whole_number(field(usage_obj, key)).alias(key) for key in TOKEN_KEYS]
