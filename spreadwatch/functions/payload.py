"""Reading members of a JSON payload held as text.

Payloads are parsed once into a VARIANT, which yields NULL both for broken text
and for an object that repeats a member name. The second case is told apart,
only for rows that failed, with ``json_object_keys``, which still lists repeated
names. Spark's JSON functions stop after the first value of a text; ``parse`` and
``complete`` therefore read it between brackets with a closing mark after it,
which is only found in second place if the text is one whole value. The mark is
the text's own hash, which no text holds by chance.

A numeric member may arrive as a JSON number (exponent allowed) or as a JSON
string; both are read as ``decimal(28,12)``. ``"NaN"``, ``""``, booleans,
arrays and objects are not finite decimals.

Parsing and member extraction each happen once per row: ``with_parsed`` and
``with_members`` emit their values through a one-element generator, so the
validation rules that follow read plain columns. Through an ordinary
projection the optimizer would copy the parse into every predicate it pushes
down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(28,12)"
# Longest symbol the price table accepts.
MAX_SYMBOL_LENGTH = 20

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "STRING")


def _mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _marked(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit('\n,"'), _mark(text), F.lit('"]'))


def parse(text: Column) -> Column:
    """The VARIANT of a text that is one whole JSON value, else NULL."""
    whole = lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == _mark(text), F.try_variant_get(v, "$[0]", "variant"))
    return F.transform(F.array(F.try_parse_json(_marked(text))), whole)[0]


def complete(text: Column) -> Column:
    """The text itself if it is one whole JSON value, repeated members included, else NULL."""
    parts = F.from_json(_marked(text), "array<string>", {"allowSingleQuotes": "false"})
    return F.when((F.size(parts) == F.lit(2)) & (F.get(parts, F.lit(1)) == _mark(text)), text)


def member_types(text: Column) -> Column:
    """Distinct ``path`` and ``json_type`` of a payload (``$``) and, if it is an object, of its members
    (``$.name``). A text that is not one whole JSON value has only ``$`` of type ``invalid``.

    JSON functions return strings without their quotes. So every string, names too, first gets an ``s``
    in front, which no other value starts with. A map keeps names that an object repeats.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    entry = lambda path, kind: F.struct(path.alias("path"), kind.alias("json_type"))
    tagged = F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+")', '"s$1')
    parts = F.from_json(F.concat(F.lit("["), tagged, F.lit('\n,"'), _mark(text), F.lit('"]')), "array<string>", strict)

    def kind(value: Column) -> Column:
        first = F.left(value, F.lit(1))
        named = {"{": "object", "[": "array", "s": "string", "t": "boolean", "f": "boolean"}
        known = F.when(value.isNull(), "null")
        for letter, name in named.items():
            known = known.when(first == letter, name)
        return known.otherwise("number")

    def types(parts: Column) -> Column:
        whole = F.coalesce((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == _mark(text)), F.lit(False))
        value = F.get(parts, F.lit(0))
        members = F.map_entries(F.from_json(F.when(value.startswith("{"), value), "map<string,string>", strict))
        named = F.transform(members, lambda m: entry(F.concat(F.lit("$."), F.substr(m["key"], F.lit(2))), kind(m["value"])))
        itself = F.array(entry(F.lit("$"), F.when(whole, kind(value)).otherwise("invalid")))
        return F.when(whole & named.isNotNull(), F.concat(itself, F.array_distinct(named))).otherwise(itself)

    return F.transform(F.array(parts), types)[0]


def with_parsed(df: DataFrame, text_col: str, out: str = "_v") -> DataFrame:
    """Add the parsed VARIANT of ``text_col`` as column ``out``, parsed once."""
    return df.select("*", F.explode(F.array(parse(F.col(text_col)))).alias(out))


def _looks_like_object(text: Column) -> Column:
    return text.rlike(r"^\s*\{")


def is_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is a JSON object, even one with repeated members."""
    return F.when(parsed.isNotNull(), _looks_like_object(text)).otherwise(
        F.coalesce(F.json_object_keys(complete(text)).isNotNull(), F.lit(False))
    )


def _path(name: str) -> str:
    return f"$.{name}"


def _type_col(name: str) -> str:
    return f"_m_{name}_t"


def _value_col(name: str) -> str:
    return f"_m_{name}_x"


def with_members(
    df: DataFrame,
    parsed: str = "_v",
    text: str | None = None,
    strings: tuple[str, ...] = (),
    numbers: tuple[str, ...] = (),
    integers: tuple[str, ...] = (),
    number_type: str = PRICE_TYPE,
) -> DataFrame:
    """Extract payload members once each into helper columns.

    For every member the JSON type (``schema_of_variant``; NULL when absent,
    ``VOID`` for JSON null) and its value (as string, decimal, or a wide
    decimal for integers) are kept. When ``text`` is given, ``_m_is_object``
    tells whether the text is a JSON object (repeated members included).
    Read the results with ``string_value``, ``number_value``, ``is_present``,
    ``bad_number`` and ``integer_value``.
    """
    v = F.col(parsed)
    fields = []
    if text is not None:
        fields.append(is_object(F.col(text), v).alias("_m_is_object"))
    for names, type_name in ((strings, "string"), (numbers, number_type), (integers, "decimal(38,9)")):
        for name in names:
            kind = F.schema_of_variant(F.try_variant_get(v, _path(name), "variant"))
            value = F.try_variant_get(v, _path(name), type_name)
            if text is not None and type_name == "string":
                # An object that repeats some other member does not parse as a
                # VARIANT; its string members are still read from the text.
                t = F.col(text)
                fallback = v.isNull() & t.rlike(r'"' + name + r'"\s*:\s*"')
                kind = F.when(v.isNotNull(), kind).when(fallback, F.lit("STRING"))
                value = F.when(v.isNotNull(), value).when(fallback, F.get_json_object(t, _path(name)))
            fields.append(kind.alias(_type_col(name)))
            fields.append(value.alias(_value_col(name)))
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def member_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("_m_")]


def is_present(name: str) -> Column:
    """The member exists and is not JSON null."""
    t = F.col(_type_col(name))
    return t.isNotNull() & (t != F.lit("VOID"))


def string_value(name: str) -> Column:
    """The member if it is a JSON string, else NULL."""
    return F.when(F.col(_type_col(name)) == F.lit("STRING"), F.col(_value_col(name)))


def _is_numeric_or_text(name: str) -> Column:
    t = F.col(_type_col(name))
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def number_value(name: str) -> Column:
    """The member as an exact decimal; NULL when absent, null or not numeric."""
    return F.when(_is_numeric_or_text(name), F.col(_value_col(name)))


def bad_number(name: str) -> Column:
    """Present and non-null, but not a finite decimal."""
    return is_present(name) & number_value(name).isNull()


def integer_value(name: str) -> Column:
    """The member as a bigint when it is a whole number (string or number)."""
    d = number_value(name)
    return F.when(d == F.floor(d), d.try_cast("bigint"))
