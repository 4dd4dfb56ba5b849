"""Column expressions over parsed JSON payloads.

A payload is parsed once into ``map<string, variant>``, which keeps the
payload's key order and the JSON token of every value. The helpers here give
each top-level value its type label and its compact JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricefeed.functions.once import bound

# Options for parsing raw payload text: strict JSON only.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

# The seven type labels a top-level value can carry (the names Python gives
# the decoded JSON values).
TYPE_LABELS = ("str", "int", "float", "bool", "NoneType", "list", "dict")

# Whole numbers that may not fit 64 bits; a variant holds these like numbers with a fraction.
MANY_DIGITS = r"[0-9]{19}"
# Payloads with values whose JSON text can't be made from their variants.
UNLIKE_VARIANT = MANY_DIGITS + r"|:\s*[\[{]"

# Unicode whitespace, as trimmed around price text and blank payloads.
WHITESPACE_CLASS = r"[\s\x{1C}-\x{1F}]"


def parse_payload_map(text: Column) -> Column:
    """``map<string, variant>`` of a text that is exactly one JSON object; else null."""
    return _only_value(text, "map<string,variant>", r"\}\s*\]\s*,")


def is_one_value(text: Column) -> Column:
    """True when the text is exactly one JSON value."""
    return _only_value(text, "variant", r"\]\s*,").isNotNull()


def _only_value(text: Column, kind: str, closing: str) -> Column:
    """The text parsed as ``kind``, null if anything but white space is left over.

    The parser stops after the first value, so the text is put between an opening
    and an end mark that only a whole value lets it reach. A text that closes
    the array itself and opens another one would get there too; it can't do so
    inside an object, which is tried where the text holds such a place: a match of
    ``closing``, the end of a value of this kind and of the array around it. Most
    texts without such a place have no closing bracket at all, which is quicker to see.
    """
    framed = F.from_json(F.concat(F.lit('{"p":['), text, F.lit('],"end":1}')), f"p array<{kind}>, end int", STRICT_JSON)
    nested = F.from_json(F.concat(F.lit('{"p":{"v":'), text, F.lit('},"end":1}')), "end int", STRICT_JSON)
    whole = (framed["end"] == 1) & (F.size(framed["p"]) == 1) & (~text.contains("]") | ~text.rlike(closing) | (nested["end"] == 1))
    return F.when(whole, framed["p"][0])


def parse_payload_texts(text: Column, nested: bool = True) -> Column:
    """``map<string, string>`` of an object's values as written: numbers and nested values keep their digits.

    Null where the variants of the values tell as much, which spares most payloads a second
    parse. They don't for whole numbers beyond 64 bits and, with ``nested``, for arrays and objects.
    """
    return F.when(text.rlike(UNLIKE_VARIANT if nested else MANY_DIGITS), F.from_json(text, "map<string,string>", STRICT_JSON))


def type_label_of(value: Column, text: Column) -> Column:
    """Type label of a variant value, following its JSON token.

    ``text`` is the value as written: a number with a fraction or an exponent is
    ``float``, any other ``int``, whatever its size. Without it, ``int`` is what fits 64 bits.
    """
    return label_of_schema(F.schema_of_variant(value), text)


def label_of_schema(s: Column, text: Column) -> Column:
    """Type label from the ``schema_of_variant`` text of a value and the value as written."""
    whole = s.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    number = whole | s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT")
    fractional = F.coalesce(text.contains(".") | text.contains("e") | text.contains("E"), ~whole)
    return (
        F.when(number, F.when(fractional, F.lit("float")).otherwise(F.lit("int")))
        .when(s == "STRING", F.lit("str"))
        .when(s == "BOOLEAN", F.lit("bool"))
        .when(s == "VOID", F.lit("NoneType"))
        .when(s.startswith("ARRAY"), F.lit("list"))
        .when(s.startswith("OBJECT"), F.lit("dict"))
        .otherwise(s)
    )


def value_json_of(value: Column, label: Column, text: Column) -> Column:
    """Compact JSON text of a value; numbers keep their form at every depth (``22.0``, not ``22``).

    A float of its own comes from the variant, which holds up to 38 digits.
    """
    own = F.to_json(value)
    return (
        F.when(label.isin("int", "list", "dict"), F.coalesce(text, own))
        .when(label == "float", F.regexp_replace(own, r"^(-?\d+)$", "$1.0"))
        .otherwise(own)
    )


def field_label(field: Column) -> Column:
    """Type label of a ``struct(value, text)``, such as a field of a parsed payload."""
    return type_label_of(field["value"], field["text"])


def field_json(field: Column) -> Column:
    """Compact JSON text of a ``struct(value, text)``, for use inside lambdas."""
    label = bound(F.schema_of_variant(field["value"]), lambda schema: label_of_schema(schema, field["text"]))
    return bound(label, lambda known: value_json_of(field["value"], known, field["text"]))


def json_string(name: Column) -> Column:
    """A string as a JSON string literal, quotes included."""
    # The literal ends with a quotation mark, so only the array's own bracket is trimmed.
    return F.rtrim(F.substr(F.to_json(F.array(name)), F.lit(2)), F.lit("]"))


def object_text(entries: Column) -> Column:
    """JSON object text from an array of ``struct(field, value_json)``.

    Keys keep the array's order; values are spliced in as already-encoded JSON.
    """
    parts = F.transform(entries, lambda e: F.concat(json_string(e["field"]), F.lit(":"), e["value_json"]))
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def is_blank(text: Column) -> Column:
    """True when the text is empty after trimming Unicode whitespace."""
    return text.rlike(r"(?U)^" + WHITESPACE_CLASS + r"*$")
