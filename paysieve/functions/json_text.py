"""JSON parsing and serialization for payment and alert payloads.

When parsed as strings, the JSON values ``12`` and ``"12"`` are indistinguishable, and ``1.50``
becomes ``1.5``. Where that matters, every string in the message is first prefixed with a type
marker, and every number is converted to a string with a different marker. The resulting tokens
preserve both the JSON type and the original literal.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.schemas import STRING, schema

CORRUPT_RECORD_COLUMN = "_rejected"

_MARK, _NUMBER_MARK = "s", "n"
_QUOTED = r"""(?s)(")((?:[^"\\]++|\\.)*+"?)|(')((?:[^'\\]++|\\.)*+'?)"""
_ANY_STRING = r""""(?:[^"\\]++|\\.)*+"?|'(?:[^'\\]++|\\.)*+'?"""
_FINITE = r"(-?)(0|[1-9]\d*+)(?:\.(\d++))?(?:[eE]([+-]?\d++))?"
_NOT_FINITE = "NaN|-?Infinity"
# An invalid numeric literal such as +INF truncates the text, which then fails to parse.
_NEXT_NUMBER = rf"""(?s)\G((?:{_ANY_STRING}|[^"'\dNI+-]++)*+)(?:({_FINITE}|{_NOT_FINITE})(?=\s*+[,}}\]])|.+)"""
_NESTED_TOKEN = rf'(?s)"{_NUMBER_MARK}([^"]*+)"|("){_MARK}((?:[^"\\]++|\\.)*+")'
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_NUMBER = r"-?(?:0|[1-9]\d{0,99})(?:\.\d{1,99})?(?:[eE][+-]?\d{1,3})?(?=\s*+[,}])"
_NAME = rf'\s*+[{{,]\s*+"{_STRING_BODY}"\s*+:\s*+'
# Each match is anchored to the end of the previous one, so none can start inside a string.
_NEXT_PLAIN_VALUE = (
    rf'\G((?:{_NAME}(?:null|true|false))*+{_NAME})(?:("){_STRING_BODY}"|{_NUMBER})'
)
_TYPE_BY_FIRST_CHARACTER = {
    _MARK: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def to_json_object(*columns: Column | str) -> Column:
    """Serialize columns as a single-line ASCII JSON object, including null fields."""
    options = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}
    return F.to_json(F.struct(*columns), options)


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_json_object(text: Column, object_schema: StructType) -> Column:
    """Parse ``object_schema`` fields, setting ``CORRUPT_RECORD_COLUMN`` on syntax or type errors."""
    return F.from_json(
        text,
        schema(object_schema, **{CORRUPT_RECORD_COLUMN: STRING}),
        {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN},
    )


def starts_with_object(text: Column) -> Column:
    """Check whether ``text`` starts with a complete JSON object; never null."""
    no_parse_error = F.struct(F.lit(None).cast(STRING).alias(CORRUPT_RECORD_COLUMN))
    return parse_last_tokens(text, []).eqNullSafe(no_parse_error)


def _mark_tokens(text: Column) -> Column:
    marked = F.regexp_replace(text, _QUOTED, f"$1$3{_MARK}$2$4")
    return F.regexp_replace(marked, _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"')


def parse_last_tokens(text: Column, names: Sequence[str]) -> Column:
    """Return a struct with the token of each named field, using the last value of duplicate keys.

    The struct also has ``CORRUPT_RECORD_COLUMN``, which is set on a syntax error.
    """
    tokens = parse_json_object(
        _mark_tokens(text), schema(**{_MARK + name: STRING for name in names})
    )
    return tokens.cast(schema(**dict.fromkeys([*names, CORRUPT_RECORD_COLUMN], STRING)))


def may_be_reserialized(text: Column) -> Column:
    """Check whether a string from ``parse_json_object`` may be a value that Spark reserialized."""
    return text.rlike(r'^(?:["{\[]|0\z|-?\d++\.\d++(?:E-?\d++)?\z)')


def token_text(token: Column) -> Column:
    """Return a string's content, or any other value's JSON with its numeric literals intact."""
    is_scalar = token.startswith(_MARK) | token.startswith(_NUMBER_MARK)
    nested_json = F.regexp_replace(token, _NESTED_TOKEN, "$1$2$3")
    return F.when(is_scalar, F.substr(token, F.lit(2))).otherwise(nested_json)


def token_number(token: Column, lenient: bool = False) -> Column:
    """Extract a numeric literal. NaN and infinities may be quoted; if ``lenient``, any number."""
    quoted_pattern = f"{_NOT_FINITE}|{_FINITE}" if lenient else _NOT_FINITE
    is_number = token.rlike(rf"^(?:{_NUMBER_MARK}|{_MARK}(?:{quoted_pattern})\z)")
    return F.when(is_number, F.substr(token, F.lit(2)))


def token_integer(token: Column, lenient: bool = False) -> Column:
    """Extract an integer's digits. If ``lenient``, accept any whole number, e.g. "12" or 1.2e1."""
    if not lenient:
        return F.when(
            token.rlike(rf"^{_NUMBER_MARK}-?\d++\z"), F.substr(token, F.lit(2))
        )
    pattern = rf"^[{_MARK}{_NUMBER_MARK}]{_FINITE}\z"
    sign, int_part, fraction, exponent = (
        F.regexp_extract(token, pattern, n) for n in range(1, 5)
    )
    # Use string operations, since both double and decimal could lose digits of the input.
    significand = F.rtrim(F.concat(int_part, fraction), F.lit("0"))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    num_zeros = F.length(int_part) + shift - F.length(significand)
    digits = F.concat(sign, significand, F.repeat(F.lit("0"), num_zeros.cast("int")))
    return F.when((int_part != "") & (significand == ""), "0").when(
        num_zeros.between(0, 19), digits
    )


def outline(text: Column) -> Column:
    """Replace string values with "0" and numbers with 0, so messages of one structure are equal.

    Replacement stops at the first member that is nested or not strict JSON. Field names, field
    types and whether the text can be parsed are therefore preserved.
    """
    return F.regexp_replace(text, _NEXT_PLAIN_VALUE, r"$1$2\0$2")


def member_tokens(text: Column) -> Column:
    """Parse an object's top-level members into a token map, as input for ``member_types``."""
    return F.from_json(_mark_tokens(text), "map<string, string>")


def member_types(members: Column) -> Column:
    """Convert ``member_tokens`` to an array of (field_name, json_type); the last duplicate wins."""
    names = F.map_keys(members)
    tokens = F.map_values(members)
    distinct_names = F.array_distinct(names)

    def get_last_token(name: Column) -> Column:
        return F.element_at(
            tokens, -F.array_position(F.reverse(names), name).cast("int")
        )

    has_duplicates = F.size(distinct_names) < F.size(names)
    last_tokens = F.when(
        has_duplicates, F.transform(distinct_names, get_last_token)
    ).otherwise(tokens)
    return F.zip_with(
        distinct_names,
        last_tokens,
        lambda name, token: F.struct(
            F.substr(name, F.lit(2)).alias("field_name"),
            _json_type(token).alias("json_type"),
        ),
    )


def _json_type(token: Column) -> Column:
    json_type = F.when(token.isNull(), "null")
    for prefix, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(token.startswith(prefix), type_name)
    return json_type.otherwise("number")
