"""Strict parsing of source JSON and the timestamps and numbers inside it.

Spark's parsers are lenient (a bare year is a timestamp, ``7d`` is a number, text after a JSON value
is ignored), so each function validates the format first. Malformed input becomes null.
"""

import secrets
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"

# The timestamp format that the source is expected to send.
STRICT_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\z"

# Accepted formats by type. Only the matched text is cast, so a time zone suffix is dropped.
_TYPE_PATTERNS = {
    "timestamp_ntz": rf"\A{_DATE_PATTERN}(?:\z|[T ]{_TIME_PATTERN}(?:\.\d++)?(?={_TIMEZONE_PATTERN}?\z))",
    "bigint": r"\A *+[+-]?\d++ *+\z",
    "double": r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z",
}

_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

# Spark reformats only fractions, exponents and negative zero, so most inputs need no escaping.
_REFORMATTED_NUMBER = r'"\s*:\s*(?:-0|-?\d+[.eE])'

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unreadable')"""

# Randomized so that input data cannot collide with it or spoof it. It never appears in a result.
_SENTINEL_PREFIX = f"seal_{secrets.token_hex(16)}_"


def parse_as(text: str, kind: str) -> Column:
    """Parse text as ``timestamp_ntz``, ``bigint`` or a finite ``double``; ``string`` is a no-op."""
    if kind == "string":
        return expr(text)
    value = f"try_cast(regexp_extract({text}, r'{_TYPE_PATTERNS[kind]}', 0) AS {kind})"
    if kind == "double":
        value = f"nullif(nullif({value}, double('inf')), double('-inf'))"
    return expr(value)


def json_value(text: str, kind: str, verbatim: Collection[str] = ()) -> Column:
    """Parse text as exactly one JSON value of the DDL type ``kind``, or return null if invalid.

    If all fields are strings, an unquoted number in a ``verbatim`` field keeps its original
    formatting, such as 1.50 or 1e3. This costs an extra pass over the text.
    """
    data_type = DataType.fromDDL(kind)
    value = f"read.{_SENTINEL_PREFIX}[0]"
    if verbatim:
        needs_escape = f"{text} RLIKE r'{_REFORMATTED_NUMBER}'"
        number_pattern = rf'("(?:{"|".join(verbatim)})"\s*:\s*)({_JSON_NUMBER})'
        text = f"""if({needs_escape}, regexp_replace({text}, r'{number_pattern}', '$1"{_SENTINEL_PREFIX}$2"'), {text})"""
        value = f"if({needs_escape}, {_restore_numbers(value, data_type)}, {value})"
    # The sentinel parses as the second and last element only if the text is one complete value.
    sentinel = _sentinel(data_type)
    envelope = f"""from_json(
        concat('{{"{_SENTINEL_PREFIX}":[', {text}, ',{sentinel}]}}'),
        '{_SENTINEL_PREFIX} array<{kind}>, unreadable string',
        {_STRICT_JSON_OPTIONS})"""
    is_valid = f"""read.unreadable IS NULL AND size(read.{_SENTINEL_PREFIX}) = 2
        AND to_json(get(read.{_SENTINEL_PREFIX}, 1), map('ignoreNullFields', 'true')) = '{sentinel}'"""
    # Pass the envelope through a single-element array to avoid parsing it once per reference.
    return expr(
        f"transform(array({envelope}), read -> if({is_valid}, {value}, NULL))[0]"
    )


def _sentinel(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"[{_sentinel(data_type.elementType)}]"
    if isinstance(data_type, MapType):
        return f'{{"{_SENTINEL_PREFIX}":{_sentinel(data_type.valueType)}}}'
    if isinstance(data_type, StructType):
        return f'{{"{data_type[0].name}":{_sentinel(data_type[0].dataType)}}}'
    return (
        f'"{_SENTINEL_PREFIX}"'
        if isinstance(data_type, StringType)
        else str(secrets.randbits(31))
    )


def _restore_numbers(value: str, data_type: DataType) -> str:
    """Strip the sentinel prefix from escaped numbers, and unquote those inside nested JSON."""
    if isinstance(data_type, ArrayType):
        return f"transform({value}, each -> {_restore_numbers('each', data_type.elementType)})"
    if isinstance(data_type, MapType):
        restored = _restore_numbers("held", data_type.valueType)
        return f"transform_values({value}, (name, held) -> {restored})"
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"{_restore_numbers(f'{value}.{field.name}', field.dataType)} AS {field.name}"
            for field in data_type
        )
        return f"if({value} IS NULL, NULL, struct({fields}))"
    return (
        f"""regexp_replace({value}, r'"?{_SENTINEL_PREFIX}({_JSON_NUMBER})"?', '$1')"""
    )
