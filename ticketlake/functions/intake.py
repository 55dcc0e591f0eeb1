"""Column expressions that read intake lines.

An intake line is one JSON object holding a ticket's state. Fields are read
as text first (a quoted ``"2021"`` and a bare ``2021`` are the same year) and
only then cast, so one odd writer cannot break the whole file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.schema import INTAKE_EXTENSIONS, RAW_FIELDS, RAW_TEXT_SCHEMA
from ticketlake.functions.time import col

# Words accepted for a true or false flag, compared trimmed and in any case.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

_BLANK_PATTERN = r"^\s*$"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def is_intake_file(source_file: Column | str) -> Column:
    """The load reads ``.jsonl`` and ``.json`` files only (case-sensitive)."""
    c = col(source_file)
    cond = None
    for ext in INTAKE_EXTENSIONS:
        term = c.endswith(ext)
        cond = term if cond is None else cond | term
    return cond


def is_blank(line: Column | str) -> Column:
    """Empty or white space only."""
    return col(line).rlike(_BLANK_PATTERN)


# A ticket key with a number after it, and all before it. Strings are taken whole, so that nothing inside them counts.
_KEY = r'"(?:' + "|".join(RAW_FIELDS) + r')"\s*+:\s*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_KEY_WITH_NUMBER = rf'(?s)\G((?:[^"]|(?!{_KEY}-?[0-9])"(?:[^"\\]|\\.)*+")*+{_KEY})({_NUMBER})(?=[\s,}}])'
# Numbers that the parser would write in another way: with a fraction or an exponent, or a negative zero.
_REWRITTEN_NUMBER = r":\s*-?([0-9]+[.eE]|0\b(?<=-0))"


def _numbers_as_text(line: Column | str) -> Column:
    """The line with quotes around numbers of ticket keys, so that they keep their digits."""
    return F.when(col(line).rlike(_REWRITTEN_NUMBER), F.regexp_replace(col(line), _KEY_WITH_NUMBER, '$1"$2"')).otherwise(col(line))


# The JSON grammar without the extensions that Spark's reader accepts.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _one_object(line: Column | str, fields: Callable[[Column, Column], Column]) -> Column:
    """``fields`` of the line's parsed element ``x`` when the line is one JSON object.

    The line is read as the first of two elements of a list. Anything before,
    between or after objects then breaks the list or changes its length.
    """
    listed = F.from_json(F.concat(F.lit("["), col(line), F.lit(",null]")), T.ArrayType(RAW_TEXT_SCHEMA), _STRICT_JSON)
    return F.transform(F.array(listed), lambda x: fields(x, F.coalesce(
        (F.size(x) == 2) & F.get(x, F.lit(0)).isNotNull() & F.get(x, F.lit(1)).isNull(), F.lit(False))))


def parse_json_fields(line: Column | str) -> Column:
    """List of one struct: the fifteen ticket keys as text and ``is_object``.

    A JSON string gives its decoded value, a number or boolean its JSON text,
    a missing key or null gives null. ``is_object`` is false, and all keys are
    null, when the line is not exactly one JSON object.
    """
    return _one_object(_numbers_as_text(line), lambda x, ok: F.struct(
        *(F.when(ok, F.get(x, F.lit(0))[f]).alias(f) for f in RAW_TEXT_SCHEMA.names), ok.alias("is_object")))


def json_keys(line: Column | str) -> Column:
    """List of one struct with the line's top-level ``keys``, null when it is not one JSON object."""
    return _one_object(line, lambda x, ok: F.struct(
        F.when(ok, F.array_distinct(F.coalesce(F.json_object_keys(col(line)), F.array().cast("array<string>")))).alias("keys")))


def text_to_int(text: Column | str) -> Column:
    """Trimmed text of an optional sign and digits becomes an int, else null."""
    t = F.trim(col(text))
    return F.when(t.rlike(_INTEGER_PATTERN), t.try_cast("int"))


def is_integer_text(text: Column | str) -> Column:
    return F.trim(col(text)).rlike(_INTEGER_PATTERN)


def text_to_bool(text: Column | str) -> Column:
    """Boolean words, trimmed and in any case; anything else gives null."""
    t = F.lower(F.trim(col(text)))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def is_bool_text(text: Column | str) -> Column:
    return F.lower(F.trim(col(text))).isin(*(TRUE_WORDS + FALSE_WORDS))
