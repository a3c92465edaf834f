"""JSON helpers: values as they were written, values with content, ASCII bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A noncharacter, put before numbers, true and false when they are turned into strings.
MARK = "\uffff"
# From the end of the last match: anything but literals, with whole strings, then a literal.
NEXT_LITERAL = (r'\G((?:[^"\dtf-]++|"(?:[^"\\]++|\\.)*+")*+)'
                r'(-?\d[\d.eE+-]*+|true|false)')
# Put at the start of strings that begin with a bracket, plain or escaped, so that they
# can't be taken for containers once they are parsed.
STRING_MARK = "\ufffe"
BRACKET = r"(?:[\[{]|\\u00[57][bB])"
NEXT_BRACKET_STRING = (rf'\G((?:[^"]++|"(?!{BRACKET})(?:[^"\\]++|\\.)*+")*+)'
                       rf'"({BRACKET}(?:[^"\\]++|\\.)*+")')
EMPTY_VALUE = rf"^({MARK}(false|-?0+(\.0*)?([eE].*)?)|\{{\s*\}}|\[\s*\]|)$"


def mark_literals(text: Column) -> Column:
    """JSON text with numbers, true and false as marked strings, so that parsing
    into text columns keeps their digits and tells them from strings. Strings that could be
    taken for objects or arrays are marked as well."""
    literals = F.regexp_replace(text, NEXT_LITERAL, f'$1"{MARK}$2"')
    return F.regexp_replace(literals, NEXT_BRACKET_STRING, f'$1"{STRING_MARK}$2')


def unmark(text: Column) -> Column:
    """Undo ``mark_literals``, in whole JSON texts and in single parsed values."""
    literals = F.regexp_replace(text, f'"{MARK}([^"]*+)"', "$1")
    return F.translate(literals, MARK + STRING_MARK, "")


# Parse as the JSON standard says, without Spark's single-quoted strings.
STRICT = {"allowSingleQuotes": "false"}


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value. Parsers stop after the first value, so it
    is read inside an array and inside an object: text after it breaks one of them."""
    return ((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
            & (F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))) == 1))


def value_text(value: Column) -> Column:
    """Text of a value parsed from marked JSON: strings by content, numbers as
    written, ``True`` and ``False``, containers as JSON."""
    return (F.when(value == MARK + "true", "True").when(value == MARK + "false", "False")
            .otherwise(unmark(value)))


def has_content(value: Column) -> Column:
    """Whether a value parsed from marked JSON is neither null, false, zero nor
    empty."""
    return value.isNotNull() & ~value.rlike(EMPTY_VALUE)


def first_with_content(*values: Column) -> Column:
    return F.get(F.filter(F.array(*values), has_content), 0)


def object_elements(marked: Column) -> Column:
    """Elements of a parsed array of marked JSON texts, with NULL in place of
    those that are not objects."""
    return F.transform(marked, lambda e: F.when(e.startswith("{"), unmark(e)))


def ascii_json(text: Column) -> Column:
    r"""Escape every non-ASCII character of JSON text as ``\uXXXX`` (UTF-16
    surrogate pairs above U+FFFF), as Python's ``json.dumps`` does.

    The text is taken apart into UTF-16 code units (hex of its UTF-16BE
    bytes), so characters outside the basic plane become their two surrogate
    escapes without any arithmetic.
    """
    units = F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit("(.{4})"), 1)

    def esc(unit):
        return F.when(F.conv(unit, 16, 10).cast("int") < 128,
                      F.decode(F.unhex(unit), "UTF-16BE")) \
            .otherwise(F.concat(F.lit("\\u"), F.lower(unit)))

    return F.when(text.rlike("[^\\x00-\\x7F]"),
                  F.array_join(F.transform(units, esc), "")).otherwise(text)
