"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() and str.isspace() treat as white space:
# ASCII tab, line feed, vertical tab, form feed, carriage return, the file,
# group, record and unit separators, space, next line, no-break space, ogham
# space mark, the en quad to hair space range, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's ``trim``
    removes only spaces)."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_blank(c: Column) -> Column:
    """True for NULL, empty or all-white-space text."""
    return c.isNull() | F.regexp_like(c, F.lit(f"^{WHITESPACE_CLASS}*$"))


def blank_to_null(c: Column) -> Column:
    """The text unchanged, or NULL when it is empty or all white space."""
    return F.when(~is_blank(c), c)


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def normalize_status(c: Column) -> Column:
    """Strip; anything starting with ``reject`` in any case becomes
    ``Rejected``; empty is NULL; other text keeps its case."""
    s = strip_ws(c)
    return (F.when(s.isNull() | (s == ""), F.lit(None).cast("string"))
            .when(F.lower(s).startswith("reject"), F.lit("Rejected"))
            .otherwise(s))


def normalize_flag(c: Column) -> Column:
    """Strip and lower-case; empty is NULL."""
    s = F.lower(strip_ws(c))
    return F.when(s != "", s)


def repair_key(key: Column, *parts: Column) -> Column:
    """Keep a valid key; rebuild a broken one from the parts.

    A key is broken when it is NULL, blank after stripping or contains no
    ``_``. The rebuilt key joins the stripped parts (NULL read as ``''``) with
    ``_``, collapses runs of ``_`` and strips ``_`` from both ends.
    """
    joined = F.concat_ws("_", *[F.coalesce(strip_ws(p), F.lit("")) for p in parts])
    rebuilt = F.regexp_replace(F.regexp_replace(joined, "_{2,}", "_"), "^_+|_+$", "")
    return F.when(key_is_broken(key), rebuilt).otherwise(key)


def key_is_broken(key: Column) -> Column:
    return key.isNull() | (strip_ws(key) == "") | ~key.contains("_")


def html_escape(c: Column) -> Column:
    """Escape ``& < > "`` for HTML text (``&`` first); NULL prints as ``None``."""
    s = F.coalesce(c, F.lit("None"))
    s = F.replace(s, F.lit("&"), F.lit("&amp;"))
    s = F.replace(s, F.lit("<"), F.lit("&lt;"))
    s = F.replace(s, F.lit(">"), F.lit("&gt;"))
    return F.replace(s, F.lit('"'), F.lit("&quot;"))
