"""Parsing list-valued text columns such as ``['id1', 'id2']``.

Two parsers exist on purpose:

* ``credit_pieces`` follows the loader's historic rule for id lists: delete
  every single quote, bracket and space, then split on commas.  Empty pieces
  are kept, so ``[]`` yields one empty credit, and a NULL list yields NULL.
  This suits ids but would corrupt free text (``hip hop`` -> ``hiphop``).
* ``quoted_items`` reads a list of single- or double-quoted items exactly, for
  genre and name lists, and yields NULL for text not of that form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the id-list rule deletes before splitting: quote, brackets, space.
ID_LIST_DELETED = "'[] "

# Repeats are possessive: the matcher then needs no stack for long texts and lists.
_ITEM = r"""(?:'[^']*+'|"[^"]*+")"""


def _bracketed(item: str) -> str:
    """Pattern of a list: items between brackets, separated by commas."""
    return r"\[\s*+(?:" + item + r"(?:\s*+,\s*+" + item + r")*+)?+\s*+\]"


_QUOTED_LIST = "^" + _bracketed(_ITEM) + r"\z"
_JSON_STRINGS = r"^\s*+" + _bracketed(r'"[^"\\]*+(?:\\.[^"\\]*+)*+"') + r"\s*+\z"


def credit_pieces(list_text: Column) -> Column:
    """Array of credit pieces of an id list text; NULL for a NULL list."""
    return F.split(F.translate(list_text, ID_LIST_DELETED, ""), ",", -1)


def quoted_items(list_text: Column) -> Column:
    """Items of a quoted list text, in order, quotes removed; NULL if malformed.

    ``['pop', 'hip hop']`` -> ``[pop, hip hop]``; ``["children's music"]`` ->
    ``[children's music]``; ``[]`` -> ``[]``.  Item text is kept exactly.
    """
    raw = F.regexp_extract_all(list_text, F.lit(_ITEM), 0)
    items = F.transform(raw, lambda x: F.substring(x, 2, F.length(x) - 2))
    return F.when(list_text.rlike(_QUOTED_LIST), items)


def distinct_items(arr: Column) -> Column:
    """Array without repeats, keeping each element's first position."""
    return F.array_distinct(arr)


def json_string_array(text: Column) -> Column:
    """Parse JSON array-of-strings text; NULL unless it is exactly that.

    ``from_json`` accepts an array whose elements are numbers or objects by
    turning them into strings, so the text is also checked to hold only string
    literals between the brackets.
    """
    parsed = F.from_json(text, "array<string>", {"mode": "PERMISSIVE"})
    return F.when(text.rlike(_JSON_STRINGS) & parsed.isNotNull() & F.forall(parsed, lambda x: x.isNotNull()), parsed)
