"""Column expressions that shred captured event documents.

Every captured event is one ``<event name= timestamp=>`` document whose
``data`` and ``action`` children carry a ``name`` attribute, a ``type`` child
and a ``value`` child (plus an optional ``text`` child for data). The document
is parsed once per row with ``from_xml``; nested documents (a T-SQL stack, a
deadlock report) come back as their own XML text and are parsed again only by
the jobs that need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control character U+0003 occurs in captured text and makes the document
# invalid XML; it is replaced by '?' before parsing.
INVALID_CHAR = "\u0003"

EVENT_SCHEMA = (
    "_name STRING, _timestamp STRING, "
    "data ARRAY<STRUCT<_name: STRING, type: STRUCT<_name: STRING>, value: STRING, text: STRING>>, "
    "action ARRAY<STRUCT<_name: STRING, type: STRUCT<_name: STRING>, value: STRING>>, "
    "_corrupt_record STRING"
)

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

# Root element check: an optional XML declaration, then <event ...>.
_EVENT_ROOT = r"^\s*(<\?xml[^>]*\?>\s*)?<event[\s>/]"


def clean_event_text(col: Column) -> Column:
    """Replace the invalid control character U+0003 by '?'."""
    return F.regexp_replace(col, INVALID_CHAR, "?")


def parse_event(col: Column) -> Column:
    """Parse cleaned event text into a struct (NULL fields when it does not parse)."""
    return F.from_xml(col, EVENT_SCHEMA, XML_OPTIONS)


def parse_once(df: DataFrame, text: Column, schema: str, options: dict, alias: str) -> DataFrame:
    """Add the parsed document as column ``alias``, evaluated exactly once per row.

    Filters and projections on the parsed fields would otherwise be rewritten
    by the optimizer to repeat the parse; a one-element generator keeps a
    single parse per row.
    """
    return df.select("*", F.explode(F.array(F.from_xml(text, schema, options))).alias(alias))


def parse_ok(raw_text: Column, parsed: Column) -> Column:
    """True when the text parsed and its root element is ``event``."""
    return (
        parsed.isNotNull()
        & parsed["_corrupt_record"].isNull()
        & parsed["_name"].isNotNull()
        & F.coalesce(raw_text.rlike(_EVENT_ROOT), F.lit(False))
    )


def _plain_entries(entries: Column) -> Column:
    """Entries with a name whose value is text, not a nested document."""
    return F.filter(
        entries,
        lambda e: e["_name"].isNotNull() & ~F.coalesce(e["type"]["_name"] == "xml", F.lit(False)),
    )


def first_value_map(entries: Column, value_field: str = "value", skip_null_values: bool = False) -> Column:
    """Map name -> value over plain entries, a repeated name keeping its first value."""
    plain = _plain_entries(entries)
    if skip_null_values:
        plain = F.filter(plain, lambda e: e[value_field].isNotNull())
    names = F.transform(plain, lambda e: e["_name"])
    firsts = F.filter(plain, lambda e, i: F.array_position(names, e["_name"]) == i + 1)
    return F.map_from_entries(
        F.transform(firsts, lambda e: F.struct(e["_name"].alias("key"), e[value_field].alias("value")))
    )


def entry_value(entries: Column, name: str) -> Column:
    """Value of the first entry called ``name`` (nested documents included), else NULL."""
    matches = F.filter(entries, lambda e: e["_name"] == F.lit(name))
    return F.try_element_at(matches, F.lit(1))["value"]


def entry_text(entries: Column, name: str) -> Column:
    """Text child of the first data entry called ``name``, else NULL."""
    matches = F.filter(entries, lambda e: e["_name"] == F.lit(name))
    return F.try_element_at(matches, F.lit(1))["text"]


def as_long(col: Column) -> Column:
    """Integer value of a text field; NULL when missing or not an integer."""
    return col.try_cast("bigint")


def event_timestamp(col: Column) -> Column:
    """Event timestamp attribute (ISO-8601, UTC) as TIMESTAMP; NULL when unreadable."""
    return F.try_to_timestamp(col)


def first_tag(xml_text: Column, tag: str) -> Column:
    """The first start tag ``<tag ...>`` in a serialized document, '' if none."""
    return F.regexp_extract(xml_text, rf"<{tag}(\s[^>]*)?/?>", 0)


def attribute(tag_text: Column, name: str) -> Column:
    """Value of attribute ``name`` in one start tag; NULL when absent."""
    value = F.regexp_extract(tag_text, rf'\s{name}="([^"]*)"', 1)
    present = tag_text.rlike(rf'\s{name}="')
    return F.when(present, unescape(value))


def unescape(col: Column) -> Column:
    """Decode the five predefined XML entities."""
    out = col
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        out = F.replace(out, F.lit(ent), F.lit(ch))
    return out
