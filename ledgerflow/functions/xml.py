"""Column-level helpers over XML text and over structs produced by ``from_xml``.

Documents are parsed once with :func:`pyspark.sql.functions.from_xml` into a
schema where every element is declared as an array. That keeps the first of
repeated tags (a scalar field would keep the last) and separates an absent
tag (NULL array) from an empty one (empty array).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
VALUE = "_VALUE"

# Name of the root element, when the text starts with an element (white space allowed).
# An XML declaration may stand before it.
PROLOG = r"^\s*(?:<\?xml[^>]*\?>\s*)?"
ROOT_TAG_PATTERN = PROLOG + r"<([A-Za-z_][A-Za-z0-9_.:-]*)"
# A document that is one self-closing element.
SELF_CLOSED_PATTERN = PROLOG + r"<[A-Za-z_][A-Za-z0-9_.:-]*(\s[^<>]*)?/>\s*$"

# A document that ends with the closing tag of its root element, which occurs only there.
CLOSED_AT_END_PATTERN = (PROLOG + r"<([A-Za-z_][A-Za-z0-9_.:-]*+)"
                         r"(?:[^<]++|<(?!/\1\s*>))*+</\1\s*>\s*\z")

FROM_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def first_text_sql(arr: str) -> str:
    """SQL text of the first element of a parsed tag array: NULL if absent, '' if empty."""
    return (f"CASE WHEN {arr} IS NULL THEN CAST(NULL AS STRING) WHEN size({arr}) = 0 THEN '' "
            f"ELSE CAST(get({arr}, 0) AS STRING) END")


def path_node_sql(node: str, path: Sequence[str]) -> str:
    """SQL text of the first element at ``a/b`` below ``node``."""
    cur = node
    for step in path:
        cur = f"get({cur}.{_q(step)}, 0)"
    return cur


def path_text_sql(node: str, path: Sequence[str]) -> str:
    """SQL text of the trimmed text at ``a/b/c`` below ``node``, first match at each step."""
    return first_text_sql(f"{path_node_sql(node, path[:-1])}.{_q(path[-1])}"
                          if len(path) > 1 else f"{node}.{_q(path[0])}")


def path_text(node: str, path: Sequence[str]) -> Column:
    """Trimmed text at ``a/b/c`` below the struct column ``node``."""
    return F.expr(path_text_sql(_q(node), path))


def path_node(node: str, path: Sequence[str]) -> Column:
    """First element at ``a/b`` below the struct column ``node``, NULL if any step is absent."""
    return F.expr(path_node_sql(_q(node), path))


def attribute(node: str, path: Sequence[str], attr: str) -> Column:
    """Attribute ``attr`` of the first element at ``path``, e.g. ``UnitPrice/@currency``."""
    return F.expr(f"{path_node_sql(_q(node), path)}.{_q('_' + attr)}")


def element_value(node: str, path: Sequence[str]) -> Column:
    """Text of the first element at ``path`` when that element may carry attributes."""
    return F.expr(f"{path_node_sql(_q(node), path)}.{_q(VALUE)}")


def layout_fallback(record: str, root: str, path: Sequence[str],
                    root_first: bool = False) -> Column:
    """Text at ``path`` in the record, else in the document root (or the reverse)."""
    a, b = path_text_sql(_q(record), path), path_text_sql(_q(root), path)
    first_sql, second_sql = (b, a) if root_first else (a, b)
    return F.expr(f"coalesce({first_sql}, {second_sql})")


def tag_alias(node_paths: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """First non-NULL text among several (node, path) pairs; accepts misspelt tags."""
    parts = ", ".join(path_text_sql(_q(n), p) for n, p in node_paths)
    return F.expr(f"coalesce({parts})")


def root_tag(src: Column) -> Column:
    """Name of the root element, '' when the text does not start with an element."""
    return F.regexp_extract(src, ROOT_TAG_PATTERN, 1)


def is_single_element(src: Column, parsed: Column) -> Column:
    """True when ``src`` is exactly one well-formed element.

    White space around it and an XML declaration before it are allowed.

    ``from_xml`` rejects malformed markup and leading text but ignores anything
    after the root closes, so the text must also end with the root's own closing
    tag, and that closing tag must occur only there.
    """
    return parsed.getField(CORRUPT).isNull() & (src.rlike(CLOSED_AT_END_PATTERN) | src.rlike(SELF_CLOSED_PATTERN))


# Comments, CDATA sections, instructions and tags, whose attributes may hold '>'.
MARKUP_PATTERN = (r"<!--[\s\S]*?-->|<!\[CDATA\[[\s\S]*?\]\]>|<\?[\s\S]*?\?>|"
                  r"</?[A-Za-z_](?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+>")


def root_children(src: Column) -> Column:
    """Tags of the root's direct children in document order, at any depth of the document.

    One pass over the document's markup that keeps count of the open elements. Only for
    well-formed documents.
    """
    tags = F.filter(F.regexp_extract_all(src, F.lit(MARKUP_PATTERN), 0), lambda t: ~t.rlike("^<[!?]"))
    start = F.struct(F.lit(0).alias("depth"), F.array().cast("array<string>").alias("found"))

    def step(state: Column, tag: Column) -> Column:
        closing = tag.startswith("</")
        child = ~closing & (state["depth"] == 1)
        name = F.regexp_extract(tag, r"^<([^\s/>]+)", 1)
        return F.struct(
            (state["depth"] + F.when(closing, -1).when(tag.endswith("/>"), 0).otherwise(1)).alias("depth"),
            F.when(child, F.concat(state["found"], F.array(name))).otherwise(state["found"]).alias("found"))

    return F.aggregate(tags, start, step, lambda state: state["found"])
