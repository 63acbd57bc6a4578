"""Take a person's id, names and email out of stored transaction documents, whose other text stays as it was."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.xml import MARKUP_PATTERN
from ledgerflow.operators.xml import RECORD_TAGS, WRAPPER_ROOT

# What identifies a person below an element or object named Customer; upper and lower case count alike.
OWNER = "customer"
PERSONAL = ("customerid", "name", "email")

_MARKUP = re.compile(MARKUP_PATTERN)
_JSON_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+"|[{}\[\],:]|[^\s{}\[\],:"]++')


def xml_elements(text: str) -> Iterator[tuple[tuple[str, ...], int, int]]:
    """Path, start and end of every element of a well-formed document, inner ones first."""
    opened: list[tuple[str, int]] = []
    for found in _MARKUP.finditer(text):
        tag = found[0]
        if tag[1] in "!?":
            continue
        if tag[1] != "/":
            opened.append((re.match(r"<([^\s/>]+)", tag)[1], found.start()))
        if tag[1] == "/" or tag.endswith("/>"):
            yield tuple(name for name, _ in opened), opened[-1][1], found.end()
            opened.pop()


def json_values(text: str) -> Iterator[tuple[tuple[str | None, ...], int, int]]:
    """Keys down to it, start and end of every value of a valid JSON text; the key is None in arrays."""
    opened: list[list] = []  # bracket, start, current key
    before = ""
    for found in _JSON_TOKEN.finditer(text):
        token, start = found[0], found.start()
        if token in "{[":
            opened.append([token, start, None])
        elif token not in ",:":
            if token in "}]":
                start = opened.pop()[1]
            elif before in ("{", ",") and opened[-1][0] == "{":
                opened[-1][2] = json.loads(token)
                before = token
                continue
            yield tuple(key for _, _, key in opened), start, found.end()
        before = token


def is_personal(path: Sequence[str | None]) -> bool:
    return len(path) > 1 and (path[-2] or "").lower() == OWNER and (path[-1] or "").lower() in PERSONAL


def replace_spans(text: str, spans: Sequence[tuple[int, int]], new: str) -> str:
    """``text`` with ``new`` in place of each span; spans don't overlap."""
    parts, at = [], 0
    for start, stop in sorted(spans):
        parts += [text[at:start], new]
        at = stop
    return "".join([*parts, text[at:]])


def erase_records(text: str, positions: Sequence[int]) -> str:
    """An XML document without the personal elements of the records at ``positions``.

    Customer data that the root holds for all its records goes too, as these records would show it.
    """
    elements = list(xml_elements(text))
    wrapped = elements[-1][0][0] == WRAPPER_ROOT
    records = [(start, stop) for path, start, stop in elements if len(path) == 2 and path[1] in RECORD_TAGS] if wrapped else []
    kept = [span for i, span in enumerate(records) if i not in set(positions)]
    return replace_spans(text, [(start, stop) for path, start, stop in elements if is_personal(path)
                                and not any(a <= start < b for a, b in kept)], "")


def erase_values(text: str) -> str:
    """A JSON transaction whose personal values are null."""
    return replace_spans(text, [(start, stop) for path, start, stop in json_values(text) if is_personal(path)], "null")


@F.pandas_udf(T.StringType())
def erased_xml(texts: pd.Series, positions: pd.Series) -> pd.Series:
    """:func:`erase_records` for each row; NULL texts stay NULL."""
    return pd.Series([None if text is None else erase_records(text, at) for text, at in zip(texts, positions)], dtype=object)


@F.pandas_udf(T.StringType())
def erased_json(texts: pd.Series) -> pd.Series:
    """:func:`erase_values` for each row; NULL texts stay NULL."""
    return pd.Series([None if text is None else erase_values(text) for text in texts], dtype=object)
