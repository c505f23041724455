"""Extract language identification inputs from raw web pages. All functions propagate nulls."""

from __future__ import annotations

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
)

# An unclosed element matches to the end of the page, which also keeps matching linear in time.
_BOILERPLATE_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
    r"|[a-z/!?][^>]*+>?)"
)
_LANGUAGE_ATTRIBUTE_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z][\w-]*)"""
)
_LANGUAGE_META_PATTERN = (
    r"(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))"
    r"""[^<>]*?\scontent\s*=\s*["']?([a-z][\w-]*)"""
)
_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def extract_visible_text(page: Column) -> Column:
    """Strip tags, comments, scripts, styles, navigation and footers, and decode HTML entities."""

    @arrow_udf("string")
    def unescape_html(texts: pa.Array) -> pa.Array:
        return pa.array(
            (text and html.unescape(text) for text in texts.to_pylist()), pa.string()
        )

    return unescape_html(
        regexp_replace(page, f"{_BOILERPLATE_PATTERN}|&#\\d{{8,}};?", " ")
    )


def extract_declared_language(page: Column) -> Column:
    """Return the language tag from ``<html>``, falling back to ``<meta>``, or null if absent."""
    matches = (
        regexp_extract(page, pattern, 1)
        for pattern in (_LANGUAGE_ATTRIBUTE_PATTERN, _LANGUAGE_META_PATTERN)
    )
    return coalesce(*(nullif(tag, lit("")) for tag in matches))


def extract_host(url: Column) -> Column:
    """Return the host of a URL, or null if it has none."""
    return nullif(regexp_extract(url, _HOST_PATTERN, 1), lit(""))
