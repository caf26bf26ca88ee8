"""Filing pages: parse fetched HTML into root element, title and plain text.

Parsing runs in an Arrow-batched Python stage with the standard library's
forgiving HTML tokenizer (unclosed tags are fine; script and style contents
are raw text, so a ``</p>`` inside a script ends nothing)."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BLANKS = re.compile(r"\s+")
_HIDDEN = {"script", "style"}

PAGE_TYPE = T.StructType([
    T.StructField("root_tag", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
])


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = None
        self.title_parts = None
        self.in_title = False
        self.title_done = False
        self.hidden = 0
        self.parts: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.root is None:
            self.root = tag
        if tag in _HIDDEN:
            self.hidden += 1
        if tag == "title" and not self.title_done and not self.in_title:
            self.in_title = True
            self.title_parts = []

    def handle_startendtag(self, tag, attrs):
        if self.root is None:
            self.root = tag

    def handle_endtag(self, tag):
        if tag in _HIDDEN and self.hidden:
            self.hidden -= 1
        if tag == "title" and self.in_title:
            self.in_title = False
            self.title_done = True

    def handle_data(self, data):
        if self.in_title:
            self.title_parts.append(data)
        if not self.hidden:
            self.parts.append(data)


def parse_page(html):
    if html is None:
        return None
    page = _Page()
    page.feed(html)
    page.close()
    title = None
    if page.title_parts is not None:
        title = _BLANKS.sub(" ", "".join(page.title_parts)).strip()
    text = _BLANKS.sub(" ", " ".join(page.parts)).strip()
    return {"root_tag": page.root, "title": title, "text": text}


@F.pandas_udf(PAGE_TYPE)
def _parse_udf(html: pd.Series) -> pd.DataFrame:
    rows = [parse_page(h) if h is not None else {"root_tag": None, "title": None, "text": None} for h in html]
    return pd.DataFrame(rows, columns=["root_tag", "title", "text"])


def parsed_page(html: Column) -> Column:
    """struct(root_tag, title, text) of an HTML page."""
    from filingkit.session import ship_package
    ship_package()
    return _parse_udf(html)
