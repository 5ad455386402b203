"""Event expressions: header access and update, body text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def header(headers: Column | str, name: str) -> Column:
    """A header's value, null when the header is absent."""
    h = F.col(headers) if isinstance(headers, str) else headers
    return F.try_element_at(h, F.lit(name))


def with_header(headers: Column | str, name: str, value: Column) -> Column:
    """The header map with ``name`` set to ``value`` (replacing an existing entry)."""
    h = F.col(headers) if isinstance(headers, str) else headers
    kept = F.map_filter(F.coalesce(h, F.create_map().cast("map<string,string>")), lambda k, _: k != F.lit(name))
    return F.map_concat(kept, F.create_map(F.lit(name), value.cast("string")))


def body_text(body: Column | str) -> Column:
    """Body bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    b = F.col(body) if isinstance(body, str) else body
    return F.make_valid_utf8(b.cast("string"))


def text_body(text: Column | str) -> Column:
    """Text as body bytes (UTF-8)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.encode(t, "UTF-8")
