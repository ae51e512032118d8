"""HTML tables as Spark expressions: a writer, and a reader that gives every printed value back.

Values are escaped, so the only markup in a body is what the writer put there
and the reader can cut the text at its tags. A carriage return is written as a
character reference, because HTML readers turn a bare one into a line feed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;"), ("\r", "&#13;"))
LINK = '<a href="'
SHORT_LINK_TEXT = " URL "


def escape(text: Column) -> Column:
    for raw, entity in ENTITIES:
        text = F.replace(text, F.lit(raw), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    for raw, entity in reversed(ENTITIES):
        text = F.replace(text, F.lit(entity), F.lit(raw))
    return text


def table_row(values: Mapping[str, Column], links: tuple[str, ...] = ()) -> Column:
    """A body row; columns named in ``links`` become links that open a new window. A null is printed as nothing."""

    def cell(name: str, value: Column) -> Column:
        text = F.coalesce(escape(value.cast("string")), F.lit(""))
        if name in links:
            text = F.when(text == "", text).otherwise(F.concat(F.lit(LINK), text, F.lit('" target="_blank">'), text, F.lit("</a>")))
        return F.concat(F.lit("<td>"), text, F.lit("</td>"))

    return F.concat(F.lit("<tr>"), *[cell(name, value) for name, value in values.items()], F.lit("</tr>"))


def table(headings: tuple[str, ...], rows: Column) -> Column:
    """A table from an array of body rows."""
    head = "<tr>" + "".join(f"<th>{h}</th>" for h in headings) + "</tr>"
    return F.concat(F.lit(f'<table border="1">{head}'), F.array_join(rows, ""), F.lit("</table>"))


def titled(title: Column, table_html: Column) -> Column:
    return F.concat(F.lit("<h3>"), escape(title), F.lit("</h3>"), table_html)


def shorten_links(html: Column) -> Column:
    """Rewrite every link so that its text is ' URL ' and it no longer opens a new window."""
    return F.regexp_replace(html, r'(?s)(<a\b[^>]*?)\s*target="_blank"([^>]*)>.*?</a>', f"$1$2>{SHORT_LINK_TEXT}</a>")


def _between(parts: Column, end: str) -> Column:
    """The start of every part but the first, up to ``end``."""
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda part: F.substring_index(part, end, 1))


def read_tables(bodies: DataFrame, html: str) -> DataFrame:
    """One row per table row of the titled tables in column ``html``: table_no (from 1), title, row_no (from 0), cells by heading.

    A link gives its target. The other columns of ``bodies`` stay; a body without tables gives no row.
    """
    kept = [c for c in bodies.columns if c != html]
    tables = bodies.select(*kept, F.posexplode(F.split(html, "<h3>")).alias("table_no", "part")).where("table_no > 0")
    rows = tables.select(*kept, "table_no", unescape(F.substring_index("part", "</h3>", 1)).alias("title"), F.split("part", "<tr>").alias("rows"))
    headings = F.transform(_between(F.split(F.get("rows", F.lit(1)), "<th>"), "</th>"), unescape)
    # The headings are taken before the rows are dealt out, or every row would carry all rows of its table along.
    rows = rows.select(*kept, "table_no", "title", headings.alias("headings"), F.slice("rows", 3, F.size("rows")).alias("rows"))
    body = rows.select(*kept, "table_no", "title", "headings", F.posexplode("rows").alias("row_no", "row"))
    target = lambda cell: F.substring_index(F.substring(cell, len(LINK) + 1, 2**31 - 1), '"', 1)
    value = lambda cell: unescape(F.when(cell.startswith(LINK), target(cell)).otherwise(cell))
    cells = F.transform(_between(F.split("row", "<td>"), "</td>"), value)
    return body.select(*kept, "table_no", "title", "row_no", F.map_from_arrays("headings", cells).alias("cells"))
