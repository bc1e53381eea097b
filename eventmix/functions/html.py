"""HTML expressions for ranking pages, built on Spark's regular-expression functions.

Tag and attribute names are matched case-insensitively, quoted attribute values
may hold any character, and the closing tags of rows and cells may be left out.
Comments and script contents are removed before anything else so markup inside
them is never seen.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns (Java regular expressions). Repetitions are possessive: they never
# step back, so that long pages need neither time nor stack for it.
# A comment, or a script with its tags in groups 1 and 2, whichever opens first:
# a comment may mention scripts, and a script may hold what looks like a comment.
IGNORED = r"(?is)<!--.*?(?:-->|\z)|(<script\b[^>]*>).*?(</script\s*>)"
# Attributes of a tag. Quotes only count where a value begins.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
TAG = rf"<(?:/?[a-zA-Z]{ATTRIBUTES}|[!?][^>]*+)>"


def _up_to(tags: str) -> str:
    """Text and markup up to one of the given tags (without their ``<``)."""
    return rf"(?:[^<]++|<(?!(?:{tags})\b)(?:/?[a-zA-Z]{ATTRIBUTES}>)?+)*+"


# A tag that opens or closes a table (1 is "/" if it closes), and what follows up to the next one (2).
TABLE_TAG = rf"(?i)<(/?)table\b{ATTRIBUTES}>({_up_to('/?table')})"
AFTER_UL = r"(?i)</ul\s*+>[^<]*+\z"
# Rows and cells end at their closing tag or where the next one opens.
TABLE_ROW = rf"(?i)<tr\b{ATTRIBUTES}>({_up_to('/?tr|/tbody')})"
# Attributes in group 1, content in group 2.
TABLE_CELL = rf"(?i)<td\b({ATTRIBUTES})>({_up_to('/td|t[dh]')})"
_OTHER_ATTRIBUTE = r"""(?!colspan\b)[^\s=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"']\S*+)?+)?+"""
COLSPAN_5 = rf"""(?i)^\s*+(?:{_OTHER_ATTRIBUTE}\s*+)*+colspan\s*=\s*("5"|'5'|5)(\s|/|$)"""
SPACES = r"(?U)\s+"
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Names of character references with what they stand for, the usual ones first
# because they are looked up in this order. An ampersand is decoded last of all.
_USUAL = ("amp;", "nbsp;", "lt;", "gt;", "quot;")
NAMES = {f"&{name}": html5[name].replace("&", "&amp;") for name in (*_USUAL, *html5)}
# Some old names may lack their semicolon; the longest one counts.
_OPEN_NAMES = "|".join(sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True))
REFERENCE = rf"&(?:[a-zA-Z][a-zA-Z0-9]*+;|(?:{_OPEN_NAMES}))|[^&]++|&"
OPEN_NUMBER = r"&#([0-9]++|[xX][0-9a-fA-F]++)(?!;)"


def strip_ignored(html: Column) -> Column:
    """Remove comments and the contents of script elements (the script tags stay)."""
    return F.regexp_replace(html, IGNORED, "$1$2")


def ranking_table_bodies(html: Column) -> Column:
    """Bodies of the tables that directly follow a ``ul``, in document order.

    Only text may stand between the two. Of a table inside such a table the text
    stays, as part of the cell that holds it, and the markup goes.
    """
    # A tag in front makes the text before the first table a part like the others.
    page = F.concat(F.lit("</table>"), strip_ignored(html))
    tags, texts = (F.regexp_extract_all(page, F.lit(TABLE_TAG), group) for group in (1, 2))
    start = F.struct(
        F.lit(0).alias("depth"), F.lit(False).alias("after_ul"), F.array().cast("array<string>").alias("bodies")
    )

    def step(state: Column, part: Column) -> Column:
        opens, text = part["tag"] == "", part["text"]
        inside = state["depth"] > 0
        depth = (
            F.when(inside & opens, state["depth"] + 1)
            .when(inside, state["depth"] - 1)
            .when(opens & state["after_ul"], 1)
            .otherwise(0)
        )
        bodies, last = state["bodies"], F.try_element_at(state["bodies"], F.lit(-1))
        more = F.concat(last, F.when(depth == 1, text).otherwise(F.regexp_replace(text, TAG, "")))
        grown = (
            F.when(depth == 0, bodies)
            .when(~inside, F.concat(bodies, F.array(text)))
            .otherwise(F.concat(F.slice(bodies, F.lit(1), F.size(bodies) - 1), F.array(more)))
        )
        return F.struct(depth.alias("depth"), text.rlike(AFTER_UL).alias("after_ul"), grown.alias("bodies"))

    parts = F.zip_with(tags, texts, lambda tag, text: F.struct(tag.alias("tag"), text.alias("text")))
    return F.aggregate(parts, start, step, lambda state: state["bodies"])


def table_rows(tables: Column) -> Column:
    """The ``tr`` bodies of a list of table bodies, in document order."""
    return F.flatten(F.transform(tables, lambda t: F.regexp_extract_all(t, F.lit(TABLE_ROW), 1)))


def td_bodies(row: Column) -> Column:
    return F.regexp_extract_all(row, F.lit(TABLE_CELL), 2)


def td_attributes(row: Column) -> Column:
    return F.regexp_extract_all(row, F.lit(TABLE_CELL), 1)


def unescape_entities(text: Column) -> Column:
    """Decode HTML character references, named and numeric, on the JVM.

    Only values holding ``&`` pay for it. All names of HTML 5 are known.
    """
    names = F.from_json(F.lit(json.dumps(NAMES)), "map<string,string>")
    parts = F.regexp_extract_all(text, F.lit(REFERENCE), 0)
    named = F.array_join(
        F.transform(parts, lambda p: F.when(F.startswith(p, F.lit("&")), F.coalesce(F.try_element_at(names, p), p)).otherwise(p)), ""
    )
    decoded = F.reflect(
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        F.regexp_replace(named, OPEN_NUMBER, "&#$1;"),
    )
    return F.when(F.instr(text, "&") > 0, decoded).otherwise(text)


def cell_text(cell: Column) -> Column:
    """Visible text of a cell: markup removed, entities decoded, white space collapsed and trimmed."""
    no_tags = F.regexp_replace(cell, TAG, "")
    return F.trim(F.regexp_replace(unescape_entities(no_tags), SPACES, " "))


def lenient_number(text: Column) -> Column:
    """The text as a double when it is a plain decimal number, else null."""
    return F.when(text.rlike(PLAIN_NUMBER), text.cast("double"))
