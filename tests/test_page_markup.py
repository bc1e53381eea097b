"""Markup that browsers accept in ranking tables, on small pages made up for the test."""

import pytest

from pyspark.sql import functions as F

from eventmix.functions import html as H
from eventmix.operators import ranking as R

PAGES = {
    "script with a comment sign": ("<script>x = '<!--'</script><ul></ul><table><tr><td>A</td></tr></table>", [["A"]]),
    "comment with a script tag": ("<!-- <script> --><ul></ul><table><tr><td>A</td></tr></table><script></script>", [["A"]]),
    "no closing tags": ("<ul></ul><table><tr><td>A<td>B<tr><td>C</table>", [["A", "B"], ["C"]]),
    "apostrophe": ("<ul></ul><table><tr><td>d&apos;E &amp;apos;</td></tr></table>", [["d'E &apos;"]]),
    "bracket in a quoted value": (
        """<ul></ul><table title="x > y"><tr class='>'><td title="a>b">A</td><td data-x = 'td>"</td>'>B <a href="?>">C</a></td></tr></table>""",
        [["A", "B C"]],
    ),
    "quotes that open no value": ("""<ul></ul><table><tr><td class=it's>A</td><td "x>B</td><td title="open>C</td></tr></table>""", [["A", "B", "C"]]),
    "table in a cell": (
        "<ul></ul><table><tr><td>A<table><tr><td>in</td><td>ner</td></tr></table>!</td><td>B</td></tr><tr><td>C</td></tr></table><table><tr><td>no</table>",
        [["Ainner!", "B"], ["C"]],
    ),
    "tables within tables in a cell": (
        "<ul></ul><TABLE><tr><td>1<table><tr><td>2<table><tr><td>3</table>4</table>5<td>6</table><p><ul></ul> <table><tr><td>7</table>",
        [["12345", "6"], ["7"]],
    ),
    "ranking within a layout table": ("<table><tr><td>x<ul></ul>\n<table><tr><td>A</td></tr></table></td></tr></table>", [["A"]]),
    "element between list and table": ("<ul></ul><p></p><table><tr><td>A</td></tr></table>", []),
    "names of HTML 5": ("<ul></ul><table><tr><td>&ccaron;&Ccaron;&NotEqualTilde;&AMP;lt;&amp;ccaron;</td></tr></table>", [["čČ≂̸&lt;&ccaron;"]]),
    "references without a semicolon": ("<ul></ul><table><tr><td>&copy 1 &eacutex &notit &#65 &#x42;&#67; a&b &unknown; &</td></tr></table>", [["© 1 éx ¬it A BC a&b &unknown; &"]]),
    "less-than signs in text": ("<ul></ul><table><tr><td>1 < 2</td><td>a <3</td></tr></table>", [["1 < 2", "a <3"]]),
}


@pytest.mark.parametrize("name", PAGES)
def test_rows_and_cells(spark, name):
    page, expected = PAGES[name]
    rows = spark.createDataFrame([(page,)], "html string").select(F.explode(H.table_rows(H.ranking_table_bodies(F.col("html")))).alias("row"))
    cells = rows.select(F.posexplode(H.td_bodies(F.col("row"))).alias("at", "cell"), "row").select("row", "at", H.cell_text(F.col("cell")).alias("text"))
    got = {}
    for r in cells.orderBy("at").collect():
        got.setdefault(r.row, []).append(r.text)
    assert sorted(got.values()) == sorted(expected)


def test_all_names_are_decoded(spark):
    from html import unescape

    names = [f"<{name}>" for name in H.NAMES]
    rows = spark.createDataFrame([(name,) for name in names], "name string").select("name", H.unescape_entities(F.col("name")).alias("text"))
    assert {r.name: r.text for r in rows.collect()} == {name: unescape(name) for name in names}


def test_only_a_colspan_of_the_cell_opens_a_section(spark):
    cells = ['<td colspan="5">A', '<td title=" colspan=5 ">B', "<td nowrap COLSPAN = 5>C", "<td x='1' colspan='5'/>D", "<td colspan=55>E"]
    page = "<ul></ul><table>" + "".join(f"<tr>{c}</td></tr>" for c in cells) + "</table>"
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string").withColumn("fetched_at", F.current_timestamp())
    kinds = {r.row_idx: r.kind for r in R.table_rows(R.parse_pages(pages)).collect()}
    assert kinds == {1: "heading", 2: "other", 3: "heading", 4: "heading", 5: "other"}


def test_long_pages_need_no_deep_stack(spark):
    row = "<tr><td title='>'>" + "<b>x</b> " * 2000 + "</td><td>y</td></tr>"
    page = "<p>text</p>" * 20000 + "<ul></ul><table>" + row * 30 + "</table>" + "<p>text</p>" * 20000
    rows = spark.createDataFrame([(page,)], "html string").select(H.table_rows(H.ranking_table_bodies(F.col("html"))).alias("rows"))
    assert rows.select(F.size("rows")).first()[0] == 30
