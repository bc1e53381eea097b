"""Ranking extraction on small hand-written pages (made up for the test)."""

import pytest

from eventmix.operators import ranking as R

PAGE = """<html><head><script>var x = '<ul></ul><table><tr><td colspan="5">Fake</td></tr></table>';</script></head>
<body><table><tr><td>1</td><td>-</td><td>Decoy</td><td>9.9</td></tr></table>
<ul><li>legend</li></ul>
<table class="wikitable">
<tr><th>Rank</th><th>Change</th><th>Name</th><th>Score</th><th>Growth</th></tr>
<tr><td>0</td><td>-</td><td>Orphan</td><td>0.1</td><td>0</td></tr>
<tr><td colspan="5">High</td></tr>
<tr><td>1</td><td>-</td><td><a href="/a">Alder</a><sup>[1]</sup></td><td>0.95</td><td>0</td></tr>
<tr><td>2</td><td>-</td><td>  Birch &amp;
 Co </td><td>0.97</td><td>0</td></tr>
<!-- <tr><td colspan="5">Hidden</td></tr> -->
<tr><td>3</td><td>-</td><td>Cedar</td><td>n/a</td><td>0</td></tr>
<tr><td colspan="4">note row</td></tr>
<tr><td>x</td><td>short</td><td>row</td></tr>
<tr><TD COLSPAN=5>Low</TD></tr>
<tr><TD>4</TD><td>-</td><td>Dogwood</td><td> 0.40 </td><td>0</td></tr>
<tr><td>5</td><td>-</td><td>Elm</td><td>0.71e0</td><td>0</td></tr>
<tr><td>6</td><td>-</td><td>Fir</td><td>1,2</td><td>0</td></tr>
</table>
<ul><li>second</li></ul>
<table><tr><td colspan='5'>Medium</td></tr><tr><td>7</td><td>-</td><td>Gum</td><td>-.5</td><td>0</td></tr></table>
</body></html>"""


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (1, "u1", PAGE),
        (2, "u2", None),
        (3, "u3", "<ul><li>a</li></ul><p>moved</p><table><tr><td colspan=5>H</td></tr></table>"),
        (4, "u4", "<ul><li>a</li></ul><table><tr><td colspan=5>H</td></tr></table>"),
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr(
        "page_id", "url", "timestamp'2020-01-01 00:00:00' AS fetched_at", "html"
    )


def test_rows(pages):
    rows = R.table_rows(R.parse_pages(pages)).where("page_id = 1").orderBy("row_idx").collect()
    kinds = [r.kind for r in rows]
    assert kinds == ["header", "entry", "heading", "entry", "entry", "entry", "other", "other",
                     "heading", "entry", "entry", "entry", "heading", "entry"]
    named = {r.name: (r.score, r.score_text) for r in rows if r.kind == "entry"}
    assert named["Alder[1]"] == (0.95, "0.95")
    assert named["Birch & Co"] == (0.97, "0.97")
    assert named["Cedar"] == (None, "n/a")
    assert named["Dogwood"] == (0.40, "0.40")
    assert named["Elm"] == (0.71, "0.71e0")
    assert named["Fir"] == (None, "1,2")
    assert named["Gum"] == (-0.5, "-.5")


def test_sections_top_bottom(pages):
    entries = R.sections(R.table_rows(R.parse_pages(pages)))
    got = [(r.section_idx, r.section, r.position, r.name) for r in entries.orderBy("section_idx", "position").collect()]
    assert got == [
        (1, "High", 1, "Alder[1]"), (1, "High", 2, "Birch & Co"), (1, "High", 3, "Cedar"),
        (2, "Low", 1, "Dogwood"), (2, "Low", 2, "Elm"), (2, "Low", 3, "Fir"),
        (3, "Medium", 1, "Gum"),
    ]
    top = [r.name for r in R.top_per_section(entries, 1).orderBy("section_idx").collect()]
    assert top == ["Alder[1]", "Dogwood", "Gum"]
    bottom = [r.name for r in R.bottom_per_section(entries, 2).orderBy("section_idx", "position").collect()]
    assert bottom == ["Birch & Co", "Cedar", "Elm", "Fir", "Gum"]
    assert R.top_per_section(entries, 0).count() == 0


def test_quarantine(pages):
    parsed = R.parse_pages(pages)
    entries = R.sections(R.table_rows(parsed))
    got = {r.page_id: r.reason for r in R.quarantine(parsed, entries).collect()}
    assert got == {2: "no_html", 3: "no_table", 4: "no_sections"}
