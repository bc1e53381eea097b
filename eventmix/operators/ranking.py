"""Sectioned ranking tables extracted from fetched web pages.

A page's ranking is every table directly after a ``ul``. Its rows are
headings (a ``td`` spanning 5 columns opens a section), a header row of
``th`` cells, entries (at least 4 ``td`` cells: rank, change, name, score) and
other rows. Parsing is narrow (one page per row, no shuffle); assigning rows to
sections needs the page's rows in order, which is one shuffle by ``page_id``
of the small parsed rows, never of the raw HTML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmix.functions import html as H

SECTION_COLUMNS = ["page_id", "section_idx", "section", "position", "name", "score", "score_text"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id, url, fetched_at, has_html, has_table, rows`` (the ``tr`` bodies)."""
    tables = H.ranking_table_bodies(F.col("html"))
    return pages.select(
        "page_id",
        "url",
        "fetched_at",
        F.col("html").isNotNull().alias("has_html"),
        tables.alias("_tables"),
    ).select(
        "page_id",
        "url",
        "fetched_at",
        "has_html",
        F.coalesce(F.size("_tables") > 0, F.lit(False)).alias("has_table"),
        H.table_rows(F.col("_tables")).alias("rows"),
    )


def table_rows(parsed: DataFrame) -> DataFrame:
    """One row per ``tr`` of the ranking tables: ``page_id, row_idx, kind, name, score, score_text``."""
    exploded = parsed.where("has_table").select(
        "page_id", F.posexplode("rows").alias("_pos", "_row")
    )
    tds = H.td_bodies(F.col("_row"))
    heading_at = F.array_position(
        F.transform(H.td_attributes(F.col("_row")), lambda a: a.rlike(H.COLSPAN_5)), True
    )
    with_cells = exploded.select(
        "page_id",
        (F.col("_pos") + 1).cast("int").alias("row_idx"),
        tds.alias("_tds"),
        heading_at.alias("_heading_at"),
    )
    kind = (
        F.when(F.col("_heading_at") > 0, F.lit("heading"))
        .when(F.size("_tds") == 0, F.lit("header"))
        .when(F.size("_tds") >= 4, F.lit("entry"))
        .otherwise(F.lit("other"))
    )
    typed = with_cells.withColumn("kind", kind)
    name = (
        F.when(F.col("kind") == "heading", H.cell_text(F.get("_tds", F.col("_heading_at") - 1)))
        .when(F.col("kind") == "entry", H.cell_text(F.get("_tds", 2)))
    )
    score_text = F.when(F.col("kind") == "entry", H.cell_text(F.get("_tds", 3)))
    return typed.select(
        "page_id", "row_idx", "kind", name.alias("name"), score_text.alias("score_text")
    ).select(
        "page_id", "row_idx", "kind", "name", H.lenient_number(F.col("score_text")).alias("score"), "score_text"
    )


def sections(rows: DataFrame) -> DataFrame:
    """Entries grouped into the sections their headings open.

    Output: ``page_id, section_idx, section, position, size, name, score,
    score_text``. Entries before the first heading belong to no section and are
    dropped, as are headings, header and other rows.
    """
    page = Window.partitionBy("page_id").orderBy("row_idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_heading = F.col("kind") == "heading"
    marked = rows.select(
        "*",
        F.sum(F.when(is_heading, 1).otherwise(0)).over(page).cast("int").alias("section_idx"),
        F.last(F.when(is_heading, F.col("name")), ignorenulls=True).over(page).alias("section"),
    )
    entries = marked.where((F.col("kind") == "entry") & (F.col("section_idx") > 0))
    in_section = Window.partitionBy("page_id", "section_idx")
    return entries.select(
        "page_id",
        "section_idx",
        "section",
        F.row_number().over(in_section.orderBy("row_idx")).cast("int").alias("position"),
        F.count(F.lit(1)).over(in_section).cast("int").alias("size"),
        "name",
        "score",
        "score_text",
    )


def top_per_section(entries: DataFrame, n: int) -> DataFrame:
    """The first ``n`` entries of each section by page position, not by score."""
    return entries.where(F.col("position") <= n)


def bottom_per_section(entries: DataFrame, n: int) -> DataFrame:
    """The last ``n`` entries of each section, kept in page order."""
    return entries.where(F.col("position") > F.col("size") - n)


def quarantine(parsed: DataFrame, entries: DataFrame) -> DataFrame:
    """Pages that yield no entry: ``page_id, url, reason`` (no_html, no_table or no_sections)."""
    reason = (
        F.when(~F.col("has_html"), F.lit("no_html"))
        .when(~F.col("has_table"), F.lit("no_table"))
        .otherwise(F.lit("no_sections"))
    )
    return parsed.join(entries.select("page_id").distinct(), "page_id", "left_anti").select(
        "page_id", "url", reason.alias("reason")
    )


def latest_fetches(pages: DataFrame, rank: int = 1) -> DataFrame:
    """For each url the ``rank``-th latest fetch with HTML (1 = latest): ``url, page_id``.

    Order is ``fetched_at`` then ``page_id``. Each step is a partial ``max_by``
    aggregate, so a url fetched very often never gathers its fetches in one task.
    """
    fetched = pages.where(F.col("html").isNotNull()).select("url", "page_id", "fetched_at")
    order = F.struct("fetched_at", "page_id")
    chosen = None
    for _ in range(rank):
        remaining = fetched if chosen is None else fetched.join(chosen, "page_id", "left_anti")
        step = remaining.groupBy("url").agg(F.max_by("page_id", order).alias("page_id"))
        chosen = step.select("page_id") if chosen is None else chosen.unionByName(step.select("page_id"))
        last = step
    return last.select("url", "page_id")
