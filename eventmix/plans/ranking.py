"""Ranking extraction jobs over fetched pages (``ranking_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.operators import ranking as R
from eventmix.plans.common import write_table
from eventmix.session import scratch_path
from eventmix.sources.tables import read_table

# Number of entries kept per section by the top and bottom reports.
SECTION_LIMIT = 5


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ranking_pages")


def _entries(spark: SparkSession, data_dir: str, fetches: DataFrame | None = None) -> DataFrame:
    """Entries of all pages, or of the given fetches (``page_id``) only."""
    pages = _pages(spark, data_dir)
    if fetches is not None:
        pages = pages.join(fetches, "page_id", "left_semi")
    return R.sections(R.table_rows(R.parse_pages(pages)))


def ranking_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of each page's ranking tables with kind, name and lenient score, in page order."""
    return R.table_rows(R.parse_pages(_pages(spark, data_dir)))


def ranking_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """All entries grouped into sections with their position; written as a table and read back."""
    return write_table(spark, _entries(spark, data_dir).select(*R.SECTION_COLUMNS), "ranking-sections")


def ranking_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five entries of every section, by page position rather than score."""
    return R.top_per_section(_entries(spark, data_dir), SECTION_LIMIT).select(*R.SECTION_COLUMNS)


def ranking_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last five entries of every section, in page order, with the section size."""
    return R.bottom_per_section(_entries(spark, data_dir), SECTION_LIMIT).select(
        "page_id", "section_idx", "section", "position", "size", "name", "score", "score_text"
    )


def ranking_one_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """All entries of the first section of every page."""
    return _entries(spark, data_dir).where(F.col("section_idx") == 1).select(
        "page_id", "section", "position", "name", "score", "score_text"
    )


def ranking_top_first_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extractor's default report: the first five entries of each page's first section."""
    entries = _entries(spark, data_dir).where(F.col("section_idx") == 1)
    return R.top_per_section(entries, SECTION_LIMIT).select(
        "page_id", "section", "position", "name", "score", "score_text"
    )


def latest_ranking_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the latest fetch with HTML of each address (even if it has no table)."""
    latest = R.latest_fetches(_pages(spark, data_dir), 1)
    return _entries(spark, data_dir, latest).join(latest, "page_id").select("url", *R.SECTION_COLUMNS)


def ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score changes between the two latest fetches with HTML of each address."""
    pages = _pages(spark, data_dir)
    latest = R.latest_fetches(pages, 1)
    previous = R.latest_fetches(pages, 2)
    now = _entries(spark, data_dir, latest).join(latest, "page_id").select(
        "url", "section_idx", "position", "name", F.col("score").alias("latest_score")
    )
    before = _entries(spark, data_dir, previous).join(previous, "page_id").select(
        "url", "section_idx", "position", F.col("score").alias("prev_score")
    )
    return now.join(before, ["url", "section_idx", "position"]).select(
        "url", "section_idx", "position", "name", "prev_score", "latest_score",
        (F.col("latest_score") - F.col("prev_score")).alias("change"),
    )


def ranking_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that yield no ranking entry, with the reason; written and read back."""
    parsed = R.parse_pages(_pages(spark, data_dir))
    entries = R.sections(R.table_rows(parsed))
    out = scratch_path(spark, "ranking-quarantine")
    return write_table(spark, R.quarantine(parsed, entries), "quarantine", out)


_CELL = "trim(regexp_replace(replace(regexp_replace({x}, '<[^>]*>', '', 'g'), '&amp;', '&'), '\\s+', ' ', 'g'))"

RANKING_TABLE_ROWS_SQL = f"""
WITH p AS (
  SELECT page_id,
         regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
                        '(?is)(<script\\b[^>]*>).*?(</script\\s*>)', '\\1\\2', 'g') AS h
  FROM ranking_pages WHERE html IS NOT NULL),
t AS (SELECT page_id,
             flatten(list_transform(
               regexp_extract_all(h, '(?is)</ul\\s*>[^<]*<table\\b[^>]*>(.*?)</table\\s*>', 1),
               lambda x: regexp_extract_all(x, '(?is)<tr\\b[^>]*>(.*?)</tr\\s*>', 1))) AS rows
      FROM p),
r AS (SELECT page_id, CAST(generate_subscripts(rows, 1) AS INTEGER) AS row_idx, unnest(rows) AS row FROM t),
c AS (SELECT page_id, row_idx, regexp_extract_all(row, '(?is)<td\\b[^>]*>(.*?)</td\\s*>', 1) AS tds,
             COALESCE(list_position(list_transform(regexp_extract_all(row, '(?is)<td\\b([^>]*)>', 1),
               lambda a: regexp_matches(a, '(?i)(^|\\s)colspan\\s*=\\s*("5"|''5''|5)(\\s|/|$)')), true), 0) AS hpos
      FROM r),
k AS (SELECT *, CASE WHEN hpos > 0 THEN 'heading' WHEN len(tds) = 0 THEN 'header'
                     WHEN len(tds) >= 4 THEN 'entry' ELSE 'other' END AS kind FROM c),
n AS (SELECT page_id, row_idx, kind,
             CASE WHEN kind = 'heading' THEN {_CELL.format(x="tds[hpos]")}
                  WHEN kind = 'entry' THEN {_CELL.format(x="tds[3]")} END AS name,
             CASE WHEN kind = 'entry' THEN {_CELL.format(x="tds[4]")} END AS score_text
      FROM k)
SELECT page_id, row_idx, kind, name,
       CASE WHEN regexp_full_match(score_text, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(score_text AS DOUBLE) END AS score,
       score_text
FROM n
"""

_SECTIONS_SQL = f"""
WITH r AS ({RANKING_TABLE_ROWS_SQL}),
m AS (SELECT *,
        CAST(SUM(CASE WHEN kind = 'heading' THEN 1 ELSE 0 END) OVER (PARTITION BY page_id ORDER BY row_idx
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS section_idx,
        last(CASE WHEN kind = 'heading' THEN name END IGNORE NULLS) OVER (PARTITION BY page_id ORDER BY row_idx
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section
      FROM r)
SELECT page_id, section_idx, section,
       CAST(row_number() OVER (PARTITION BY page_id, section_idx ORDER BY row_idx) AS INTEGER) AS position,
       CAST(COUNT(*) OVER (PARTITION BY page_id, section_idx) AS INTEGER) AS size,
       name, score, score_text
FROM m WHERE kind = 'entry' AND section_idx > 0
"""

RANKING_SECTIONS_SQL = f"""
SELECT page_id, section_idx, section, position, name, score, score_text FROM ({_SECTIONS_SQL})
"""

RANKING_TOP_SQL = f"{RANKING_SECTIONS_SQL} WHERE position <= {SECTION_LIMIT}"

RANKING_BOTTOM_SQL = f"""
SELECT page_id, section_idx, section, position, size, name, score, score_text FROM ({_SECTIONS_SQL})
WHERE position > size - {SECTION_LIMIT}
"""

RANKING_ONE_SECTION_SQL = f"""
SELECT page_id, section, position, name, score, score_text FROM ({_SECTIONS_SQL}) WHERE section_idx = 1
"""

RANKING_TOP_FIRST_SECTION_SQL = f"""
SELECT page_id, section, position, name, score, score_text FROM ({_SECTIONS_SQL})
WHERE section_idx = 1 AND position <= {SECTION_LIMIT}
"""

_LATEST_SQL = """
SELECT url, page_id, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
FROM ranking_pages WHERE html IS NOT NULL
"""

LATEST_RANKING_PER_URL_SQL = f"""
SELECT l.url, s.page_id, s.section_idx, s.section, s.position, s.name, s.score, s.score_text
FROM ({_SECTIONS_SQL}) s JOIN ({_LATEST_SQL}) l ON l.page_id = s.page_id AND l.rn = 1
"""

RANKING_CHANGES_SQL = f"""
WITH s AS ({_SECTIONS_SQL}), l AS ({_LATEST_SQL})
SELECT a.url, x.section_idx, x.position, x.name, y.score AS prev_score, x.score AS latest_score,
       x.score - y.score AS change
FROM l a JOIN l b ON a.url = b.url AND a.rn = 1 AND b.rn = 2
JOIN s x ON x.page_id = a.page_id
JOIN s y ON y.page_id = b.page_id AND y.section_idx = x.section_idx AND y.position = x.position
"""

RANKING_PAGE_QUARANTINE_SQL = f"""
SELECT page_id, url,
       CASE WHEN html IS NULL THEN 'no_html'
            WHEN len(regexp_extract_all(
                   regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
                                  '(?is)(<script\\b[^>]*>).*?(</script\\s*>)', '\\1\\2', 'g'),
                   '(?is)</ul\\s*>[^<]*<table\\b[^>]*>(.*?)</table\\s*>', 1)) = 0 THEN 'no_table'
            ELSE 'no_sections' END AS reason
FROM ranking_pages WHERE page_id NOT IN (SELECT page_id FROM ({_SECTIONS_SQL}))
"""
