"""Default parameters of the meeting-prevalence analysis.

By default a "meeting" is any of four event codes, five countries are
compared, and the calendar is 36 five-day slices per block with two blocks
365 days apart, ending on 2020-05-30.
"""

from __future__ import annotations

import datetime as dt

# Event codes counted as meetings (leading zeros are part of the code).
MEETING_CODES = ("036", "038", "043", "044")

# Actor 1 country codes compared by the analysis, matched exactly.
ANALYSIS_GROUPS = ("NZL", "AUS", "GBR", "USA", "CAN")

# Calendar: days per slice, slices per block, days between block anchors, blocks.
SLICE_DAYS = 5
SLICES_PER_BLOCK = 36
BLOCK_EVERY_DAYS = 365
BLOCKS = 2

# Default latest day of the analysis.
DEFAULT_ANCHOR = dt.date(2020, 5, 30)

# Daily event files are named by this prefix, the day as yyyyMMdd and this suffix.
FILE_PREFIX = "news_events_"
FILE_SUFFIX = ".csv"
