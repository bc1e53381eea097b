"""Drift of a series from its usual level, without a stream."""

import datetime as dt

import pandas as pd

from eventmix.streaming.alerts import FIELDS, judge_days


def test_alerts_do_not_depend_on_pieces():
    days = pd.DataFrame({"file_day": [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(80)]})
    days["prevalence"] = [0.0] * 30 + [0.2] + [0.1, 0.0] * 4 + [0.5] * 41
    whole = judge_days(("USA",), days, pd.DataFrame(columns=FIELDS))
    state, pieces = pd.DataFrame(columns=FIELDS), []
    for start in range(0, 80, 7):
        state = judge_days(("USA",), days[start : start + 7].sample(frac=1, random_state=start), state)
        pieces += state["alerts"][0]
    assert pieces == whole["alerts"][0]
    # All values were equal until the 31st day, which ended the learning.
    assert [a["direction"] for a in pieces] == ["rise"]
    assert abs(pieces[0]["usual"] - 0.2 / 31) < 1e-12
    assert state[FIELDS].iloc[0].tolist() == whole[FIELDS].iloc[0].tolist()
