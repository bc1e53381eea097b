"""Physical plans: filters reach the scan, no Python evaluation, bounded broadcasts."""

from eventmix.plans import analysis, daily, ranking, specs, store


import contextlib
import io


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_calendar_days_pushed_to_scan(spark, sf01):
    plan = _plan(store.pruned_day_scan(spark, sf01))
    assert "PushedFilters" in plan and "file_day" in plan.split("PushedFilters")[1][:400]
    assert "ReadSchema: struct<global_event_id:bigint,date_added:string,actor1_country_code:string,event_code:string" in plan


def test_slice_means_plan(spark, sf01):
    plan = _plan(analysis.slice_means(spark, sf01))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    pushed = plan.split("PushedFilters:")[1].split("\n")[0]
    assert "file_day" in pushed and "actor1_country_code" in pushed


def test_no_python_in_jobs(spark, sf01):
    for job in (daily.daily_prevalence, ranking.ranking_table_rows, analysis.top_groups_per_slice):
        plan = _plan(job(spark, sf01))
        assert "EvalPython" not in plan


def test_many_specs_read_only_their_calendars_days(spark, sf01):
    pushed = _plan(specs.multi_spec_slice_means(spark, sf01)).split("PushedFilters:")[1].split("\n")[0]
    assert "GreaterThanOrEqual(file_day" in pushed
