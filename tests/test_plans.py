"""Physical plans: built-in expressions only, and few shuffles."""

from tidemark.plans import windows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_report_runs_without_python_and_with_two_data_shuffles(spark, sf001):
    plan = _plan(windows.window_report(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    # One shuffle merges the offset bitmaps, one adds up the windows.
    assert plan.count("Exchange hashpartitioning") == 2
