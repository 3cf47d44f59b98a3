"""Physical plan shape: no shuffle or Python where none is needed, filters pushed to the scan."""

from sluice.plans import achievement_jobs, ledger_jobs
from tests.conftest import data_dir

SF = data_dir("sf0.01")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_filter_reaches_the_scan(spark):
    text = plan_text(ledger_jobs.ledger_pending(spark, SF))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,READY)]" in text


def test_leaderboard_limits_each_partition_before_the_shuffle(spark):
    assert "WindowGroupLimit" in plan_text(achievement_jobs.achievement_leaderboard(spark, SF))
