"""Budgets of tracked projects."""

from kohyo import jobs


def test_tracked_projects_keep_their_whole_history(spark, small_dir):
    tracked = {tuple(r) for r in jobs.budget_history_keys(spark, small_dir).collect()}
    keys = {row[:2] for row in tracked}
    everything = {tuple(r) for r in jobs.budget_history(spark, small_dir).collect()}
    assert tracked and tracked == {row for row in everything if row[:2] in keys} != everything
