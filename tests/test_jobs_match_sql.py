"""Test that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util

import pytest

from reelrank.jobs import JOBS
from reelrank.streaming import results_sql
from tests.helpers import assert_same_table, run_sql

STREAM_SQL = {
    "stream_top_chart": results_sql.UPDATED_TOP_CHART,
    "stream_new_film_neighbors": results_sql.NEW_FILM_NEIGHBORS,
    "stream_genre_requests": results_sql.GENRE_RESPONSES,
    "stream_title_requests": results_sql.TITLE_RESPONSES,
    "stream_request_sessions": results_sql.REQUEST_SESSIONS,
    "stream_request_follow_up": results_sql.FOLLOW_UP_COUNTS,
    "stream_vote_totals": results_sql.VOTE_TOTALS,
    "stream_weekly_trending": results_sql.WEEKLY_CHARTS,
}


def find_job_sql(job) -> str | None:
    """Return the SQL constant named after a batch job from its sibling ``_sql`` module, if any."""
    module_name = f"{job.__module__}_sql"
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


SQL_BY_JOB = {
    name: find_job_sql(job) for name, job in JOBS.items() if find_job_sql(job)
} | STREAM_SQL


@pytest.mark.also_awkward
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, name, for_this_name):
    def assert_matches_sql(job_name: str) -> None:
        assert_same_table(
            JOBS[job_name](spark, data_dir).toArrow(),
            run_sql(data_dir, SQL_BY_JOB[job_name]),
        )

    for_this_name(assert_matches_sql)
