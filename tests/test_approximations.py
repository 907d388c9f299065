"""Test that sketch-based reports stay within their documented error bounds."""

import numpy as np
import pytest

from reelrank.plans import inputs_sql as sql
from reelrank.plans import profile
from tests.helpers import run_sql

pytestmark = pytest.mark.also_awkward


def test_numeric_sketches(spark, data_dir):
    columns = (
        f"{sql.integer('budget')} AS budget, {sql.number('popularity')} AS popularity"
    )
    exact = run_sql(data_dir, f"SELECT * REPLACE ({columns}) FROM movies_metadata")
    rows = profile.approx_numeric_summary(spark, data_dir).collect()
    assert len(rows) == 6
    for row in rows:
        values = exact[row.column_name].cast("double", safe=False).to_numpy()
        values = values[np.isfinite(values)]
        n, n_distinct = len(values), len(set(values))
        min_max = (min(values, default=None), max(values, default=None))
        assert (row.n, row.min_value, row.max_value) == (n, *min_max)
        assert abs(row.n_distinct - n_distinct) <= max(2, 0.05 * n_distinct)
        for percent in (25, 50, 75, 95) if n else ():
            quantile = row[f"q{percent}"]
            assert quantile in values
            assert np.sum(values < quantile) <= (percent / 100 + 0.005) * n + 1
            assert np.sum(values <= quantile) >= (percent / 100 - 0.005) * n - 1


def test_genre_audience(spark, data_dir):
    query = """
    SELECT genre, coalesce(month, 'all') AS period, count(*) AS n, count(DISTINCT user_id) AS users
    FROM (
      SELECT user_id, strftime(rated_at, '%Y-%m') AS month, unnest(list_distinct(genres)) AS genre
      FROM votes JOIN movie_films USING (movie_id))
    GROUP BY genre, ROLLUP (month)"""
    exact = run_sql(
        data_dir,
        sql.build_query(sql.CATALOG, sql.MOVIE_FILMS, sql.LATEST_RATINGS, query),
    )
    estimates = {
        row[:2]: row for row in profile.approx_genre_audience(spark, data_dir).collect()
    }
    assert len(estimates) == exact.num_rows
    for expected in exact.to_pylist():
        row = estimates[expected["genre"], expected["period"]]
        assert row.n_votes == expected["n"]
        assert abs(row.n_users - expected["users"]) <= max(2, 0.05 * expected["users"])


def test_frequent_terms(spark, data_dir):
    query = "SELECT term, df, (SELECT count(*) FROM corpus) AS n FROM vocabulary"
    exact = run_sql(
        data_dir, sql.build_query(sql.CATALOG, sql.FULL_CORPUS, sql.TEXT_INDEX, query)
    )
    for share, error in ((0.01, 0.001), (0.05, 0.03)):
        estimates = dict(
            profile.approx_frequent_terms(
                spark, data_dir, share=share, error=error
            ).collect()
        )
        assert estimates.keys() <= set(exact["term"].to_pylist())
        for term, doc_freq, n_docs in zip(*exact.to_pydict().values()):
            if term in estimates:
                assert (
                    (share - error) * n_docs
                    <= estimates[term]
                    <= doc_freq
                    <= estimates[term] + error * n_docs
                )
            else:
                assert doc_freq < share * n_docs
