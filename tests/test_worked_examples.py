"""Small test cases with hand-calculated expected values."""

from unittest.mock import Mock

import pytest

from reelrank.operators import catalog, charts, profiling, recommend
from reelrank.operators.tfidf import Analyzer, TextIndex
from reelrank.operators.titles import resolve_title
from tests import awkward_tables
from tests.helpers import assert_close, create_df, collect_sorted


@pytest.fixture(scope="module")
def raw_catalog(spark):
    films = [
        ("1", "Alpha II", ["Crime"], "1999-01-01", 400, 9.0),
        ("2", "Alpha", ["Crime", "Drama"], "1994-09-23", 1000, 8.5),
        ("3", "Beta", ["Action"], "2008-07-16", 1000, 7.9),
        ("4", "Gamma", [], "not-a-date", 3, 10.0),
        ("4", "Delta", [], None, 0, 0.0),
        ("6", "Epsilon", ["Science Fiction"], "2001-05-05", 1000, None),
        ("1997-08-20", None, ["Some Studio"], "1", None, None),
    ]
    columns = ("id", "title", "genres", "release_date", "vote_count", "vote_average")
    rows = [
        dict(
            zip(columns, film),
            row_order=n,
            genres=repr([{"name": name} for name in film[2]]),
        )
        for n, film in enumerate(films)
    ]
    return spark.createDataFrame(awkward_tables.to_arrow_table("movies_metadata", rows))


@pytest.fixture(scope="module")
def index(spark):
    texts = ["Red fox and red dog.", "The red fox", "Bluebird", "", "The red fox"]
    corpus = create_df(spark, "row_order bigint, description string", enumerate(texts))
    return TextIndex(corpus, Analyzer(("and", "the")))


@pytest.fixture(scope="module")
def forty_equal_films(tmp_path_factory):
    films = [
        {"row_order": n, "id": str(n), "title": f"Item {n}", "overview": "shared words"}
        | {"vote_count": 10 * n, "vote_average": 5.9 + n % 4}
        for n in range(40)
    ]
    links = [{"movie_id": n, "tmdb_id": n} for n in range(40)]
    tables = {"movies_metadata": films, "links_small": links}
    return awkward_tables.write(tmp_path_factory.mktemp("equal"), tables)


def test_priors_count_every_row_and_truncate_the_threshold(raw_catalog):
    typed_df = catalog.cast_catalog(raw_catalog)
    assert charts.fit_priors(typed_df) == charts.Priors(1000, pytest.approx(7.08))
    assert charts.fit_priors(typed_df, 0.45).m == 280


def test_chart_scores(raw_catalog):
    top_films = charts.chart(charts.score_catalog(raw_catalog, 0.45), k=2)
    expected = [(1, "Alpha II", 8.209412), (2, "Alpha", 8.189375)]
    assert_close(top_films.select("rank", "title", "weighted_rating"), expected, 1e-6)


def test_genres_match_exactly(raw_catalog):
    scored = charts.score_catalog(raw_catalog)
    assert collect_sorted(catalog.filter_genre(scored, "Crime").select("title")) == [
        ("Alpha",)
    ]
    assert catalog.filter_genre(scored, "crime").isEmpty()


def test_null_vote_count_is_treated_as_zero(raw_catalog):
    assert catalog.filter_min_votes(raw_catalog, 0).count() == 7
    assert catalog.filter_min_votes(raw_catalog, 0, strict=True).count() == 5


def test_duplicate_link_ids_do_not_duplicate_catalog_rows(spark, raw_catalog):
    links = create_df(
        spark, "movie_id bigint, tmdb_id double", enumerate([1, 1, 4, None, 99])
    )
    linked = catalog.restrict_to_links(catalog.cast_catalog(raw_catalog), links)
    assert collect_sorted(linked.select("row_order")) == [(0,), (3,), (4,)]


def test_first_match_takes_precedence_over_later_exact_match(raw_catalog):
    assert resolve_title(raw_catalog, "alpha") == 0


def test_constant_column_has_null_correlation(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "id", "-2 * id AS falling", "7.9D AS flat"
    )
    actual = profiling.correlations(df, df.columns).filter("col_a = 'id'")
    assert_close(
        actual.select("col_b", "corr"), [("falling", -1.0), ("flat", None), ("id", 1.0)]
    )


def test_tfidf_weights(index):
    expected = [
        ("dog", 0.419182),
        ("fox", 0.280731),
        ("fox red", 0.419182),
        ("red", 0.561462),
    ]
    expected += [("red dog", 0.419182), ("red fox", 0.280731)]
    assert_close(
        index.weights.filter("row_order = 0").select("term", "weight"), expected, 1e-6
    )
    assert_close(index.vocabulary.filter("term = 'red'"), [("red", 3, 1.405465)], 1e-6)


def test_candidates_exclude_top_hit_and_are_padded_with_zero_scores(index):
    expected = {0: [1, 4, 2], 1: [4, 0, 2], 2: [0, 1, 3], 3: [1, 2, 3], 4: [4, 0, 2]}
    rows = [
        (seed, rank, n) for seed in expected for rank, n in enumerate(expected[seed], 2)
    ]
    assert collect_sorted(recommend.find_candidates(index, k=3).drop("cosine")) == rows
    ranked_df = recommend.rank_neighbors(
        recommend.compute_cosine_rows(index, list(expected)), k=3
    )
    assert collect_sorted(ranked_df.drop("cosine")) == rows


def test_index_save_load_round_trip(spark, index, tmp_path):
    index.save(tmp_path)
    loaded = TextIndex.load(spark, tmp_path)
    assert (loaded.analyzer, collect_sorted(loaded.shape)) == (index.analyzer, [(5, 7)])
    actual = loaded.search(
        create_df(spark, "n bigint, text string", [(7, "RED, the fox? Unknown")]), 3
    )
    assert_close(actual, [(7, 1, 1, 1.0), (7, 2, 4, 1.0), (7, 3, 0, 0.648321)], 1e-6)


def test_partially_overwritten_index_fails_to_load(spark, index, tmp_path, monkeypatch):
    index.save(tmp_path)
    monkeypatch.setattr(
        TextIndex, "save_model", Mock(side_effect=OSError("made-up failure"))
    )
    with pytest.raises(OSError, match="made-up"):
        index.save(tmp_path)
    with pytest.raises(FileNotFoundError):
        TextIndex.load(spark, tmp_path)
