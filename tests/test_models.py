"""Test that model predictions are always complete and valid, and accurate given enough data."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from reelrank.models.box_office import (
    RevenueModel,
    SuccessModel,
    prepare_box_office_films,
)
from reelrank.models.genre import GenreClassifier
from reelrank.plans import inputs_sql as sql
from reelrank.plans.inputs import Inputs
from tests import awkward_tables
from tests.helpers import create_df, run_sql, collect_sorted

pytestmark = pytest.mark.also_awkward

BASE_CTES = (
    sql.CATALOG,
    sql.CORPUS,
    sql.TEXT_INDEX,
    sql.MOVIE_FILMS,
    sql.LATEST_RATINGS,
)

IS_HELD_OUT = """count(*) OVER (PARTITION BY user_id) >= 5
  AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC) = 1"""

BOX_OFFICE_SQL = f"""
SELECT id, year, revenue, revenue >= {sql.integer("budget")} AS success FROM films
WHERE year IS NOT NULL AND {sql.integer("budget")} > 0 AND {sql.finite("revenue")} > 0
ORDER BY id"""


@pytest.fixture
def output_dir(data_dir, tmp_path_factory) -> Path:
    return tmp_path_factory.getbasetemp() / "models" / Path(data_dir).name


def select(data_dir: str, *query_parts: str) -> pd.DataFrame:
    return run_sql(data_dir, sql.build_query(*BASE_CTES, *query_parts)).to_pandas()


def rmse(predictions, labels) -> float:
    return np.sqrt(np.mean((predictions - labels) ** 2))


def check_held_out_ratings(data_dir: str, result: pd.DataFrame, columns) -> None:
    ratings = select(
        data_dir, f"SELECT *, {IS_HELD_OUT} AS held FROM standing ORDER BY user_id"
    )
    keys = ["user_id", "movie_id", "rating"]
    assert np.array_equal(
        result.sort_values("user_id")[keys], ratings[ratings.held][keys]
    )
    assert all(result[column].between(0.5, 5).all() for column in columns)
    if len(result) >= 1000:
        baseline = rmse(ratings[~ratings.held].rating.mean(), result.rating)
        assert rmse(result.prediction, result.rating) <= 0.8 * baseline


def test_box_office_models_fit_save_and_load_with_single_training_film(spark, tmp_path):
    films = [
        {
            "row_order": n,
            "id": str(n),
            "release_date": year,
            "budget": "100",
            "revenue": 50.0,
        }
        for n, year in enumerate(["2000", "2020"])
    ]
    data_dir = awkward_tables.write(tmp_path, {"movies_metadata": films})
    features = prepare_box_office_films(Inputs(spark, data_dir).catalog)
    for model_cls, column, expected in (
        (RevenueModel, "predicted_revenue", 50),
        (SuccessModel, "probability", 0),
    ):
        model_cls.fit(features.filter("year = 2000")).save(f"{tmp_path}/{column}")
        predictions = model_cls.load(f"{tmp_path}/{column}").predict(
            features.filter("year = 2020")
        )
        assert predictions.first()[column] == pytest.approx(expected)


def test_saved_genre_classifier_falls_back_to_most_frequent_genre(spark, tmp_path):
    films = [
        (1, ["Space"], "rocket moon orbit"),
        (2, ["Farm"], "cow barn"),
        (3, ["Farm"], "hay cow"),
    ]
    train_df = create_df(
        spark, "id bigint, genres array<string>, description string", films
    )
    GenreClassifier.fit(train_df, stop_words=(), smoothing=1).save(tmp_path)
    test_df = create_df(
        spark,
        "id bigint, description string",
        [(1, "MOON rocket"), (2, "unheard"), (3, "")],
    )
    predictions = (
        GenreClassifier.load(spark, tmp_path).predict(test_df).drop("description")
    )
    assert collect_sorted(predictions) == [(1, "Space"), (2, "Farm"), (3, "Farm")]


def test_each_genre_is_encoded_as_separate_feature(spark, tmp_path):
    revenues = {"Drama": 1e2, "Documentary": 1e8, "Horror": 1e2, "Musical": 1e8}
    films = [
        {"row_order": n, "id": str(n), "release_date": "2000", "budget": "9"}
        | {"genres": repr([{"name": genre}]), "revenue": revenue}
        for n, (genre, revenue) in enumerate(revenues.items())
    ]
    data_dir = awkward_tables.write(tmp_path, {"movies_metadata": films})
    features = prepare_box_office_films(Inputs(spark, data_dir).catalog)
    for row in RevenueModel.fit(features).predict(features).collect():
        assert row.predicted_revenue == pytest.approx(row.revenue, rel=0.2)
