"""Linear models that predict a film's revenue and whether it breaks even."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import finite_or_null, release_date, safe_int
from reelrank.functions.records import record_names
from reelrank.operators.catalog import deduplicate_films

NUMERIC_FEATURES = (
    "log_budget",
    "log_votes",
    "rating",
    "log_popularity",
    "log_runtime",
    "release_year",
    "holiday_release",
    "in_series",
    "in_english",
    "has_homepage",
    "log_companies",
)

# Each genre gets its own coefficient, so genre cardinality is limited.
_MAX_GENRES = 100_000
_HOLIDAY_MONTHS = (5, 6, 7, 11, 12)
# Predictions are clamped to this magnitude so that exp() stays within the range of a double.
_MAX_EXPONENT = 700.0


def prepare_box_office_films(typed_df: DataFrame) -> DataFrame:
    """Build features and both labels for films with a known year, budget and revenue."""
    budget = safe_int(F.col("budget"))
    revenue = finite_or_null(F.col("revenue"))
    features = (
        F.log(budget),
        F.log1p("vote_count"),
        F.when(F.col("vote_count") > 0, F.col("vote_average")),
        F.log1p("popularity"),
        F.log(finite_or_null(F.col("runtime"))),
        F.col("year"),
        F.month(release_date(F.col("release_date"))).isin(*_HOLIDAY_MONTHS),
        F.col("belongs_to_collection").isNotNull(),
        F.col("original_language") == "en",
        F.col("homepage").isNotNull(),
        F.log1p(F.size(record_names(F.col("production_companies")))),
    )
    return (
        deduplicate_films(typed_df)
        .filter(F.col("year").isNotNull() & (budget > 0) & (revenue > 0))
        .select(
            "id",
            "year",
            "genres",
            "revenue",
            F.log("revenue").alias("log_revenue"),
            (revenue >= budget).alias("success"),
            *(
                value.cast("double").alias(name)
                for name, value in zip(NUMERIC_FEATURES, features)
            ),
        )
    )


@dataclass(frozen=True)
class LinearModel:
    """Wrapper around a fitted pipeline, which is None if the training set was empty."""

    pipeline: PipelineModel | None

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the fitted pipeline, if there is one."""
        if self.pipeline:
            self.pipeline.write().overwrite().save(path)

    def influence(self, films_df: DataFrame) -> DataFrame:
        """Return feature importances as ``(feature, influence, coefficient)``.

        Influence is the standard deviation over ``films_df`` of a feature's contribution to the
        linear score. Genres are aggregated into one feature with a null coefficient.
        """
        if not self.pipeline:
            schema = "feature string, influence double, coefficient double"
            return films_df.sparkSession.createDataFrame([], schema)
        coefficients = self.pipeline.stages[-1].coefficients.toArray().tolist()
        n_numeric = len(NUMERIC_FEATURES)
        contributions = F.zip_with(
            vector_to_array("features"), F.lit(coefficients), lambda x, c: x * c
        )
        genre_contributions = F.slice(
            "parts", n_numeric + 1, len(coefficients) - n_numeric
        )
        genre_total = F.aggregate(
            genre_contributions, F.lit(0.0), lambda acc, x: acc + x
        )
        feature_index = F.col("place")
        return (
            self.pipeline.transform(films_df)
            .select(contributions.alias("parts"))
            .select(
                F.posexplode(
                    F.array_append(F.slice("parts", 1, n_numeric), genre_total)
                )
            )
            .toDF("place", "part")
            .groupBy("place")
            .agg(F.stddev_pop("part").alias("influence"))
            .select(
                F.lit([*NUMERIC_FEATURES, "genres"])[feature_index].alias("feature"),
                "influence",
                F.get(F.lit(coefficients[:n_numeric]), feature_index).alias(
                    "coefficient"
                ),
            )
        )

    def _apply(
        self, films_df: DataFrame, output_col: str, prediction: Column, fallback: Column
    ) -> DataFrame:
        if not self.pipeline:
            return films_df.withColumn(output_col, fallback)
        return self.pipeline.transform(films_df).select(
            *films_df.columns, prediction.alias(output_col)
        )


class RevenueModel(LinearModel):
    """An elastic-net linear regression that predicts log revenue."""

    @classmethod
    def fit(cls, films_df: DataFrame) -> Self:
        """Fit on the materialized output of :func:`prepare_box_office_films`."""
        regression = LinearRegression(
            labelCol="log_revenue", regParam=0.05, elasticNetParam=0.5
        )
        return cls(_fit_pipeline(films_df, regression))

    def predict(self, films_df: DataFrame) -> DataFrame:
        """Add ``predicted_revenue``. An unfitted model falls back to the film's budget."""
        exponent = F.least(
            F.greatest("prediction", F.lit(-_MAX_EXPONENT)), F.lit(_MAX_EXPONENT)
        )
        return self._apply(
            films_df, "predicted_revenue", F.exp(exponent), F.exp("log_budget")
        )


class SuccessModel(LinearModel):
    """An elastic-net logistic regression that predicts whether revenue reaches the budget."""

    @classmethod
    def fit(cls, films_df: DataFrame) -> Self:
        """Fit on the materialized output of :func:`prepare_box_office_films`."""
        regression = LogisticRegression(
            regParam=0.03, elasticNetParam=0.5, maxIter=25, tol=1e-4
        )
        labelled_df = films_df.withColumn("label", F.col("success").cast("double"))
        return cls(_fit_pipeline(labelled_df, regression))

    def predict(self, films_df: DataFrame) -> DataFrame:
        """Add the ``probability`` of success. An unfitted model falls back to 0.5."""
        return self._apply(
            films_df, "probability", vector_to_array("probability")[1], F.lit(0.5)
        )


def _fit_pipeline(films_df: DataFrame, estimator: Estimator) -> PipelineModel | None:
    n_films, *non_null_counts = films_df.agg(
        F.count("*"), *map(F.count, NUMERIC_FEATURES)
    ).first()
    if not n_films:
        return None
    # Imputer requires at least one non-null value per feature.
    all_null_cols = [
        name for name, n in zip(NUMERIC_FEATURES, non_null_counts) if not n
    ]
    imputed_cols = [f"filled_{name}" for name in NUMERIC_FEATURES]
    stages = [
        Imputer(inputCols=list(NUMERIC_FEATURES), outputCols=imputed_cols),
        CountVectorizerModel.from_vocabulary(
            _build_genre_vocabulary(films_df), "genres", "flags", binary=True
        ),
        VectorAssembler(inputCols=[*imputed_cols, "flags"], outputCol="features"),
        estimator,
    ]
    return Pipeline(stages=stages).fit(films_df.fillna(0.0, all_null_cols))


def _build_genre_vocabulary(films_df: DataFrame) -> list[str]:
    """Return the sorted distinct genres, or ``[""]`` if none, as a vocabulary cannot be empty."""
    genre_rows = films_df.select(F.explode("genres")).distinct().take(_MAX_GENRES + 1)
    if len(genre_rows) > _MAX_GENRES:
        raise ValueError(f"the films have more than {_MAX_GENRES} different genres")
    return sorted(genre for (genre,) in genre_rows) or [""]
