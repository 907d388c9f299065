"""Hybrid recommendations: retrieve candidates by description, then re-rank by predicted rating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.models.factors import FactorModel
from reelrank.operators.partitioning import lookup_join
from reelrank.operators.ranking import top_k
from reelrank.operators.recommend import NUM_CANDIDATES, find_candidates
from reelrank.operators.tfidf import TextIndex
from reelrank.sources.storage import materialize


def fit_film_model(
    ratings: DataFrame, movie_films: DataFrame, n_blocks: int
) -> FactorModel:
    """Fit a factor model keyed by catalog id, averaging a user's ratings of the same film."""
    film_ratings = (
        lookup_join(ratings, movie_films.select("movie_id", "id"), "movie_id")
        .groupBy("user_id", F.col("id").alias("movie_id"))
        .agg(F.avg("rating").alias("rating"))
    )
    return FactorModel.fit(materialize(film_ratings), blocks=n_blocks)


def personalize_candidates(
    requests: DataFrame, index: TextIndex, film_model: FactorModel
) -> DataFrame:
    """Rank the candidates for each request that has a ``seed`` by the user's predicted rating."""
    seeded = materialize(
        requests.select("request_id", "user_id", "seed").dropna(subset="seed")
    )
    neighbors = find_candidates(index, seeds=seeded.select("seed").distinct())
    movie_ids = index.corpus.select("row_order", F.col("id").alias("movie_id"))
    candidates = neighbors.withColumnRenamed("neighbor", "row_order").join(
        movie_ids, "row_order"
    )
    predictions = film_model.predict(lookup_join(seeded, candidates, "seed"))
    return top_k(
        predictions, NUM_CANDIDATES, [F.desc("prediction"), "row_order"], ["request_id"]
    ).select(
        "request_id", "row_order", "user_id", "seed", "cosine", "prediction", "rank"
    )
