"""Content-based recommendations: find similar descriptions, filter by votes, rerank by rating."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.parsing import truncate_int
from reelrank.functions.scoring import build_ranking_order, comparable, weighted_rating
from reelrank.operators.charts import Priors, chart
from reelrank.operators.ranking import top_k
from reelrank.operators.similarity.neighbors import find_nearest_including_self
from reelrank.operators.tfidf import TextIndex
from reelrank.sources.storage import materialize

# Candidates per seed, the vote count percentile they must reach, and recommendations per seed.
NUM_CANDIDATES = 30
CANDIDATE_VOTE_PERCENTILE = 0.6
NUM_RECOMMENDATIONS = 10

# Output columns describing each recommended film.
RECOMMENDATION_COLUMNS = (
    "row_order",
    "title",
    "vote_count",
    "vote_average",
    "year",
    "weighted_rating",
)


def compute_cosine_rows(index: TextIndex, seeds: Sequence[int]) -> DataFrame:
    """Return ``(seed, neighbor, cosine)`` for a few seeds and every corpus row, including zeros."""
    weights = index.weights.select("row_order", "term", "weight")
    seed_weights = weights.filter(F.col("row_order").isin(*seeds)).toDF(
        "seed", "term", "seed_weight"
    )
    products = weights.join(materialize(seed_weights), "term").select(
        "seed", "row_order", (F.col("seed_weight") * F.col("weight")).alias("product")
    )
    exploded_seeds = F.explode(F.lit(list(seeds)).cast("array<long>"))
    return (
        products.union(index.corpus.select(exploded_seeds, "row_order", F.lit(0.0)))
        .groupBy("seed", F.col("row_order").alias("neighbor"))
        .agg(F.sum("product").alias("cosine"))
    )


def rank_neighbors(scores: DataFrame, k: int = NUM_CANDIDATES) -> DataFrame:
    """Select candidates from full :func:`compute_cosine_rows` output, as in :func:`find_candidates`."""
    return _drop_top_match(
        top_k(scores, k + 1, build_ranking_order("cosine", "neighbor"), ["seed"])
    )


def find_candidates(
    index: TextIndex, k: int = NUM_CANDIDATES, seeds: DataFrame | None = None
) -> DataFrame:
    """Return ``(seed, sim_rank, neighbor, cosine)`` for ranks 2 to ``k + 1`` across the corpus.

    The top match is assumed to be the seed and is dropped. If the seed duplicates an earlier
    description, the first occurrence is dropped instead and the seed stays among its own candidates.
    """
    return _drop_top_match(
        find_nearest_including_self(
            index.vectors, index.corpus.select("row_order"), k + 1, seeds
        )
    )


def attach_attributes(candidates: DataFrame, corpus: DataFrame) -> DataFrame:
    """Rename ``neighbor`` to ``row_order`` and join its title, vote count, rating and year."""
    films = corpus.select("row_order", "title", "vote_count", "vote_average", "year")
    return candidates.withColumnRenamed("neighbor", "row_order").join(
        films, "row_order"
    )


def with_local_priors(
    candidates: DataFrame,
    percentile: float = CANDIDATE_VOTE_PERCENTILE,
    truncate_ratings: bool = True,
) -> DataFrame:
    """Add vote threshold ``local_m`` and mean rating ``local_c`` over each seed's few candidates.

    If ``truncate_ratings`` is set, ratings are truncated to integers first.
    """
    if truncate_ratings:
        candidates = candidates.withColumn(
            "vote_average", truncate_int(F.col("vote_average"))
        )
    seed_window = Window.partitionBy("seed")
    return candidates.withColumns(
        {
            "local_m": comparable(
                F.percentile("vote_count", percentile).over(seed_window)
            ),
            "local_c": F.avg("vote_average").over(seed_window),
        }
    )


def summarize_vote_threshold(
    candidates: DataFrame, percentile: float = CANDIDATE_VOTE_PERCENTILE
) -> DataFrame:
    """Return each seed's candidate count, local priors and count meeting the vote threshold."""
    return (
        with_local_priors(candidates, percentile)
        .groupBy("seed")
        .agg(
            F.count("*").cast("int").alias("n_candidates"),
            F.first("local_m").alias("local_m"),
            F.first("local_c").alias("local_c"),
            F.count_if(_meets_vote_threshold()).cast("int").alias("n_passing"),
        )
    )


def rerank_candidates(
    candidates: DataFrame,
    priors: Priors | None,
    percentile: float = CANDIDATE_VOTE_PERCENTILE,
    k: int = NUM_RECOMMENDATIONS,
    truncate_ratings: bool = True,
) -> DataFrame:
    """Return each seed's top ``k`` candidates among those meeting its vote threshold.

    Scores use the catalog's ``priors``, or the seed's local priors if None.
    """
    eligible = with_local_priors(candidates, percentile, truncate_ratings).filter(
        _meets_vote_threshold()
    )
    local_score = weighted_rating(
        *map(F.col, ("vote_count", "vote_average", "local_m", "local_c"))
    )
    score = priors.weighted_rating() if priors else local_score
    return chart(eligible.withColumn("weighted_rating", score), k, ["seed"])


def recommend(
    index: TextIndex, priors: Priors, seeds: DataFrame | None = None
) -> DataFrame:
    """Return ranked recommendations for ``seeds``, or for every corpus row if None."""
    candidates = attach_attributes(find_candidates(index, seeds=seeds), index.corpus)
    return rerank_candidates(candidates, priors).select(
        "seed", "rank", *RECOMMENDATION_COLUMNS
    )


def _drop_top_match(ranked: DataFrame) -> DataFrame:
    candidates = ranked.filter(F.col("rank") > 1)
    return candidates.select(
        "seed", F.col("rank").alias("sim_rank"), "neighbor", "cosine"
    )


def _meets_vote_threshold() -> Column:
    return F.col("vote_average").isNotNull() & (F.col("vote_count") >= F.col("local_m"))
