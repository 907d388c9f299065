"""Exact top-k unrated movies per user from a factor model, without scoring every movie.

Each task holds a group of users and their ratings and streams over materialized movie blocks, so
users are never replicated and only the final top-k is emitted. Each block is split into shards by
descending upper bound on a typical user's score. A user is scored against a shard only if its upper
bound reaches their current k-th best score (the norm-based pruning of Teflioudi, Gemulla and
Mykytiuk, SIGMOD 2015).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelrank.functions.scoring import SCORE_DECIMAL_PLACES
from reelrank.models.factors import FactorModel
from reelrank.operators.arrays import TIE_MARGIN, top_k_in_row, flat, ranges
from reelrank.operators.blocks import (
    flat_map_packed,
    pack_groups,
    stream_join,
    unpack_group,
)
from reelrank.operators.cells import Blocks
from reelrank.operators.partitioning import hash_bucket, core_count
from reelrank.sources.storage import materialize

_USERS_PER_GROUP = 40_000
_RATINGS_PER_GROUP = 700_000
_SHARDS_PER_SHELF = 20
_USERS_PER_BLOCK = 16


def recommend_top_unrated(
    model: FactorModel,
    ratings_df: DataFrame,
    k: int,
    min_ratings: int,
    shard_size: int = 10_000,
) -> DataFrame:
    """Return each user's top ``k`` unrated movies as ``(user_id, rank, movie_id, score)``.

    Only movies with at least ``min_ratings`` ratings are considered.
    """
    movies_df = model.movies.filter(F.col("n_ratings") >= min_ratings).drop("n_ratings")
    n_movie_blocks = max(
        1, math.ceil(movies_df.count() / (shard_size * _SHARDS_PER_SHELF))
    )
    bucketed_df = movies_df.withColumn("group", hash_bucket(n_movie_blocks, "movie_id"))
    movie_blocks_df = materialize(
        pack_groups(bucketed_df, n_movie_blocks, "movies").drop("group")
    )

    min_groups = max(
        model.users.count() / _USERS_PER_GROUP, ratings_df.count() / _RATINGS_PER_GROUP
    )
    n_groups = max(core_count(ratings_df), math.ceil(min_groups))
    users_df = model.users.select(
        "user_id", (F.col("bias") + model.mean).alias("bias"), "factors"
    )
    rated_df = (
        ratings_df.select("user_id", "movie_id")
        .dropna()
        .withColumn("factors", F.array())
    )
    combined_df = users_df.unionByName(rated_df, allowMissingColumns=True)
    user_groups_df = pack_groups(
        combined_df.withColumn("group", hash_bucket(n_groups, "user_id")),
        n_groups,
        "users",
    )
    return flat_map_packed(
        stream_join(user_groups_df, movie_blocks_df),
        partial(_score_top_k, k=k, shard_size=shard_size),
        "user_id long, rank int, movie_id long, score double",
    )


def _score_top_k(cells: Iterator[Row], k: int, shard_size: int) -> Blocks:
    user_groups = {}
    for cell in cells:
        if cell.group not in user_groups:
            user_groups[cell.group] = _UserBlock(unpack_group(cell.users), k)
        user_groups[cell.group].browse(unpack_group(cell.movies), shard_size)
    for users in user_groups.values():
        user_indices, ranks = valid_indices = np.nonzero(users.scores > -np.inf)
        yield users.ids[user_indices], ranks + 1, users.picks[
            valid_indices
        ], users.scores[valid_indices]


class _UserBlock:
    """A group of users with their running top-``k`` movie IDs (``picks``) and ``scores``."""

    def __init__(self, rows: pa.Table, k: int):
        is_rating = pc.is_valid(rows["movie_id"])
        users = rows.filter(pc.invert(is_rating))
        ratings = rows.filter(is_rating)
        self.ids, (self.biases, self.factors) = users[
            "user_id"
        ].to_numpy(), _get_biases_and_factors(users)
        self.lengths = np.linalg.norm(self.factors, axis=1)
        self.raters = _find_indices(ratings["user_id"], self.ids)
        self.rated = ratings["movie_id"]
        self.scores = np.full((len(users), max(k, 0)), -np.inf)
        self.picks = np.zeros(self.scores.shape, np.int64)

    def browse(self, movies: pa.Table, shard_size: int) -> None:
        """Update each user's top-k from a block of ``movies``, excluding those already rated."""
        movie_ids, biases, factors = movies[
            "movie_id"
        ].to_numpy(), *_get_biases_and_factors(movies)
        movie_norms = np.linalg.norm(factors, axis=1)
        mean_user_norm = self.lengths.mean()
        movie_bounds = biases + mean_user_norm * movie_norms
        excess_norms = (self.lengths - mean_user_norm).clip(0)
        order = np.argsort(-movie_bounds)
        rated_positions = np.where(
            self.raters < 0, -1, _find_indices(self.rated, movie_ids[order])
        )
        for start in range(0, len(order), shard_size):
            shard = order[start : start + shard_size]
            upper_bounds = self.biases + np.minimum(
                biases[shard].max() + self.lengths * movie_norms[shard].max(),
                movie_bounds[shard].max() + excess_norms * movie_norms[shard].max(),
            )
            thresholds = self.scores.min(axis=1, initial=np.inf) - TIE_MARGIN
            if (candidate_users := np.flatnonzero(upper_bounds >= thresholds)).size:
                rating_indices = np.flatnonzero(
                    (rated_positions >= start) & (rated_positions < start + shard_size)
                )
                rating_indices = rating_indices[np.argsort(self.raters[rating_indices])]
                rated_pairs = (
                    self.raters[rating_indices],
                    rated_positions[rating_indices] - start,
                )
                self._visit(
                    candidate_users,
                    rated_pairs,
                    movie_ids[shard],
                    biases[shard],
                    factors[shard],
                )

    def _visit(
        self,
        user_indices: np.ndarray,
        rated_pairs: tuple[np.ndarray, np.ndarray],
        movie_ids: np.ndarray,
        biases: np.ndarray,
        factors: np.ndarray,
    ) -> None:
        """Score one shard for the given users and merge the results into their top-k.

        ``rated_pairs`` holds ascending user indices and the shard positions of their rated movies.
        """
        k, (rater_indices, rated_positions) = self.scores.shape[1], rated_pairs
        rating_starts = rater_indices.searchsorted(user_indices)
        rating_counts = (
            rater_indices.searchsorted(user_indices, "right") - rating_starts
        )
        thresholds = (
            self.scores[user_indices, -1] - self.biases[user_indices] - TIE_MARGIN
        )
        scores = np.pad(
            self.scores[user_indices], ((0, 0), (k, 0)), constant_values=-np.inf
        )
        candidate_ids = np.pad(self.picks[user_indices], ((0, 0), (k, 0)))
        for start in range(0, len(user_indices), _USERS_PER_BLOCK):
            batch = slice(start, start + _USERS_PER_BLOCK)
            batch_scores = self.factors[user_indices[batch]] @ factors.T
            batch_scores += biases
            rows = np.arange(len(batch_scores)).repeat(rating_counts[batch])
            batch_scores[
                rows,
                rated_positions[ranges(rating_starts[batch], rating_counts[batch])],
            ] = -np.inf
            for row in np.flatnonzero(batch_scores.max(axis=1) > thresholds[batch]):
                user_pos = start + row
                top_k = top_k_in_row(
                    batch_scores[row], thresholds[user_pos], movie_ids, k
                )
                scores[user_pos, : top_k.size] = (
                    batch_scores[row, top_k] + self.biases[user_indices[user_pos]]
                )
                candidate_ids[user_pos, : top_k.size] = movie_ids[top_k]
        scores = scores.round(SCORE_DECIMAL_PLACES)
        order = np.lexsort((candidate_ids, -scores))[:, :k]
        self.scores[user_indices] = np.take_along_axis(scores, order, axis=1)
        self.picks[user_indices] = np.take_along_axis(candidate_ids, order, axis=1)


def _find_indices(values: pa.ChunkedArray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each of ``values`` in ``value_set``, or -1 if not found."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def _get_biases_and_factors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["bias"].to_numpy(), flat(table["factors"]).reshape(table.num_rows, -1)
