"""A naive Bayes classifier that predicts a film's genre from its description.

The model is stored as a table of observed term-genre pairs, so neither the vocabulary nor the
list of genres has to fit in the memory of a single process.
"""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.scoring import build_ranking_order
from reelrank.operators.catalog import explode_distinct_genres
from reelrank.operators.partitioning import lookup_join
from reelrank.operators.ranking import first_per_key
from reelrank.operators.tfidf import Analyzer
from reelrank.sources.storage import materialize, write_table


@dataclass(frozen=True)
class GenreClassifier:
    """Scores a genre as its ``weight`` in ``priors`` plus each term's weight in ``evidence``."""

    priors: DataFrame
    evidence: DataFrame

    @classmethod
    def fit(
        cls, films: DataFrame, stop_words: Collection[str], smoothing: float = 10.0
    ) -> Self:
        """Fit on ``(id, genres, description)``, splitting a film's weight evenly across its genres.

        Each term gets ``smoothing`` pseudo-counts, distributed in proportion to each genre's share
        of all terms. A term therefore adds nothing to the score of a genre it never occurs in.
        """
        label_weight = 1 / F.size(F.array_distinct("genres"))
        labelled = films.filter(F.size("genres") > 0)
        labels = explode_distinct_genres(
            labelled.select("id", "genres", label_weight.alias("n"))
        )
        terms = Analyzer(stop_words, pairs=False).count_terms(
            films.select("id", "description")
        )
        term_counts = materialize(
            terms.join(labels, "id").groupBy("term", "genre").agg(F.sum("n").alias("n"))
        )
        genre_totals = term_counts.groupBy("genre").agg(F.sum("n").alias("n_words"))
        pseudo_count = (
            smoothing * F.col("n_words") / term_counts.agg(F.sum("n")).scalar()
        )
        return cls(
            labels.groupBy("genre").agg(F.log(F.sum("n")).alias("weight")),
            lookup_join(term_counts, genre_totals, "genre").select(
                "term", "genre", F.log1p(F.col("n") / pseudo_count).alias("weight")
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{folder}/priors"),
            spark.read.parquet(f"{folder}/evidence"),
        )

    def save(self, folder: str) -> Self:
        """Write the model under ``folder`` and return the stored model."""
        return GenreClassifier(
            write_table(self.priors, f"{folder}/priors"),
            write_table(self.evidence, f"{folder}/evidence"),
        )

    def predict(self, films: DataFrame) -> DataFrame:
        """Add ``predicted_genre`` to rows with a unique ``id`` and a ``description``."""
        terms = Analyzer(pairs=False).count_terms(films.select("id", "description"))
        # Among genres with no matching terms, only the one with the highest prior can rank first.
        default_genre = (
            self.priors.orderBy(*build_ranking_order("weight", "genre"))
            .limit(1)
            .select("genre")
        )
        term_weights = terms.join(self.evidence, "term").select("id", "genre", "weight")
        totals = (
            term_weights.union(films.select("id", default_genre.scalar(), F.lit(0.0)))
            .groupBy("id", "genre")
            .agg(F.sum("weight").alias("total"))
        )
        scores = lookup_join(totals, self.priors, "genre").select(
            "id", "genre", (F.col("total") + F.col("weight")).alias("score")
        )
        best = first_per_key(scores, ["id"], build_ranking_order("score", "genre"))
        return films.join(
            best.select("id", F.col("genre").alias("predicted_genre")), "id", "left"
        )
