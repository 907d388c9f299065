"""Title-based recommendation service, fitted once and reused across requests."""

from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.charts import Priors
from reelrank.operators.partitioning import lookup_join
from reelrank.operators.recommend import NUM_RECOMMENDATIONS, recommend
from reelrank.operators.similarity.vectors import Vectors
from reelrank.operators.tfidf import TextIndex
from reelrank.operators.titles import TitleIndex
from reelrank.sources.storage import (
    is_committed,
    materialize,
    temporary_tables,
    write_table,
)


@dataclass(frozen=True)
class TitleService:
    """Serves recommendations from a corpus's text index, title index and catalog priors."""

    index: TextIndex
    titles: TitleIndex
    priors: Priors

    @classmethod
    def of(cls, index: TextIndex, priors: Priors) -> Self:
        """Build a service for the corpus of ``index``."""
        return cls(index, TitleIndex.of(index.corpus), priors)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether a :meth:`save` to ``folder`` completed and its text index is unchanged."""
        if not (
            TextIndex.is_saved(spark, folder)
            and is_committed(spark, f"{folder}/priors")
        ):
            return False
        summary, priors = (
            spark.read.parquet(f"{folder}/{name}") for name in ("summary", "priors")
        )
        return summary.first().fit_id == priors.first().fit_id

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a service written by :meth:`save`. Serving requests never writes to ``folder``."""
        if not cls.is_saved(spark, folder):
            raise FileNotFoundError(f"{folder} holds no finished title service")
        index = replace(
            TextIndex.load(spark, folder), stored_vectors=Vectors.load(spark, folder)
        )
        priors = spark.read.parquet(f"{folder}/priors").first()
        return cls(index, TitleIndex.load(spark, folder), Priors(priors.m, priors.c))

    def save(self, folder: str) -> Self:
        """Write both indexes, the vectors and priors to ``folder``; return the stored service."""
        index = self.index.save(folder)
        index = replace(index, stored_vectors=index.vectors.save(folder))
        titles = self.titles.save(folder)
        prior_types = {"m": "long", "c": "double"}
        prior_columns = (
            F.lit(value).cast(prior_types[name]).alias(name)
            for name, value in asdict(self.priors).items()
        )
        summary = index.corpus.sparkSession.read.parquet(f"{folder}/summary")
        write_table(summary.select("fit_id", *prior_columns), f"{folder}/priors")
        return TitleService(index, titles, self.priors)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return each request with its status and recommendations, or one null-padded row if none.

        Only the requested films are compared against the corpus, once per distinct film.
        """
        with temporary_tables(requests.sparkSession) as retain:
            resolved = retain(self.titles.resolve(requests).drop("pattern", "title"))
        recs = recommend(
            self.index, self.priors, resolved.select("seed").dropna().distinct()
        )
        return lookup_join(resolved, recs, "seed", "left")

    def answer_or_search(self, requests: DataFrame) -> DataFrame:
        """Answer each request by title, falling back to a description search.

        ``source`` is ``title`` or ``description``; a request with no results gets one ``none`` row.
        """
        requests = requests.select("request_id", "pattern")
        source = F.col("source")
        by_title = materialize(self.answer(requests).dropna(subset="rank")).withColumns(
            {"source": F.lit("title"), "score": F.col("weighted_rating")}
        )
        unanswered = requests.join(by_title, "request_id", "left_anti")
        by_description = search_descriptions(
            unanswered, self.index, NUM_RECOMMENDATIONS
        ).withColumns({"source": F.lit("description"), "score": F.col("cosine")})
        results = by_title.unionByName(by_description, allowMissingColumns=True)
        return requests.join(results, "request_id", "left").select(
            "request_id",
            "rank",
            F.coalesce(source, F.lit("none")).alias("source"),
            "seed",
            "row_order",
            "title",
            "score",
        )


def search_descriptions(requests: DataFrame, index: TextIndex, k: int) -> DataFrame:
    """Return the top ``k`` description matches per request, using its ``pattern`` as keywords."""
    hits = index.search(requests.select("request_id", "pattern"), k)
    titles = index.corpus.select("row_order", "title")
    return hits.join(titles, F.col("neighbor") == F.col("row_order")).select(
        F.col("seed").alias("request_id"), "rank", "row_order", "title", "cosine"
    )
