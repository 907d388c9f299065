"""Incremental maintenance of the top chart as the catalog changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.parsing import truncate_int
from reelrank.functions.scoring import comparable
from reelrank.operators.charts import VOTE_PERCENTILE, Priors, chart, score_films
from reelrank.operators.updates import StoredCatalog
from reelrank.sources.commits import AppendTable, KeyedTable
from reelrank.sources.storage import materialize

_MEASURES = ["vote_count", "vote_average"]
_HISTOGRAM_KEYS = ["measure", "value"]
_HISTOGRAM_SCHEMA = "measure string, value double, n_films long"
_FILM_SCHEMA = "id long, title string, vote_count long, vote_average double"


class StoredChart:
    """The chart for each version of a :class:`StoredCatalog`, persisted under ``folder``.

    ``tallies`` holds histograms of films by vote count and by rating. It is updated with integer
    deltas, so the priors derived from it never drift. ``contenders`` stores the films sorted by
    vote count, so that reads can skip those below the vote threshold.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.tallies = KeyedTable(
            spark, f"{folder}/tallies", _HISTOGRAM_SCHEMA, _HISTOGRAM_KEYS, n_hashed=0
        )
        self.contenders = KeyedTable(
            spark,
            f"{folder}/contenders",
            _FILM_SCHEMA,
            ["vote_count", "id"],
            n_hashed=0,
        )
        self.charts = AppendTable(
            spark,
            f"{folder}/chart",
            f"rank int, {_FILM_SCHEMA}, weighted_rating double",
        )

    def catch_up(self, catalog: StoredCatalog) -> None:
        """Commit a chart for each unprocessed catalog version, reading only its changed films."""
        for version in sorted(
            set(catalog.states.versions()) - set(self.charts.versions())
        ):
            removed, added = (
                df.select("id", "title", *_MEASURES) for df in catalog.turnover(version)
            )
            removed = materialize(removed)
            self.contenders.replace(version, removed, added)
            self.tallies.commit(version, self._changed_tallies(removed, added, version))
            priors = self._priors(version)
            films = self.contenders.read(
                version + 1, F.col("vote_count") >= (priors.m or 0)
            )
            self.charts.commit(version, chart(score_films(films, priors), key="id"))

    def latest(self) -> DataFrame:
        """Return the chart for the latest processed version."""
        return self.charts.changes(self.charts.versions()[-1])

    def _changed_tallies(
        self, removed: DataFrame, added: DataFrame, version: int
    ) -> DataFrame:
        signed = added.withColumn("sign", F.lit(1)).union(
            removed.withColumn("sign", F.lit(-1))
        )
        deltas = (
            signed.unpivot("sign", _MEASURES, *_HISTOGRAM_KEYS)
            .dropna()
            .groupBy(*_HISTOGRAM_KEYS)
            .agg(F.sum("sign").alias("change"))
        )
        n_films = F.zeroifnull("n_films") + F.col("change")
        return deltas.join(self.tallies.read(version), _HISTOGRAM_KEYS, "left").select(
            *_HISTOGRAM_KEYS, n_films.alias("n_films"), (n_films == 0).alias("deleted")
        )

    def _priors(self, version: int) -> Priors:
        def when_measure(measure: str, value: Column) -> Column:
            return F.when(F.col("measure") == measure, value)

        value, n_films = F.col("value"), F.col("n_films")
        m = F.percentile(when_measure("vote_count", value), VOTE_PERCENTILE, n_films)
        c = F.sum(when_measure("vote_average", value * n_films)) / F.sum(
            when_measure("vote_average", n_films)
        )
        return Priors(
            *self.tallies.read(version + 1).agg(truncate_int(comparable(m)), c).first()
        )
