"""Input tables and derived DataFrames shared across jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.catalog import (
    drop_invalid_ids,
    movie_films,
    restrict_to_links,
    cast_catalog,
    with_description,
)
from reelrank.operators.charts import Priors, fit_priors
from reelrank.operators.ratings import get_latest_ratings
from reelrank.operators.tfidf import Analyzer, TextIndex
from reelrank.operators.title_service import TitleService
from reelrank.sources.storage import materialize
from reelrank.sources.tables import read_stop_words, read_table

CORPUS_COLUMNS = (
    "row_order",
    "id",
    "title",
    "genres",
    "year",
    "vote_average",
    "vote_count",
    "description",
)


@dataclass(eq=False)
class Inputs:
    """Lazily built inputs for a single job, based on the tables in ``data_dir``.

    Set ``index_dir`` to load a saved text index instead of fitting one.
    """

    spark: SparkSession
    data_dir: str
    index_dir: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    def requests(self, name: str) -> DataFrame:
        """Read a request log and drop duplicate rows."""
        return self.table(name).distinct()

    @cached_property
    def raw_catalog(self) -> DataFrame:
        """The raw ``movies_metadata`` table."""
        return self.table("movies_metadata")

    @cached_property
    def catalog(self) -> DataFrame:
        """The typed catalog, including rows with invalid or duplicate ids."""
        return cast_catalog(self.raw_catalog)

    @cached_property
    def priors(self) -> Priors:
        """The vote threshold and mean rating computed over the full catalog."""
        return fit_priors(self.catalog)

    @cached_property
    def described_catalog(self) -> DataFrame:
        """Catalog rows with a valid id and an added ``description`` column."""
        return with_description(drop_invalid_ids(self.catalog)).select(*CORPUS_COLUMNS)

    @cached_property
    def corpus(self) -> DataFrame:
        """Films eligible for recommendation: ``described_catalog`` filtered to ``links_small``."""
        return restrict_to_links(self.described_catalog, self.table("links_small"))

    @cached_property
    def analyzer(self) -> Analyzer:
        """The text analyzer, configured with the ``stop_words`` table."""
        return Analyzer(read_stop_words(self.spark, self.data_dir))

    @cached_property
    def text_index(self) -> TextIndex:
        """The TF-IDF index of the corpus."""
        if self.index_dir:
            return TextIndex.load(self.spark, self.index_dir)
        return TextIndex(materialize(self.corpus), self.analyzer)

    @cached_property
    def title_service(self) -> TitleService:
        """The service for title requests, reusing any artifacts saved in ``index_dir``."""
        if self.index_dir and TitleService.is_saved(self.spark, self.index_dir):
            return TitleService.load(self.spark, self.index_dir)
        return TitleService.of(self.text_index, self.priors)

    def stored_text_index(self, folder: str) -> TextIndex:
        """Return the index in ``folder``, first saving :attr:`text_index` if none exists."""
        if TextIndex.is_saved(self.spark, folder):
            return TextIndex.load(self.spark, folder)
        return self.text_index.save(folder)

    def stored_title_service(self, folder: str) -> TitleService:
        """Return the service in ``folder``, first saving :attr:`title_service` if none exists."""
        if not TitleService.is_saved(self.spark, folder):
            self.title_service.save(folder)
        return TitleService.load(self.spark, folder)

    @cached_property
    def movie_films(self) -> DataFrame:
        """The mapping from the ``movie_id`` used in ratings to the film's typed catalog columns."""
        return movie_films(self.catalog, self.table("links_full"))

    @cached_property
    def ratings(self) -> DataFrame:
        """The latest rating for each user and movie."""
        return materialize(get_latest_ratings(self.table("ratings")))
