"""Job that builds all serving tables in a single run."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.charts import (
    CHART_COLUMNS,
    join_genre_charts,
    chart,
    select_chart_columns,
    build_genre_charts,
    score_films,
)
from reelrank.operators.profiling import table_shapes
from reelrank.plans.charts import GENRE_ANSWER_COLUMNS, ranking_rows
from reelrank.plans.ingest import clean_rows, invalid_id_rows
from reelrank.plans.inputs import Inputs
from reelrank.plans.recommendations import TITLE_ANSWER_COLUMNS
from reelrank.plans.similarity import WEIGHT_COLUMNS, corpus_rows
from reelrank.sources.storage import materialize, resolve_output_dir, write_if_absent
from reelrank.sources.tables import fingerprint

INPUT_TABLES = (
    "movies_metadata",
    "links_small",
    "stop_words",
    "genre_requests",
    "title_requests",
)


def rebuild_all_outputs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the clean catalog, charts, text index and answers; return each table's shape.

    All inputs are validated before anything is written. Completed tables in ``output_dir`` are
    skipped and partial ones are rewritten, so an interrupted run can resume. Raises
    ``ValueError`` if ``output_dir`` was built from different input files.
    """
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    for name in INPUT_TABLES:
        inputs.table(name)
    input_fingerprint = fingerprint(spark, data_dir, INPUT_TABLES)
    if (
        write_if_absent(
            spark, f"{output_path}/built_from", lambda: input_fingerprint
        ).first()
        != input_fingerprint.first()
    ):
        raise ValueError(
            f"{output_path} was built from other input files; choose a new output_dir"
        )

    @cache
    def get_scored_films() -> DataFrame:
        return materialize(
            select_chart_columns(score_films(inputs.catalog, inputs.priors))
        )

    def build_genre_answers() -> DataFrame:
        answers = join_genre_charts(
            inputs.requests("genre_requests"), outputs["top_by_genre"]
        )
        return answers.select(*GENRE_ANSWER_COLUMNS)

    def build_title_answers() -> DataFrame:
        answers = inputs.title_service.answer(inputs.requests("title_requests"))
        return answers.select(*TITLE_ANSWER_COLUMNS)

    builders = {
        "clean_catalog": lambda: clean_rows(inputs),
        "invalid_id_rows": lambda: invalid_id_rows(spark, data_dir),
        "full_ranking": lambda: ranking_rows(get_scored_films()).orderBy("rank"),
        "top_chart": lambda: chart(get_scored_films()).select("rank", *CHART_COLUMNS),
        "top_by_genre": lambda: build_genre_charts(get_scored_films()),
        "linked_corpus": lambda: corpus_rows(inputs.corpus),
        "fit_vocabulary": lambda: inputs.text_index.vocabulary,
        "build_text_index": lambda: inputs.text_index.weights.select(*WEIGHT_COLUMNS),
        "answer_genre_requests": build_genre_answers,
        "answer_title_requests": build_title_answers,
    }
    outputs: dict[str, DataFrame] = {}
    for name, build in builders.items():
        outputs[name] = write_if_absent(spark, f"{output_path}/{name}", build)
    return table_shapes(outputs, "output_name")
