"""Streaming jobs for catalog CSV exports and catalog updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.parsing import safe_int
from reelrank.operators.catalog import (
    deduplicate_films,
    drop_invalid_ids,
    cast_catalog,
    with_description,
)
from reelrank.operators.live_chart import StoredChart
from reelrank.operators.partitioning import lookup_join
from reelrank.operators.recommend import NUM_CANDIDATES
from reelrank.operators.updates import StoredCatalog
from reelrank.plans.inputs import Inputs
from reelrank.sources.commits import AppendTable
from reelrank.sources.deliveries import parse_catalog_files
from reelrank.sources.schemas import CATALOG_COLUMNS, to_ddl
from reelrank.sources.storage import materialize, resolve_output_dir
from reelrank.sources.tables import stream_table
from reelrank.streaming.runner import process_available_batches

_RECORD_SCHEMA = (
    f"file_id long, record_no long, {to_ddl(dict.fromkeys(CATALOG_COLUMNS, 'string'))}"
)
_LEDGER_SCHEMA = "file_id long, file_name string, n_records long, n_accepted long, n_quarantined long"
_NEIGHBOR_SCHEMA = "update_id long, rank int, id long, neighbor long, cosine double"


def stream_metadata_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally ingest catalog CSV files and return the ledger of record counts per file.

    Appends to ``accepted``, ``quarantined`` (no valid id) and ``ledger`` under ``metadata_files``.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/metadata_files"
    accepted = AppendTable(spark, f"{job_dir}/accepted", _RECORD_SCHEMA)
    quarantined = AppendTable(spark, f"{job_dir}/quarantined", _RECORD_SCHEMA)
    ledger = AppendTable(spark, f"{job_dir}/ledger", _LEDGER_SCHEMA)
    has_valid_id = safe_int(F.col("id")).isNotNull()

    def process_batch(files_df: DataFrame, version: int) -> None:
        records = materialize(parse_catalog_files(files_df))
        accepted.commit(version, records.filter(has_valid_id))
        quarantined.commit(version, records.filter(~has_valid_id))
        counts = records.groupBy("file_id").agg(
            F.count("*").alias("n_records"),
            F.count_if(has_valid_id).alias("n_accepted"),
            F.count_if(~has_valid_id).alias("n_quarantined"),
        )
        ledger.commit(version, files_df.join(counts, "file_id", "left").fillna(0))

    export_stream = stream_table(spark, data_dir, "export_files", files_per_batch)
    process_available_batches(
        export_stream.filter(F.col("kind") == "metadata"), job_dir, process_batch
    )
    return ledger.read()


def stream_top_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply streaming updates to the stored catalog and its top chart, and return the latest chart.

    Stores ``catalog``, ``quarantined_updates`` and one ``chart`` per version under ``live_chart``,
    along with ``tallies`` and ``contenders``, which avoid a full catalog scan in each batch.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_chart"
    catalog = StoredCatalog(spark, job_dir)
    chart = StoredChart(spark, job_dir)

    def process_batch(updates: DataFrame, version: int) -> None:
        catalog.take_in(updates, version)
        chart.catch_up(catalog)

    catalog.start(deduplicate_films(Inputs(spark, data_dir).catalog))
    chart.catch_up(catalog)
    process_available_batches(
        stream_table(spark, data_dir, "metadata_updates", files_per_batch),
        job_dir,
        process_batch,
    )
    return chart.latest()


def stream_new_film_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Find the nearest corpus films for each update to an out-of-corpus film, without refitting.

    Stores the ``text_index`` once and appends to ``neighbors``, under ``new_film_neighbors``.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/new_film_neighbors"
    index = Inputs(spark, data_dir).stored_text_index(f"{job_dir}/text_index")
    neighbors = AppendTable(spark, f"{job_dir}/neighbors", _NEIGHBOR_SCHEMA)

    def process_batch(updates: DataFrame, version: int) -> None:
        new_film_updates = lookup_join(
            updates, index.corpus.select("id").distinct(), "id", "left_anti"
        )
        nearest_neighbors = index.search(
            new_film_updates.select("update_id", "description"), NUM_CANDIDATES
        )
        neighbors.commit(
            version,
            nearest_neighbors.join(updates, F.col("seed") == F.col("update_id")),
        )

    update_stream = stream_table(spark, data_dir, "metadata_updates", files_per_batch)
    upserts = drop_invalid_ids(cast_catalog(update_stream)).filter(
        ~F.col("removed").eqNullSafe(True)
    )
    descriptions = with_description(upserts).select("update_id", "id", "description")
    process_available_batches(
        descriptions.dropDuplicates(["update_id"]), job_dir, process_batch
    )
    return neighbors.read()
