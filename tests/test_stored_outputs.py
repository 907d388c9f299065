"""Tests for persisted job outputs and rerun behavior."""

import pyarrow.parquet as pq
import pytest

from reelrank.cli import build_parser, main
from reelrank.plans import charts, ingest, rebuild
from reelrank.plans.inputs_sql import CATALOG, IS_LINKED, UPDATED_FILMS, build_query
from reelrank.sources.schemas import SchemaError
from tests import awkward_tables
from tests.helpers import assert_same_table, run_sql, read_input_rows, collect_sorted
from tests.test_jobs_match_sql import SQL_BY_JOB


def test_every_catalog_row_is_cleaned_or_quarantined(
    spark, awkward_dir, empty_dir, tmp_path
):
    cleaned = ingest.clean_catalog(spark, awkward_dir, output_dir=tmp_path)
    valid_keys = {row.row_order for row in cleaned.collect()}
    raw_rows = read_input_rows(awkward_dir, "movies_metadata")
    rejected_rows = [row for row in raw_rows if row["row_order"] not in valid_keys]
    quarantined = spark.read.parquet(f"{tmp_path}/quarantined_rows").select(
        "row_order", "id"
    )
    assert collect_sorted(quarantined) == sorted(
        (row["row_order"], row["id"]) for row in rejected_rows
    )

    assert ingest.clean_catalog(spark, empty_dir, output_dir=tmp_path).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/quarantined_rows").isEmpty()


def test_invalid_votes_are_quarantined(spark, awkward_dir, tmp_path):
    ingest.current_ratings(spark, awkward_dir, output_dir=tmp_path)
    votes = read_input_rows(awkward_dir, "ratings")
    n_invalid = sum(not 0.5 <= (vote["rating"] or 0) <= 5 for vote in votes)
    assert spark.read.parquet(f"{tmp_path}/quarantined_votes").count() == n_invalid > 0


def test_export_is_partitioned_by_chart_and_overwritten_on_rerun(
    spark, empty_dir, tmp_path
):
    genres = ["Kid's / None: 50%", "Mélo", "Mèlo", "crime", "Crime", "", "long " * 99]
    film = {
        "row_order": 1,
        "genres": repr([{"name": name} for name in genres]),
        "vote_average": 7,
    }
    data_dir = awkward_tables.write(tmp_path, {"movies_metadata": [film]})
    exported = charts.chart_export(spark, data_dir, output_dir=tmp_path)
    names = sorted({row.chart for row in exported.collect()})
    assert set(names) == {
        "overall",
        "top10:Crime",
        *(f"top20:{name}" for name in genres),
    }
    partitions = (pq.read_table(path) for path in tmp_path.glob("charts/*/"))
    assert sorted(table["chart"].unique().to_pylist() for table in partitions) == [
        [n] for n in names
    ]
    assert charts.chart_export(spark, empty_dir, output_dir=tmp_path).isEmpty()


def test_ranking_is_stored_in_rank_order(spark, awkward_dir, tmp_path):
    charts.full_ranking(spark, awkward_dir, output_dir=tmp_path)
    ranks = pq.read_table(tmp_path / "full_ranking")["rank"].to_pylist()
    assert ranks and ranks == list(range(1, len(ranks) + 1))


def test_catalog_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        films = ingest.catalog_upsert(spark, awkward_dir, output_dir=tmp_path)
    assert_same_table(
        films.toArrow(), run_sql(awkward_dir, SQL_BY_JOB["catalog_upsert"])
    )
    assert spark.read.parquet(f"{tmp_path}/catalog/version=2").isEmpty()
    invalid_sql = build_query(
        CATALOG, UPDATED_FILMS, "SELECT update_id FROM updates WHERE id IS NULL"
    )
    quarantined = spark.read.parquet(f"{tmp_path}/quarantined_updates").select(
        "update_id"
    )
    assert_same_table(quarantined.toArrow(), run_sql(awkward_dir, invalid_sql))


def test_incremental_vocabulary_refresh_matches_full_refresh(
    spark, awkward_dir, tmp_path
):
    tables = awkward_tables.build_tables()
    earlier_dir = awkward_tables.write(
        tmp_path, tables | {"metadata_updates": tables["metadata_updates"][:30]}
    )
    for data_dir in (earlier_dir, awkward_dir, awkward_dir):
        drift = ingest.vocabulary_refresh(spark, data_dir, output_dir=tmp_path)
    assert_same_table(
        drift.toArrow(), run_sql(awkward_dir, SQL_BY_JOB["vocabulary_refresh"])
    )
    doc_count_sql = f"SELECT count(*) AS n_docs FROM updated_films WHERE {IS_LINKED}"
    stored = spark.read.parquet(
        f"{tmp_path}/corpus_vocabulary/document_count/version=3"
    )
    assert_same_table(
        stored.toArrow(),
        run_sql(awkward_dir, build_query(CATALOG, UPDATED_FILMS, doc_count_sql)),
    )


def test_rebuild_validates_all_inputs_before_writing(spark, tmp_path):
    data_dir = awkward_tables.write(tmp_path, {})
    pq.write_table(
        awkward_tables.to_arrow_table("stop_words", []),
        tmp_path / "title_requests.parquet",
    )
    with pytest.raises(SchemaError, match="title_requests"):
        rebuild.rebuild_all_outputs(spark, data_dir, output_dir=tmp_path / "output")
    assert not (tmp_path / "output").exists()


def test_cli_requires_output_dir_for_jobs_that_write(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["stream_vote_totals", "data"])
    assert "required: --output-dir" in capsys.readouterr().err


def test_cli_runs_job(spark, awkward_dir, tmp_path, capsys):
    options = ["--genre", "Drama", "--k", "2", "--save", f"{tmp_path}/chart"]
    main(["genre_chart", awkward_dir, *options])
    assert "weighted_rating" in capsys.readouterr().out
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/chart").select("rank")) == [
        (1,),
        (2,),
    ]
