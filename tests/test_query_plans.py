"""Test that physical plans include the optimizations needed to scale."""

import re

from reelrank.plans import charts, profile
from reelrank.plans.inputs import Inputs
from reelrank.sources.deliveries import parse_catalog_files
from reelrank.sources.tables import read_table
from tests.helpers import get_physical_plan


def test_vote_count_filter_is_pushed_down_to_scan(spark, awkward_dir):
    plan = get_physical_plan(charts.top_chart(spark, awkward_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(vote_count,500\)", plan)
    assert "TakeOrderedAndProject" in plan and "overview" not in plan


def test_report_prunes_unused_columns(spark, awkward_dir):
    plan = get_physical_plan(profile.rating_by_vote_count(spark, awkward_dir))
    assert "ReadSchema: struct<vote_average:double,vote_count:bigint>" in plan


def test_genre_lists_are_parsed_once_per_row(spark, awkward_dir):
    assert (
        get_physical_plan(charts.top_by_genre(spark, awkward_dir)).count(
            "regexp_extract_all(genres"
        )
        == 1
    )
    assert "regexp" not in get_physical_plan(
        charts.genre_local_chart(spark, awkward_dir)
    )


def test_catalog_files_are_scanned_once(spark, awkward_dir):
    files = read_table(spark, awkward_dir, "export_files")
    assert get_physical_plan(parse_catalog_files(files)).count("Location:") == 1


def test_text_index_tokenizes_corpus_once(spark, awkward_dir):
    index = Inputs(spark, awkward_dir).text_index
    assert "description" not in get_physical_plan(index.weights) + get_physical_plan(
        index.vocabulary
    )
