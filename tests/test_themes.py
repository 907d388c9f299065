"""Tests for the shuffle behavior of the clustering steps."""

from reelrank.models import themes
from reelrank.operators.similarity.vectors import pack_vectors
from tests.helpers import create_df, get_physical_plan, collect_sorted


def test_common_term_is_replicated_once_per_block_without_shuffling_postings(spark):
    postings = [
        (item, term, 1.0 + item * term, 500) for item in range(500) for term in range(3)
    ]
    schema = "item bigint, feature bigint, weight double, frequency bigint"
    term_sums = create_df(
        spark, "features bigint, total double", [(0, 1.0), (1, 2.0), (2, 4.0)]
    )
    with themes._cache_vector_blocks(
        pack_vectors(create_df(spark, schema, postings))
    ) as entries:
        assert (
            sum(len(term.blocks) for term in entries.terms.collect())
            <= 3 * entries.n_blocks
        )
        totals = (
            entries.with_terms(term_sums)
            .groupBy("block", "item")
            .sum("total")
            .drop("block")
        )
        assert "hashpartitioning(block" not in get_physical_plan(totals)
        assert collect_sorted(totals) == [(item, 7.0) for item in range(500)]
    assert not (entries.postings.is_cached or entries.terms.is_cached)
