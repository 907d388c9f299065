"""Tests for tasks that receive a batch containing only empty strings."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import bpe, packing, quality, toxicity
from reelrank.llm.secret_candidates import find_candidates_batch
from reelrank.llm.vocabulary import build_vocabulary_from_ranks
from reelrank.llm.words import build_shingle_sets


@pytest.mark.parametrize("n_texts", [1, 3])
def test_batch_functions_handle_empty_texts(n_texts):
    texts = pa.array([""] * n_texts)
    empty_lists = [[]] * n_texts
    vocabulary = build_vocabulary_from_ranks(
        {bytes([byte]): byte for byte in range(256)}
    )
    ids = bpe.encode_texts(texts, vocabulary)
    assert (
        ids.to_pylist()
        == build_shingle_sets(texts, 5).to_pylist()
        == find_candidates_batch(texts)
        == empty_lists
    )
    assert bpe.decode_ids(ids, vocabulary).to_pylist() == [b""] * n_texts
    *_, terminated_ids = packing._tokenize(texts, vocabulary, 1, np.dtype("<u2"))
    assert terminated_ids.to_pylist() == [b"\1\0"] * n_texts
    for features in (toxicity.term_counts(texts), quality.text_features(texts)):
        assert features.row_sums(features.values).tolist() == [0] * n_texts
