"""Tests that matrix BPE matches the reference tokenizers' ids and decodes to the original bytes."""

import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm import batches, bpe
from reelrank.llm.vocabulary import build_vocabulary_from_ranks, load_vocabulary
from tests.helpers import get_physical_plan
from tests.llm.helpers import random_text, table

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
EDGE_CASE_TEXTS = [
    "",
    " ",
    "'",
    "re it's we'll 'll ''s x'd've I'M 'r",
    "e a  b\n\n c\t\td  e \x1c\x85 f   ",
    "Größe 12,5 ½ 日本語のテキスト 🎬🎬 é \0 <|endoftext|>",
    "a" * 255 + " " + "a" * 256 + " " + "a" * 20_000,
    " " * 3000 + "=-" * 700,
    random_text(random.Random(1), 2000).replace(" ", ""),
]


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_ranks() -> dict[bytes, int]:
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode_to_ids(texts: list[str], vocabulary) -> list[list[int]]:
    return bpe.encode_texts(pa.array(texts, pa.string()), vocabulary).to_pylist()


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(RANK_FILE)


@pytest.fixture(scope="module")
def encoding():
    return make_tiktoken_encoding(load_ranks())


def test_edge_case_token_ids_match_tiktoken(vocabulary, encoding):
    assert encode_to_ids(EDGE_CASE_TEXTS, vocabulary) == encoding.encode_ordinary_batch(
        EDGE_CASE_TEXTS
    )


def test_unicode_tokenization_matches_tiktoken(vocabulary, encoding):
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts = [
        "".join(
            f"a{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points
        )
    ]
    assert encode_to_ids(texts, vocabulary) == encoding.encode_ordinary_batch(texts)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(" \n'stremvld1é.　", max_size=14), min_size=1, max_size=12))
def test_batched_texts_are_encoded_independently(vocabulary, encoding, texts):
    assert encode_to_ids(texts, vocabulary) == [
        encoding.encode_ordinary(text) for text in texts
    ]


def test_json_vocabulary_matches_huggingface_tokenizers():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in EDGE_CASE_TEXTS
    ]
    assert (
        encode_to_ids(EDGE_CASE_TEXTS, load_vocabulary("byte_bpe_50k.json")) == expected
    )


@pytest.mark.parametrize("seed", range(5))
def test_ties_and_unordered_ranks_merge_leftmost_first(seed):
    rng = random.Random(seed)
    multibyte_tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(40)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        multibyte_tokens, len(multibyte_tokens)
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("aab", k=length))
        for length in (*range(1, 70), 256, 257, 900)
    ]
    assert encode_to_ids(
        texts, build_vocabulary_from_ranks(ranks)
    ) == make_tiktoken_encoding(ranks).encode_ordinary_batch(texts)


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        build_vocabulary_from_ranks({b"a": 0})


def test_dataframe_encode_decode_round_trip(spark, vocabulary, encoding):
    text_exceeding_slice = "night train " * (batches._SLICE_SIZE // 11)
    texts = [*EDGE_CASE_TEXTS, text_exceeding_slice, None, "twice", "twice"]
    rows = [(text, "old", None, 7) for text in texts]
    docs_df = table(
        spark, "text string, ids string, decoded int, `a.b` int", rows
    ).coalesce(1)
    result_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert "Exchange" not in get_physical_plan(result_df)
    assert result_df.toArrow().to_pydict() == {
        "text": texts,
        "a.b": [7] * len(texts),
        "ids": [encoding.encode_ordinary(text or "") for text in texts],
        "decoded": [(text or "").encode() for text in texts],
    }
    assert bpe.decode(bpe.encode(docs_df.limit(0), vocabulary), vocabulary).isEmpty()


def test_unknown_ids_decode_to_null(vocabulary, encoding):
    token_ids = pa.array(
        [encoding.encode("ok"), [], None, [None], [-1], [5, 10**6]],
        pa.list_(pa.int32()),
    )
    assert bpe.decode_ids(token_ids, vocabulary).to_pylist() == [
        b"ok",
        b"",
        None,
        None,
        None,
        None,
    ]
