"""Byte-level BPE vocabularies, loaded from rank files or ``tokenizer.json``."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

NO_RANK = np.iinfo(np.int32).max

# Bytes that ``tokenizer.json`` maps to the same code point; the rest map sequentially from U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and the merge ranks of adjacent token pairs."""

    tokens: pa.BinaryArray
    """Token bytes indexed by id; null for unused ids."""
    byte_ids: np.ndarray
    """The token id of each single byte."""
    pairs: pd.Index
    """A hash index of the mergeable token id pairs."""
    ranks: np.ndarray
    """The merge rank of each entry in ``pairs``, followed by a ``NO_RANK`` sentinel."""
    merged_ids: np.ndarray
    """The token id produced by each merge, indexed by rank."""
    whole_pieces: bool
    """Whether a piece found in the vocabulary is encoded as one token, bypassing merges."""

    @property
    def padding(self) -> int:
        """The padding id, which belongs to no token and never merges."""
        return len(self.tokens)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or ``NO_RANK`` if it does not merge."""
        keys = _pair_key(left.astype(np.int64), right, self.padding)
        return self.ranks[self.pairs.get_indexer(keys.ravel())].reshape(keys.shape)

    def rank_of_one(self, left: int, right: int) -> int:
        """Return the merge rank of a single pair; the scalar version of :meth:`rank_of`."""
        key = _pair_key(left, right, self.padding)
        return (
            int(self.ranks[self.pairs.get_loc(key)]) if key in self.pairs else NO_RANK
        )


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a ``.tiktoken`` or ``.json`` file, which only needs to exist on the submitting machine.

    A relative ``name`` is resolved against ``folder``, which defaults to ``TOKENIZER_DIR``.
    Special tokens are excluded, so their literal strings are tokenized as ordinary text.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", "")) / name
    if path.suffix == ".json":
        return _parse_tokenizer_json(json.loads(path.read_bytes()))
    lines = (line.split() for line in path.read_bytes().splitlines() if line)
    return build_vocabulary_from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def build_vocabulary_from_ranks(token_to_id: dict[bytes, int]) -> Vocabulary:
    """Build a vocabulary where any two tokens that concatenate to a third merge, ranked by its id."""
    merges = [
        (token[:split], token[split:], rank)
        for token, rank in token_to_id.items()
        for split in range(1, len(token))
        if token[:split] in token_to_id and token[split:] in token_to_id
    ]
    return _build_vocabulary(token_to_id, merges, whole_pieces=True)


def _parse_tokenizer_json(config: dict) -> Vocabulary:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_standard_split = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not uses_standard_split
        or config["normalizer"]
    ):
        raise ValueError(
            "only byte-level BPE with the usual split and no normalizer is supported"
        )
    remapped_bytes = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
    code_point_to_byte = dict(enumerate(remapped_bytes, 0x100))

    def decode_token(token: str) -> bytes:
        return token.translate(code_point_to_byte).encode("latin-1")

    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [
        (decode_token(left), decode_token(right), rank)
        for rank, (left, right) in enumerate(pairs)
    ]
    token_to_id = {
        decode_token(token): token_id for token, token_id in model["vocab"].items()
    }
    return _build_vocabulary(
        token_to_id, merges, whole_pieces=model.get("ignore_merges", False)
    )


def _build_vocabulary(
    token_to_id: dict[bytes, int],
    merges: list[tuple[bytes, bytes, int]],
    whole_pieces: bool,
) -> Vocabulary:
    if any(bytes([byte]) not in token_to_id for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    id_to_token = {token_id: token for token, token_id in token_to_id.items()}
    n_ids = max(id_to_token) + 1
    ranks = [rank for _, _, rank in merges]
    merged_ids = np.zeros(max(ranks, default=0) + 1, np.int32)
    merged_ids[ranks] = [token_to_id[left + right] for left, right, _ in merges]
    keys = [
        _pair_key(token_to_id[left], token_to_id[right], n_ids)
        for left, right, _ in merges
    ]
    return Vocabulary(
        tokens=pa.array(map(id_to_token.get, range(n_ids)), pa.binary()),
        byte_ids=np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        ),
        pairs=pd.Index(keys, np.int64),
        ranks=np.array([*ranks, NO_RANK], np.int32),
        merged_ids=merged_ids,
        whole_pieces=whole_pieces,
    )


def _pair_key(left, right, padding_id: int):
    return left * (padding_id + 1) + right
