"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Two texts that share ``window + k - 1`` consecutive words are guaranteed to share a fingerprint
hash, whose positions locate the match. Uses only column expressions: no shuffles or Python UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.binding import evaluate_once

# Kana and Han are written without spaces, so each of their characters counts as a word.
_CJK_CHARS = r"\x{3040}-\x{30ff}\x{3400}-\x{9fff}"
_WORD_CHARS = r"\p{L}\p{N}\p{M}"
_WORD_PATTERN = (
    rf"[{_WORD_CHARS}&&[^{_CJK_CHARS}]]+|[{_CJK_CHARS}]|\A[^{_WORD_CHARS}]++\z"
)
_LOW_32_BITS_MASK = 2**32 - 1


def fingerprint_documents(
    df: DataFrame, k: int = 5, window: int = 8, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``fingerprint`` column (see :func:`winnow`).

    Fingerprints are deterministic and require no shuffle. Empty input gives empty output.
    """
    return df.withColumn("fingerprint", winnow(F.col(text_col), k, window))


def winnow(text: Column, k: int = 5, window: int = 8) -> Column:
    """Compute a text's fingerprint as ``(hash, position)`` entries ordered by position.

    Words are runs of letters and digits; case, spacing and punctuation are ignored. The minimum of
    every ``window`` consecutive k-gram hashes is selected, taking the rightmost on ties.
    ``position`` is the zero-based word offset. A text shorter than a full k-gram or window yields
    one entry, as does a symbol-only text, which is treated as a single token. A null or empty text
    yields no entries.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be positive")
    return select_minima(compute_kgram_hashes(text, k), window)


def compute_kgram_hashes(text: Column, k: int) -> Column:
    """Compute the rolling hash of each word k-gram as a cyclic polynomial of its word hashes.

    An expression cannot carry state along an array, so all positions are updated together: each of
    ``k - 1`` passes rotates every hash by one bit and XORs in the next word's, or 0 past the end.
    """
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )

    def update_hash(kgram_hash: Column, word_hash: Column) -> Column:
        rotated = F.shiftleft(kgram_hash, 1).bitwiseOR(
            F.shiftrightunsigned(kgram_hash, 63)
        )
        return rotated.bitwiseXOR(F.coalesce(word_hash, F.lit(0).cast("long")))

    def compute_rolling_hashes(word_hashes: Column) -> Column:
        kgram_hashes = word_hashes
        for offset in range(1, k):
            kgram_hashes = F.zip_with(
                kgram_hashes, _slice_from(word_hashes, offset), update_hash
            )
        return _keep_complete_windows(kgram_hashes, F.size(word_hashes), k)

    return evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), compute_rolling_hashes
    )


def select_minima(hashes: Column, window: int) -> Column:
    """Return ``(hash, position)`` of each window's minimum hash, comparing the upper 32 bits."""

    def compute_window_minima(kgram_hashes: Column) -> Column:
        # A key's lower 32 bits decrease with position, so ties resolve to the rightmost hash.
        min_keys = F.transform(
            kgram_hashes, lambda h, i: h.bitwiseOR(_LOW_32_BITS_MASK).bitwiseXOR(i)
        )
        span = 1
        while span < window:
            offset = min(span, window - span)
            min_keys = _min_with_shifted(min_keys, offset)
            span = span + offset

        def decode_key(key: Column) -> Column:
            position = F.bitwise_not(key).bitwiseAND(_LOW_32_BITS_MASK).cast("int")
            return F.struct(
                F.get(kgram_hashes, position).alias("hash"), position.alias("position")
            )

        return F.transform(
            F.array_distinct(
                _keep_complete_windows(min_keys, F.size(kgram_hashes), window)
            ),
            decode_key,
        )

    return evaluate_once(hashes, compute_window_minima)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    left_hashes = left["hash"]
    right_hashes = right["hash"]
    similarity = F.try_divide(
        F.size(F.array_intersect(left_hashes, right_hashes)),
        F.size(F.array_union(left_hashes, right_hashes)),
    )
    return F.coalesce(similarity, F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``hash:position`` entries with hexadecimal hashes."""
    entries = F.transform(
        fingerprint, lambda e: F.concat_ws(":", F.hex(e["hash"]), e["position"])
    )
    return F.array_join(entries, ",")


def _min_with_shifted(keys: Column, offset: int) -> Column:
    return evaluate_once(
        keys,
        lambda arr: F.zip_with(
            arr, _slice_from(arr, offset), lambda a, b: F.least(a, b)
        ),
    )


def _slice_from(values: Column, start: int) -> Column:
    return F.slice(values, start + 1, F.size(values))


def _keep_complete_windows(
    results: Column, n_items: Column, window_size: int
) -> Column:
    """Keep the ``results`` of complete windows, or only the first result if none is complete."""
    return F.slice(results, 1, F.greatest(n_items - window_size + 1, F.lit(1)))
