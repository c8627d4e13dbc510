"""Vectorised helpers for the kernels: batch tokenization, byte n-grams and ragged arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sentinel bytes for the start and end of a text or word. They never occur in valid UTF-8.
BEGIN, END = 0xFE, 0xFF


@dataclass(frozen=True)
class TokenizedTexts:
    """A dictionary-encoded batch: ``vocabulary[ids[i]]`` is a token of text ``owners[i]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace. A null text yields no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = token_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
    text_indices = run_ids(pc.list_value_length(token_lists).to_numpy())[non_empty]
    return TokenizedTexts(
        encoded.dictionary,
        ids[non_empty],
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the length of each. Nulls count as empty."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and ``END`` sentinel, and the n-gram count per text.

    Each n-gram is packed into an integer with its last byte least significant, so masking gives its
    suffixes and shifting gives its context. Texts are left-padded with ``BEGIN`` sentinels.
    """
    data, lengths = to_utf8_bytes(texts)
    ngram_counts = lengths + 1
    stream = np.insert(data, np.cumsum(lengths), END)
    padded = np.concatenate([np.full(7, BEGIN, np.uint8), stream])
    windows = np.ndarray(len(stream), ">u8", padded, strides=(1,))
    ngrams = windows.astype(np.uint64).view(np.int64)
    ngrams &= low_bytes_mask(order)
    starts = run_offsets(ngram_counts)
    padding = int.from_bytes(bytes([BEGIN]) * order)
    for prefix_len in range(1, order):
        indices = starts[ngram_counts >= prefix_len] + prefix_len - 1
        ngrams[indices] = ngrams[indices] & low_bytes_mask(
            prefix_len
        ) | padding & ~low_bytes_mask(prefix_len)
    return ngrams, ngram_counts


def low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return (mixed ^ mixed >> 31).view(np.int64)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each value's index."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, given the sizes of consecutive runs."""
    return np.cumsum(sizes, dtype=np.int64) - sizes


def run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.repeat(starts - run_offsets(sizes), sizes) + np.arange(sizes.sum())
