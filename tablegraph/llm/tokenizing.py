"""Batch-encode texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablegraph.llm.arrays import split_words, run_offsets

_MAX_CACHED_WORDS = 1_500_000
_WORDS_PER_CALL = 20_000
_WORDS_PER_LINE = 200
_PROBE_TEXT = "One  word,\tthen\r\nanother's 12 é. "


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Load an encoder from tokenizer JSON. Each worker reuses the encoder and its word cache."""
    # Spark already runs a worker on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_str(definition))


class Encoder:
    """Produces the same ids as the tokenizer, without special tokens, padding or truncation.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded once and cached, which is many times faster.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        text_ids, *word_ids = self._encode_each(
            [_PROBE_TEXT, *_PROBE_TEXT.split()]
        ).to_pylist()
        has_spanning_tokens = any(
            len(t.content.split()) != 1
            for t in tokenizer.get_added_tokens_decoder().values()
        )
        self._by_word = text_ids == list(chain(*word_ids)) and not has_spanning_tokens
        self._words = pa.array([], pa.string())
        self._ids = self._encode_each([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the count per text. Nulls are treated as empty."""
        if not self._by_word:
            id_lists = self._encode_each(texts.fill_null("").to_pylist())
            return id_lists.flatten().to_numpy(), np.diff(id_lists.offsets)
        words = split_words(texts)
        id_lists = self._recall(words.vocabulary.cast(pa.string())).take(words.ids)
        offsets = id_lists.offsets.to_numpy()[np.append(0, np.cumsum(words.counts))]
        return id_lists.flatten().to_numpy(), np.diff(offsets)

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        """Look up the token ids of each distinct word, encoding and storing any cache misses."""
        vocab_idx = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        misses = vocabulary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        encoded = [
            self._encode_words(misses.slice(start, _WORDS_PER_CALL))
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        id_lists = self._ids.take(cache_idx)
        if len(self._words) > _MAX_CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            self._words, self._ids = (
                a[: _MAX_CACHED_WORDS // 2] for a in (self._words, self._ids)
            )
        return id_lists

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words joined into lines to reduce overhead, then split the ids by offset."""
        word_list = words.to_pylist()
        line_starts = range(0, len(word_list), _WORDS_PER_LINE)
        lines = [
            " ".join(word_list[start : start + _WORDS_PER_LINE])
            for start in line_starts
        ]
        word_offsets = run_offsets(pc.utf8_length(words).to_numpy() + 1)
        ids, positions = [], []
        for start, encoding in zip(
            line_starts, self._tokenizer.encode_batch(lines, add_special_tokens=False)
        ):
            ids += encoding.ids
            positions.append(
                np.fromiter((span[0] for span in encoding.offsets), np.int64)
                + word_offsets[start]
            )
        list_offsets = np.append(
            np.searchsorted(np.concatenate(positions), word_offsets), len(ids)
        )
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), pa.array(ids, pa.uint32())
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
