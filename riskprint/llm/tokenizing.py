"""Load pretrained tokenizers from files and apply them to batches of texts inside Spark tasks."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskprint.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    slices_by_size,
    unpack_binary,
)
from riskprint.llm.texts import code_point_offsets
from riskprint.sources import files

# Pre-tokenization pattern for byte-level BPE. The group before ``\s+(?!\S)`` does not change any match: it consumes
# long whitespace runs in blocks, since matching a million characters one at a time overflows the regex engine's stack.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"""

MAX_REMEMBERED_WORDS = 1_000_000
MAX_REMEMBERED_BYTES = 32 << 20

_PROBE_TEXT = "It's  a\tprobe, (of) 12 words\n\nand <b> Ünï code . "


def read_tokenizer_file(
    spark: SparkSession, name: str, folder: str | None = None
) -> bytes:
    """Read a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return files.read_bytes(
        spark,
        files.join(
            folder or "file://" + os.path.abspath(os.environ["TOKENIZER_DIR"]), name
        ),
    )


def get_token_id_dtype(tokenizer_json: bytes) -> np.dtype:
    """Return the narrowest dtype (uint16 or uint32) that fits every token id in a ``tokenizers`` file."""
    config = json.loads(tokenizer_json)
    vocabulary = config["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return np.dtype(
        "<u2"
        if max([*ids, *(token["id"] for token in config["added_tokens"])]) < 1 << 16
        else "<u4"
    )


class SpanEncoder:
    """A byte-level BPE encoder that returns token spans, built from a tiktoken file of ``base64 rank`` lines."""

    def __init__(self, rank_file: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end, in code points from the start of the first text.

        Each text is encoded in full. A token that contains part of a multi-byte character spans the whole character.
        """
        ids = np.concatenate(
            [self._encoding.encode_to_numpy(text) for text in texts.to_pylist()]
        )
        data = unpack_binary(texts)[0]
        byte_offsets = sizes_to_offsets(self._sizes[ids])
        char_offsets = code_point_offsets(data, byte_offsets)
        return (
            char_offsets[:-1] - (data[byte_offsets[:-1]] & 0xC0 == 0x80),
            char_offsets[1:],
        )


class IdEncoder:
    """Encode texts to token ids with a ``tokenizers`` file, without adding special tokens, truncating or padding.

    A vocabulary with an end-of-word suffix encodes each word independently. In that case each distinct word
    is encoded once and cached, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = get_token_id_dtype(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        per_word_ids = [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]
        self._by_word = bool(
            model.get("end_of_word_suffix")
        ) and per_word_ids == self._ids(_PROBE_TEXT)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._by_word:
            encoded = [
                np.array(self._ids(text), self.dtype) for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), sizes_to_offsets(list(map(len, encoded)))
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        cache_idx = self._remembered(words.dictionary)
        codes = words.indices.to_numpy()
        starts = self._offsets[cache_idx]
        sizes = (self._offsets[cache_idx + 1] - starts)[codes]
        chunks = slices_by_size(sizes, 1 << 16)
        ids = [
            self._known_ids[concat_ranges(starts[codes[chunk]], sizes[chunk])]
            for chunk in chunks
        ]
        return (
            np.concatenate(ids),
            sizes_to_offsets(sizes)[word_lists.offsets.to_numpy()],
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._known_ids, self._offsets = np.zeros(0, self.dtype), np.zeros(1, np.int64)

    def _remembered(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        if (
            len(self._known) > MAX_REMEMBERED_WORDS
            or self._known.nbytes > MAX_REMEMBERED_BYTES
        ):
            self._forget()
        word_idx = pc.index_in(self._known, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(new_words))
        ids = [self._known_ids]
        sizes = [np.diff(self._offsets)]
        for start in range(0, len(new_words), 256):
            batch = new_words[start : start + 256].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self.dtype))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        self._known = pa.concat_arrays([self._known, new_words])
        self._known_ids, self._offsets = np.concatenate(ids), sizes_to_offsets(
            np.concatenate(sizes)
        )
        return cache_idx


@lru_cache(maxsize=1)
def span_encoder(rank_file: bytes) -> SpanEncoder:
    """Return a ``SpanEncoder`` that is built once per process and reused across tasks."""
    return SpanEncoder(rank_file)


@lru_cache(maxsize=1)
def id_encoder(tokenizer_json: bytes) -> IdEncoder:
    """Return the per-process ``IdEncoder``, so that its word cache is reused across tasks."""
    return IdEncoder(tokenizer_json)
