"""Detect verbatim and paraphrased benchmark items in training documents.

Each document passage is searched against the benchmark passages in a latent semantic (LSA) space.
Candidates with a high cosine similarity or an exact n-gram match are verified by computing the longest
common subsequence (LCS) of the surrounding words and the full item, and by checking for the item's answer.
A verbatim item is therefore detected however little weight it has in its passage. The benchmark is
broadcast in blocks of bounded size, so documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from riskprint.llm.latent_space import (
    LatentSpace,
    Passages,
    LsaConfig,
    split_passages,
    fit_latent_space,
)
from riskprint.llm.leak_candidates import (
    NgramIndex,
    PassageIndex,
    lcs_upper_bounds,
    word_fingerprints,
)
from riskprint.llm.texts import (
    ALPHANUMERIC,
    Words,
    chunks,
    select_id_and_text,
    release_unused_memory,
    split_words,
    clean_text,
)
from riskprint.llm.workspace import broadcast_if_small
from riskprint.session import materialize

BLOCK_BYTES = 4 << 20

_SEARCH_BATCH_BYTES = 1 << 20
_NGRAM_WORDS = 3
_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
    "cosine": pa.float64(),
    "overlap": pa.float64(),
    "has_answer": pa.bool_(),
}
_LEAKS_SCHEMA = "array<struct<item_id: long, start: long, end: long, cosine: double, overlap: double, has_answer: boolean>>"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding that a document contains a benchmark item.

    A passage is a candidate if its cosine similarity with an item passage reaches ``min_cosine`` and it covers
    ``min_shared`` of that passage's TF-IDF weight. Any position sharing a word trigram with the item is also a
    candidate. Overlap is the fraction of the item's words that appear in order within a window 1.5 times the
    item's length. A candidate is a leak at ``copy_overlap``, or at ``paraphrase_overlap`` if the answer is nearby.

    If an item has no explicit answer, its last ``answer_words`` words are used. These may also be paraphrased
    down to ``paraphrase_overlap``, provided at least twice that many words match overall. A run of ``quote_words``
    consecutive item words is a leak regardless of overlap. Items shorter than ``min_words`` words must match
    exactly and in full; an item that is a common phrase matches wherever that phrase occurs.
    """

    min_cosine: float = 0.45
    min_shared: float = 0.3
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.5
    answer_words: int = 4
    min_words: int = 6
    quote_words: int = 13

    def __post_init__(self):
        if self.min_shared <= 0:
            raise ValueError("min_shared must be positive")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    reduction: LsaConfig = LsaConfig(),
    answer: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document row and leaked item, with the best match as a span of code points.

    ``benchmark`` must have an integer ``item_id`` and a ``text``; ``answer`` optionally names its answer column.
    Matching ignores case and punctuation. Empty and null texts on either side never match, and texts may be of
    any length. Ties go to the earliest span. Duplicate items are deduplicated, while different texts with the
    same id are treated as separate items. Duplicate documents are each reported, null ids are passed through,
    and other columns are not read.
    """
    texts = select_id_and_text(docs)

    def explode_leaks(leaks: Column) -> DataFrame:
        return texts.select("doc_id", inline(leaks))

    block_results, last_leaks = _search_benchmark_blocks(
        docs, benchmark, criteria, reduction, answer, block_bytes, explode_leaks
    )
    return reduce(DataFrame.union, block_results, explode_leaks(last_leaks))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    reduction: LsaConfig = LsaConfig(),
    answer: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_leaks`` reports no leaks, preserving all columns."""
    keyed_docs = docs.select(
        "text",
        struct("doc_id", xxhash64("text")).alias("identity"),
        struct("*").alias("row"),
    )

    def get_leaked_keys(leaks: Column) -> DataFrame:
        return keyed_docs.filter(F.size(leaks) > 0).select("identity")

    block_results, last_leaks = _search_benchmark_blocks(
        docs, benchmark, criteria, reduction, answer, block_bytes, get_leaked_keys
    )
    clean_docs = keyed_docs.filter(F.size(last_leaks) == 0)
    for leaked_keys in block_results:
        clean_docs = clean_docs.join(
            broadcast_if_small(leaked_keys), "identity", "left_anti"
        )
    return clean_docs.select("row.*")


def _search_benchmark_blocks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria,
    reduction: LsaConfig,
    answer: str | None,
    block_bytes: int,
    build_result: Callable[[Column], DataFrame],
) -> tuple[list[DataFrame], Column]:
    """Search the documents for leaks, one benchmark block at a time.

    Returns the materialized output of ``build_result`` for every block but the last, and a column expression
    that finds the last block's leaks in ``text``. Each broadcast is destroyed before the next block is
    collected, so no process holds more than one block.
    """
    answer_col = (clean_text(answer) if answer else lit("")).alias("answer")
    items = benchmark.select(
        col("item_id").cast("long"), clean_text().alias("text"), answer_col
    ).distinct()
    space = fit_latent_space(docs, items, reduction)
    release_unused_memory()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("answer") + 64)).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)

    def broadcast_block(block_id: int) -> Broadcast:
        block_items = items.filter(
            pmod(xxhash64(*items.columns), lit(num_blocks)) == block_id
        ).toArrow()
        return docs.sparkSession.sparkContext.broadcast(
            ItemIndex(block_items.sort_by("item_id"), space, criteria)
        )

    def build_leaks_column(index_bc: Broadcast) -> Column:
        @arrow_udf(_LEAKS_SCHEMA)
        def find_leaks_udf(texts: pa.Array) -> pa.Array:
            results = [
                row
                for chunk in chunks(texts, _SEARCH_BATCH_BYTES)
                for row in index_bc.value.leaks(texts[chunk])
            ]
            return pa.array(results, pa.list_(pa.struct(_LEAK_FIELDS)))

        return find_leaks_udf(clean_text())

    block_results = []
    for index_bc in map(broadcast_block, range(num_blocks - 1)):
        block_results.append(materialize(build_result(build_leaks_column(index_bc))))
        index_bc.destroy()
    return block_results, build_leaks_column(broadcast_block(num_blocks - 1))


class ItemIndex:
    """Search index over one block of benchmark items, queried with batches of texts."""

    def __init__(self, items: pa.Table, space: LatentSpace, criteria: LeakCriteria):
        self._space, self._evidence = space, criteria
        self._ids = items["item_id"].to_pylist()
        self._passages = split_passages(items["text"], space.reduction)
        self._answers = split_words(items["answer"], ALPHANUMERIC)
        self._latent = PassageIndex(
            self._passages, space, criteria.min_cosine, criteria.min_shared
        )
        words = self._passages.words
        self._prints = word_fingerprints(words.hashes)
        self._sizes = np.diff(words.offsets)
        self._runs = NgramIndex(
            words, self._sizes >= max(criteria.min_words, _NGRAM_WORDS), _NGRAM_WORDS
        )
        quote_sizes = np.minimum(self._sizes, criteria.quote_words)
        self._quotes = [
            NgramIndex(words, quote_sizes == size, size)
            for size in set(quote_sizes.tolist()) - {0}
        ]

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        passages = split_passages(texts, self._space.reduction)
        verified = []
        for (text_idx, item_idx), hits in groupby(
            sorted(self._candidates(passages)), key=lambda hit: hit[:2]
        ):
            hits = list(hits)
            best = self._best_stretch(
                _get_word_hashes(passages.words, text_idx),
                item_idx,
                {pos for _, _, pos, _ in hits},
            )
            if best:
                verified.append(
                    (
                        text_idx,
                        *best,
                        self._ids[item_idx],
                        max(cosine for *_, cosine in hits),
                    )
                )

        leaks_by_text: list[list[tuple]] = [[] for _ in range(len(texts))]
        spans = passages.words.character_spans(
            *np.array([leak[:3] for leak in verified], np.int64).reshape(-1, 3).T
        )
        for (text_idx, _, _, overlap, has_answer, item_id, cosine), start, end in zip(
            verified, *spans
        ):
            leaks_by_text[text_idx].append(
                (item_id, start, end, min(cosine, 1.0), overlap, has_answer)
            )
        return leaks_by_text

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, int, float]]:
        """Yield the text index, item index, start word and cosine similarity of each candidate passage.

        For an n-gram match, the candidate is centred on the n-gram, and the cosine is that of a document passage
        and an item passage containing it.
        """
        stride = self._space.reduction.stride
        words = passages.words
        prefilter = partial(
            self._promising, word_fingerprints(words.hashes), words.offsets
        )
        for doc_passages, item_passages, cosines in self._latent.search(passages):
            hits = (
                passages.text[doc_passages],
                self._passages.text[item_passages],
                passages.first[doc_passages],
            )
            mask = prefilter(*hits)
            yield from zip(*(column[mask].tolist() for column in (*hits, cosines)))
        for ngram_index in (self._runs, *self._quotes):
            for text_idx, pos, item_idx, item_pos in ngram_index.hits(words):
                mask = (
                    prefilter(text_idx, item_idx, pos - stride)
                    if ngram_index is self._runs
                    else slice(None)
                )
                text_idx, pos, item_idx = text_idx[mask], pos[mask], item_idx[mask]
                item_passages = _get_passage_index(
                    self._passages, item_idx, item_pos[mask], stride
                )
                cosines = self._latent.cosines(
                    passages,
                    _get_passage_index(passages, text_idx, pos, stride),
                    item_passages,
                )
                yield from zip(
                    *(
                        column.tolist()
                        for column in (text_idx, item_idx, pos - stride, cosines)
                    )
                )

    def _promising(
        self,
        prints: np.ndarray,
        offsets: np.ndarray,
        text_idx: np.ndarray,
        item_idx: np.ndarray,
        first_word: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidates whose LCS upper bound reaches the minimum overlap.

        The bound covers all windows around a passage and is shared by candidates within the same stride.
        """
        stride = self._space.reduction.stride
        criteria = self._evidence
        bucket = first_word // stride + 1
        keys = (offsets[text_idx] + bucket) * len(self._ids) + item_idx
        _, unique_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
        text_idx = text_idx[unique_idx]
        item_idx = item_idx[unique_idx]
        first_word = (bucket[unique_idx] - 1) * stride
        sizes = self._sizes[item_idx]
        step, width, low, high = _get_window_params(sizes, stride)
        starts = offsets[text_idx] + np.maximum(first_word + low, 0) // step * step
        ends = np.minimum(
            offsets[text_idx] + (first_word + stride - 1 + high) // step * step + width,
            offsets[text_idx + 1],
        )
        lcs_bounds = lcs_upper_bounds(
            prints,
            starts,
            ends,
            self._prints,
            self._passages.words.offsets[item_idx],
            sizes,
        )
        return (
            lcs_bounds / sizes
            >= min(criteria.paraphrase_overlap, criteria.copy_overlap)
        )[inverse]

    def _best_stretch(
        self, text_words: np.ndarray, item_idx: int, passage_starts: set[int]
    ) -> tuple[int, int, float, bool] | None:
        """Return ``(start_word, end_word, overlap, has_answer)`` for the best match near ``passage_starts``, or None."""
        criteria = self._evidence
        stride = self._space.reduction.stride
        item_words = _get_word_hashes(self._passages.words, item_idx).tolist()
        explicit_answer = _get_word_hashes(self._answers, item_idx).tolist()
        suffix = item_words[-criteria.answer_words :]
        answer = explicit_answer or suffix
        forward_matcher = SubsequenceMatcher(item_words)
        reverse_matcher = SubsequenceMatcher(item_words[::-1])
        step, width, low, high = map(int, _get_window_params(len(item_words), stride))
        window_indices = {
            i
            for pos in passage_starts
            for i in range(max(pos + low, 0) // step, (pos + high) // step + 1)
        }

        best = None
        for start in (i * step for i in sorted(window_indices)):
            window = text_words[start : start + width].tolist()
            if len(item_words) < criteria.min_words and not _contains_phrase(
                window, item_words
            ):
                continue
            lcs_length, end = forward_matcher.longest(window)
            overlap = lcs_length / len(item_words)
            if best and overlap <= best[2]:
                continue
            meets_min_overlap = overlap >= min(
                criteria.paraphrase_overlap, criteria.copy_overlap
            )
            if not meets_min_overlap and lcs_length < criteria.quote_words:
                continue
            match_start = start + end - reverse_matcher.longest(window[:end][::-1])[1]
            context = text_words[
                max(match_start - width, 0) : start + end + width + len(answer)
            ].tolist()
            has_answer = _contains_phrase(context, answer)
            if (
                meets_min_overlap
                and not has_answer
                and not explicit_answer
                and lcs_length >= 2 * len(suffix)
            ):
                suffix_matches = (
                    lcs_length
                    - SubsequenceMatcher(item_words[: -len(suffix)]).longest(window)[0]
                )
                has_answer = suffix_matches >= criteria.paraphrase_overlap * len(suffix)
            if overlap >= criteria.copy_overlap or meets_min_overlap and has_answer:
                best = (match_start, start + end, overlap, has_answer)
            elif quote_span := _find_quoted_span(
                window, item_words, criteria.quote_words
            ):
                quote_overlap = forward_matcher.longest(window[quote_span])[0] / len(
                    item_words
                )
                if not best or quote_overlap > best[2]:
                    best = (
                        start + quote_span.start,
                        start + quote_span.stop,
                        quote_overlap,
                        has_answer,
                    )
            if overlap == 1:
                break
        return best


class SubsequenceMatcher:
    """Bit-parallel LCS against a fixed pattern, computing one row of the DP table per step (Hyyrö, 2004)."""

    def __init__(self, pattern: Sequence):
        self._size, self._places = len(pattern), {}
        for pos, word in enumerate(pattern):
            self._places[word] = self._places.get(word, 0) | 1 << pos

    def longest(self, words: Sequence) -> tuple[int, int]:
        """Return the LCS length and the length of the shortest prefix of ``words`` that achieves it."""
        row = full_mask = (1 << self._size) - 1
        lcs_length = prefix_length = 0
        for pos, word in enumerate(words, 1):
            if matched := row & self._places.get(word, 0):
                row = row + matched | row - matched
                if row > full_mask:
                    row = row & full_mask
                    lcs_length = lcs_length + 1
                    prefix_length = pos
        return lcs_length, prefix_length


def _get_window_params(size: np.ndarray | int, stride: int) -> tuple:
    """Return the sliding window's step, width, and min and max start offsets for items of ``size`` words.

    Offsets are relative to the passage start. Windows cover the passage's midpoint or, if they are short, may
    lie anywhere within the passage.
    """
    step = size // 4 + 1
    width = size * 3 // 2 + step
    return (
        step,
        width,
        np.minimum(stride - width, 0),
        np.maximum(stride, 2 * stride - width + step),
    )


def _get_passage_index(
    passages: Passages, text_idx: np.ndarray, word_pos: np.ndarray, stride: int
) -> np.ndarray:
    start, end = (
        passages.text.searchsorted(text_idx, side) for side in ("left", "right")
    )
    return np.minimum(start + word_pos // stride, end - 1)


def _find_quoted_span(
    words: list[int], item_words: list[int], size: int
) -> slice | None:
    """Return the slice of ``words`` from the first to the last ``size``-gram shared with the item, or None."""
    item_ngrams = {
        tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
    }
    starts = [
        i
        for i in range(len(words) - size + 1)
        if tuple(words[i : i + size]) in item_ngrams
    ]
    return slice(starts[0], starts[-1] + size) if starts else None


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(
        words[i : i + len(phrase)] == phrase
        for i, word in enumerate(words)
        if word == phrase[0]
    )


def _get_word_hashes(words: Words, text_idx: int) -> np.ndarray:
    return words.hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
