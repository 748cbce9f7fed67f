"""Group spelling variants by linking each rare spelling to a much more frequent one at edit distance 1.

There are no pairwise comparisons. Each word's edits are generated as hashes and probed against broadcast
Bloom filters of the vocabulary. Only the hits are built as strings and shuffled, and a join with the vocabulary
removes the false positives. Bloom filters have no false negatives, so the result is exact.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from riskprint.llm.arrays import GOLDEN, mix64, run_offsets
from riskprint.llm.bloom_shards import BloomFilterShard, BloomLayout
from riskprint.llm.texts import select_id_and_text, map_chunks, clean_text
from riskprint.llm.workspace import Workspace, workspace
from riskprint.operators.joins import salted_join
from riskprint.session import materialize, get_shuffle_parallelism

# Matches runs of ASCII letters and U+00C0 to U+00FF, the range containing Latin-1's accented letters.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_PROBE_BATCH_SIZE = 1 << 16
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Row indices, and a matrix of code points with one word per index.
_WordBatch = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class VariantSearchConfig:
    """Thresholds for including a word, and the minimum frequency ratio of a canonical form to its variant.

    ``bits_per_word`` and ``max_filter_bytes`` affect only performance. No broadcast exceeds ``max_filter_bytes``:
    larger filters are built and probed one shard at a time.
    """

    min_length: int = 5
    min_count: int = 3
    dominance: float = 2
    bits_per_word: int = 12
    max_filter_bytes: int = 64 << 20

    def __post_init__(self):
        if self.min_length < 1 or self.dominance <= 1:
            raise ValueError(
                "min_length must be at least 1, and dominance above 1 so that forms make no circle"
            )


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per match of ``pattern`` in the full text, with A to Z lowercased.

    Null and empty texts produce no rows. Duplicate rows and rows with null ids are included.
    """
    return select_id_and_text(docs).select(
        "doc_id", explode(_runs(pattern)).alias("word")
    )


def _runs(pattern: str) -> Column:
    return regexp_extract_all(
        translate("text", string.ascii_uppercase, string.ascii_lowercase),
        lit(pattern),
        0,
    )


def group_spellings(
    occurrences: DataFrame, search: VariantSearchConfig = VariantSearchConfig()
) -> DataFrame:
    """Group spelling variants, returning one row per ``word`` that meets the length and count thresholds.

    ``n`` is the word's count, and ``n_near`` is the number of these words that differ from it by one inserted,
    deleted or substituted code point. The most frequent neighbour (ties broken by code-point order) is its ``form``
    if that neighbour's count, ``form_n``, is at least ``dominance`` times ``n``; otherwise both are null. Following
    ``form`` links transitively gives the ``root``, which identifies the group. A word with no form is its own root.

    Words may be of any length and script. Null and empty words are dropped, other columns are not read,
    and empty input produces empty output.
    """
    with workspace(occurrences.sparkSession, "spellings") as work:
        vocabulary = work.keep(count_vocabulary(occurrences, search))
        symmetrize_expr = (
            "stack(2, word, other, other_n, other, word, n) AS (word, near, n)"
        )
        neighbours = find_single_edit_pairs(work, vocabulary, search).selectExpr(
            symmetrize_expr
        )
        top_neighbour = F.min(struct((-col("n")).alias("rarity"), "near")).alias("best")
        is_dominant = -col("best.rarity") >= col("n") * search.dominance
        words = work.keep(
            vocabulary.join(
                neighbours.groupBy("word").agg(
                    count("*").alias("n_near"), top_neighbour
                ),
                "word",
                "left",
            ).select(
                "word",
                when(is_dominant, col("best.near")).alias("form"),
                "n",
                coalesce("n_near", lit(0)).alias("n_near"),
                when(is_dominant, -col("best.rarity")).alias("form_n"),
            )
        )
        roots = _resolve_roots(
            work,
            words.filter("form IS NOT NULL").select("word", col("form").alias("root")),
        )
        root = coalesce("root", "word").alias("root")
        return materialize(
            words.join(roots, "word", "left").select(
                "word", "form", root, "n", "n_near", "form_n"
            )
        )


def normalize_spellings(
    docs: DataFrame, groups: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Replace each ``word`` in ``groups`` with its ``root``, returning ``doc_id``, ``text`` and ``n_changed``.

    Rare but correctly spelled words also get roots, so filter ``groups`` to trusted variants first. Uppercase and
    capitalized words keep their case. ``pattern`` must behave the same in Java and Python.

    All rows are returned, including duplicates and null ids, and null texts become empty strings. If a word has
    several roots, the smallest is used. Texts may be of any length, and other columns are not read.
    """

    def normalize_batch(rows: pa.RecordBatch) -> dict:
        pairs = zip(rows["text"].to_pylist(), rows["changes"].to_pylist())
        texts, counts = zip(
            *(
                _normalize_text(text, dict(mapping), pattern) if mapping else (text, 0)
                for text, mapping in pairs
            )
        )
        return {
            "doc_id": rows["doc_id"],
            "text": list(texts),
            "n_changed": list(counts),
        }

    texts = select_id_and_text(docs).withColumn("digest", xxhash64("text"))
    variants = (
        groups.filter("word != root").groupBy("word").agg(F.min("root").alias("root"))
    )
    words = texts.select(
        "digest", explode(array_distinct(_runs(pattern))).alias("word")
    )
    matched_variants = salted_join(words, variants, "word")
    changes = materialize(
        matched_variants.groupBy("digest").agg(
            collect_set(array("word", "root")).alias("changes")
        )
    )
    schema = "doc_id long, text string, n_changed long"
    return map_chunks(
        salted_join(texts, changes, "digest", "left"), normalize_batch, schema
    )


def _normalize_text(text: str, roots: dict[str, str], pattern: str) -> tuple[str, int]:
    parts, cursor = [], 0
    for match in re.finditer(pattern, text):
        if root := roots.get(match[0].translate(_TO_LOWER)):
            num_upper = len(root) if match[0].isupper() else int(match[0][0].isupper())
            parts.append(
                text[cursor : match.start()]
                + root[:num_upper].upper()
                + root[num_upper:]
            )
            cursor = match.end()
    return "".join(parts) + text[cursor:], len(parts)


def find_single_edit_pairs(
    work: Workspace, vocabulary: DataFrame, search: VariantSearchConfig
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as ``word`` and ``other`` with counts ``n`` and ``other_n``.

    The join has no hot keys, since the number of words one edit away from any string is bounded.
    """
    return generate_candidate_edits(work, vocabulary, search).join(
        vocabulary.select("word", "n").toDF("other", "other_n"), "other"
    )


def generate_candidate_edits(
    work: Workspace, vocabulary: DataFrame, search: VariantSearchConfig
) -> DataFrame:
    """Return each ``word`` and its count ``n`` with every edit that passes the Bloom filters, as ``other``.

    Only deletions and substitutions with a higher code point are generated. Insertions and substitutions with
    a lower code point are their inverses, so those pairs are found from the other word.
    """
    spark = vocabulary.sparkSession
    layout = BloomLayout.of(vocabulary, search.bits_per_word)
    alphabet = _collect_alphabet(vocabulary)
    schema = "word string, n long, other string"
    candidate_dfs = [spark.createDataFrame([], schema)]
    for shard in layout.parts(search.max_filter_bytes):
        filters = spark.sparkContext.broadcast(
            BloomFilterShard.of(vocabulary, layout, shard)
        )
        lengths = layout.lengths_in(shard).tolist()
        probe_words = vocabulary.filter(
            col("length").between(lengths[0], lengths[-1] + 1)
        ).drop("hash")
        probe = partial(_generate_filtered_edits, filters=filters, alphabet=alphabet)
        candidate_dfs.append(work.keep(map_chunks(probe_words, probe, schema, "word")))
        filters.destroy()
    return reduce(DataFrame.union, candidate_dfs[1:] or candidate_dfs)


def count_vocabulary(occurrences: DataFrame, search: VariantSearchConfig) -> DataFrame:
    """Return each ``word`` that meets the thresholds, with its count ``n``, ``length`` and ``hash``."""

    def hash_words(rows: pa.RecordBatch) -> dict:
        hashes = np.zeros(len(rows), np.uint64)
        for row_idx, code_points in _group_by_length(rows):
            hashes[row_idx] = _hash_terms(
                code_points, np.arange(code_points.shape[1])
            ).sum(axis=1)
        return {
            "word": rows["word"],
            "n": rows["n"],
            "length": rows["length"],
            "hash": hashes.view(np.int64),
        }

    word_counts = (
        occurrences.select(clean_text("word").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n"))
        # A single predicate prevents pushdown, so the length is checked per distinct word instead of per occurrence.
        .filter(
            when(F.length("word") >= search.min_length, col("n")) >= search.min_count
        )
        .withColumn("length", F.length("word"))
        .repartition(get_shuffle_parallelism(occurrences.sparkSession), "word")
    )
    return map_chunks(
        word_counts, hash_words, "word string, n long, length long, hash long", "word"
    )


def _collect_alphabet(vocabulary: DataFrame) -> np.ndarray:
    """Collect the distinct code points to the driver. Unicode bounds the result at about a million."""
    code_points = map_chunks(
        vocabulary,
        lambda rows: {"letter": np.unique(_to_code_points(rows["word"]))},
        "letter long",
        "word",
    )
    return np.sort(code_points.distinct().toArrow()["letter"].to_numpy()).astype(
        np.uint32
    )


def _to_code_points(words: pa.Array) -> np.ndarray:
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)


def _group_by_length(rows: pa.RecordBatch) -> Iterator[_WordBatch]:
    lengths = rows["length"].to_numpy()
    order = np.argsort(lengths, kind="stable")
    for row_idx in np.split(order, run_offsets(lengths[order])[1:-1]):
        yield row_idx, _to_code_points(rows["word"].take(row_idx)).reshape(
            len(row_idx), -1
        )


def _hash_terms(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash each (code point, position) pair. A word's hash is their sum, so hashing an edit takes constant time."""
    return mix64((positions.astype(np.uint64) + 1) * GOLDEN + code_points)


def _generate_filtered_edits(
    rows: pa.RecordBatch, filters: Broadcast, alphabet: np.ndarray
) -> dict:
    sources, candidates = [np.zeros(0, np.int64)], []
    for row_idx, code_points in _group_by_length(rows):
        for word_idx, edits in (
            *_candidate_deletions(code_points, filters.value),
            *_candidate_substitutions(code_points, filters.value, alphabet),
        ):
            text, length = edits.tobytes().decode("utf-32-le"), edits.shape[1]
            sources.append(row_idx[word_idx])
            candidates += [
                text[start : start + length] for start in range(0, len(text), length)
            ]
    sources = rows.take(np.concatenate(sources))
    return {
        "word": sources["word"],
        "n": sources["n"],
        "other": pa.array(candidates, pa.string()),
    }


def _candidate_deletions(
    code_points: np.ndarray, filters: BloomFilterShard
) -> Iterator[_WordBatch]:
    """Yield the deletions that pass the Bloom filters, with their source row indices.

    In a run of identical characters, only the first is deleted.
    """
    length = code_points.shape[1]
    if not filters.serves(length - 1):
        return
    positions = np.arange(length - 1)
    hashes = np.zeros(code_points.shape, np.uint64)
    hashes[:, 1:] = _hash_terms(code_points[:, :-1], positions).cumsum(axis=1)
    hashes[:, :-1] += _hash_terms(code_points[:, 1:], positions)[:, ::-1].cumsum(
        axis=1
    )[:, ::-1]
    word_idx, edit_pos = np.divmod(
        filters.positives(length - 1, hashes.ravel()), length
    )
    is_run_start = (edit_pos == 0) | (
        code_points[word_idx, edit_pos] != code_points[word_idx, edit_pos - 1]
    )
    yield word_idx[is_run_start], code_points[
        word_idx[is_run_start, None],
        positions + (positions >= edit_pos[is_run_start, None]),
    ]


def _candidate_substitutions(
    code_points: np.ndarray, filters: BloomFilterShard, alphabet: np.ndarray
) -> Iterator[_WordBatch]:
    """Yield the substitutions with a higher code point that pass the Bloom filters, with their source row indices."""
    length = code_points.shape[1]
    if not filters.serves(length):
        return
    terms = _hash_terms(code_points, np.arange(length))
    step = max(_PROBE_BATCH_SIZE // len(alphabet), 1)
    partial_hashes = (terms.sum(axis=1, keepdims=True) - terms).ravel()
    for start in range(0, code_points.size, step):
        flat_idx, alphabet_idx = np.nonzero(
            code_points.ravel()[start : start + step, None] < alphabet
        )
        flat_idx += start
        hits = filters.positives(
            length,
            partial_hashes[flat_idx]
            + _hash_terms(alphabet[alphabet_idx], flat_idx % length),
        )
        word_idx, edit_pos = np.divmod(flat_idx[hits], length)
        edits = code_points[word_idx]
        edits[np.arange(len(hits)), edit_pos] = alphabet[alphabet_idx[hits]]
        yield word_idx, edits


def _resolve_roots(work: Workspace, links: DataFrame) -> DataFrame:
    """Resolve each ``word`` to its final ``root`` by pointer jumping, doubling the distance in each iteration."""
    while True:
        joined = salted_join(links, links.toDF("root", "next"), "root", "left")
        updated = work.keep(
            joined.selectExpr(
                "word", "coalesce(next, root) AS root", "next IS NULL AS done"
            )
        )
        links = updated.drop("done")
        if updated.filter("NOT done").isEmpty():
            return links
