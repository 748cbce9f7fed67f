"""Language-model scoring with a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

Each state of the tree is a context of a few words. A context is kept only if its next-word distribution
diverges enough from that of its suffix, so long contexts are used only where they improve prediction.
Each token is predicted from the longest state that is a suffix of the preceding text.

All counts are exact and cover all training text. The tree is a table that grows with the corpus; it
is joined to the texts by key and never collected or broadcast. Words and n-grams are identified by 64-bit
hashes.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    greatest,
    lit,
    log,
    log10,
    size,
    when,
)

from riskprint.llm.arrays import (
    numbers,
    sizes_to_offsets,
    offsets_to_row_indices,
    pack_binary,
    lookup_indices,
    run_start_mask,
    run_offsets,
    unpack_binary,
)
from riskprint.llm.word_blocks import BLOCK_BYTES, TokenBlock, build_word_blocks
from riskprint.llm.workspace import Workspace, workspace
from riskprint.operators.joins import salted_join
from riskprint.session import materialize

_VALUE_COLUMNS = ("log_prob", "log_backoff")


class SuffixTree(NamedTuple):
    """A fitted probabilistic suffix tree.

    ``nodes`` has one row per n-gram, keyed by ``order`` and ``key``. ``log_prob`` is the log10 probability of the
    last word given the preceding ones, if those form a state that predicts it. If the n-gram is itself a state,
    ``log_backoff`` is the log10 weight applied when backing off to its suffix for words it does not predict.
    """

    nodes: DataFrame
    depth: int
    tokens: int
    vocabulary: int


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 8,
    min_divergence: float = 4.0,
    discount: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
) -> SuffixTree:
    """Fit a tree with contexts of up to ``max_depth`` words.

    The root assigns a token seen ``c`` times the probability ``(c + 1) / (tokens + vocabulary + 1)``. A context
    predicts the words that follow it at least ``min_count`` times, with ``discount`` subtracted from each count;
    other words share the remaining probability mass by backing off to its suffix. A context becomes a state if
    its count times its Kullback-Leibler divergence from the suffix is at least ``min_divergence`` nats per
    predicted word, or if it is a suffix of such a context.

    An empty or null text contributes only an end token, and duplicate rows are counted each time. Empty input
    produces an empty tree.
    """
    if max_depth < 1 or min_count < 1 or not 0 < discount < 1:
        raise ValueError(
            "max_depth and min_count must be positive, and discount between 0 and 1"
        )
    with workspace(docs.sparkSession, "suffix-tree") as work:
        blocks = build_word_blocks(work, docs, block_bytes)

        def count_ngrams(order: int, threshold: int) -> DataFrame:
            shards = blocks.dealt_grams(order).groupBy("shard")
            totals = shards.applyInArrow(
                lambda shard: _count_frequent_ngrams(shard, threshold),
                "key long, count long, block long",
            )
            return work.keep(totals.withColumn("order", lit(order)))

        ngram_counts = reduce(
            DataFrame.union,
            (count_ngrams(order, min_count) for order in range(2, max_depth + 2)),
        )
        unigrams = count_ngrams(1, 1)
        cogrouped = blocks.table.groupBy("block").cogroup(ngram_counts.groupBy("block"))
        schema = "order int, key long, count long, suffix long, contexts array<long>"
        ngrams = work.keep(cogrouped.applyInArrow(_extract_ngram_contexts, schema))
        work.release(blocks.table)

        vocab_size = unigrams.count()
        nodes = materialize(
            _nodes(
                work,
                unigrams,
                ngrams,
                blocks.tokens + vocab_size + 1,
                min_divergence,
                discount,
            )
        )
    return SuffixTree(nodes, max_depth, blocks.tokens, vocab_size)


def _count_frequent_ngrams(shard: pa.Table, min_count: int) -> pa.Table:
    """Return the shard's n-grams that occur at least ``min_count`` times, each with one block that contains it."""
    keys, offsets = unpack_binary(shard["keys"], np.int64)
    sort_idx = keys.argsort()
    keys = keys[sort_idx]
    run_bounds = run_offsets(keys)
    totals = np.diff(
        sizes_to_offsets(unpack_binary(shard["counts"], np.int32)[0][sort_idx])[
            run_bounds
        ]
    )
    frequent_idx = np.flatnonzero(totals >= min_count)
    keys = keys[run_bounds[frequent_idx]]
    block_counts = run_bounds[frequent_idx + 1] - run_bounds[frequent_idx]
    sample_rows = (
        offsets.searchsorted(
            sort_idx[run_bounds[frequent_idx] + keys % block_counts], "right"
        )
        - 1
    )
    return pa.table(
        {
            "key": keys,
            "count": totals[frequent_idx],
            "block": shard["block"].take(sample_rows),
        }
    )


def _extract_ngram_contexts(row: pa.Table, frequent_ngrams: pa.Table) -> pa.Table:
    """Locate each n-gram in the block and add its suffix key (first word dropped) and context keys (shortest first)."""
    block, tables = TokenBlock(row), []
    for order in sorted(pc.unique(frequent_ngrams["order"]).to_pylist()):
        ngrams = frequent_ngrams.filter(
            pc.equal(frequent_ngrams["order"], order)
        ).select(["order", "key", "count"])
        ngram_idx = lookup_indices(
            block.grams(order).view(np.int64), ngrams["key"].to_numpy()
        )
        ends = np.zeros(len(ngrams), np.int64)
        ends[ngram_idx[ngram_idx >= 0]] = np.flatnonzero(ngram_idx >= 0)
        contexts = np.stack(
            [block.grams_at(length, ends - 1) for length in range(1, order)], axis=1
        ).view(np.int64)
        context_lists = pa.ListArray.from_arrays(
            np.arange(len(ngrams) + 1) * (order - 1), contexts.ravel()
        )
        suffixes = pa.array(block.grams_at(order - 1, ends).view(np.int64))
        tables.append(
            ngrams.append_column("suffix", suffixes).append_column(
                "contexts", context_lists
            )
        )
    empty_columns = {
        "suffix": pa.array([], pa.int64()),
        "contexts": pa.array([], pa.list_(pa.int64())),
    }
    empty_table = pa.table(
        {
            **{name: frequent_ngrams[name][:0] for name in ("order", "key", "count")},
            **empty_columns,
        }
    )
    return pa.concat_tables(tables or [empty_table])


def _nodes(
    work: Workspace,
    unigrams: DataFrame,
    ngrams: DataFrame,
    root_total: int,
    min_divergence: float,
    discount: float,
) -> DataFrame:
    """Prune contexts by their divergence from their suffixes, and smooth the distributions of the remaining ones."""
    count = col("count")
    context_count = col("context_count")
    root_prob = (count + 1) / root_total
    context_counts = (
        unigrams.select("key", "count")
        .union(ngrams.select("key", "count"))
        .toDF("context", "context_count")
    )
    transitions = work.keep(
        salted_join(
            ngrams.withColumn("context", element_at("contexts", -1)),
            context_counts,
            "context",
        ).withColumns(
            {
                "seen": count / context_count,
                "chance": (count - discount) / context_count,
            }
        )
    )
    suffix_probs = unigrams.select("key", root_prob, root_prob).union(
        transitions.select("key", "seen", "chance")
    )
    with_suffix_probs = salted_join(
        transitions,
        suffix_probs.toDF("suffix", "suffix_seen", "suffix_chance"),
        "suffix",
    )

    residual_count = context_count - F.sum("count")
    suffix_residual_prob = greatest(1 - F.sum("suffix_seen"), lit(1 / root_total))
    divergence = F.sum(count * log(col("seen") / col("suffix_seen"))) + when(
        residual_count > 0,
        residual_count * log(residual_count / context_count / suffix_residual_prob),
    ).otherwise(0)
    backoff_mass = (residual_count + discount * F.count("*")) / context_count
    suffix_backoff_mass = greatest(
        1 - F.sum("suffix_chance"), lit(discount / root_total)
    )
    context_stats = work.keep(
        with_suffix_probs.groupBy("context", "contexts", "context_count").agg(
            (divergence >= min_divergence * F.count("*")).alias("diverges"),
            log10(backoff_mass / suffix_backoff_mass).alias("log_backoff"),
        )
    )
    retained_contexts = (
        context_stats.filter("diverges")
        .select(explode("contexts").alias("context"))
        .distinct()
    )
    states = work.keep(context_stats.join(retained_contexts, "context", "left_semi"))

    ngram_log_probs = salted_join(
        transitions, states.select("context"), "context"
    ).select("order", "key", log10("chance"))
    log_probs = unigrams.select(
        "order", "key", log10(root_prob).alias("log_prob")
    ).union(ngram_log_probs)
    backoffs = states.select(
        size("contexts").alias("order"), col("context").alias("key"), "log_backoff"
    )
    return log_probs.join(backoffs, ["order", "key"], "full")


def score_texts(
    docs: DataFrame, tree: SuffixTree, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score each row of ``docs`` with the tree, including duplicate rows and null ids.

    ``score`` is the log10 probability of the full text and its end token, and ``base_score`` is the same under
    the root (unigram) model. ``n_known`` of the ``n_tokens`` were seen in training, and ``mean_depth`` is the mean
    length of the states used. An empty or null text has one token. Texts may be of any length, and other
    columns are not read.
    """
    unknown = -math.log10(tree.tokens + tree.vocabulary + 1)
    with workspace(docs.sparkSession, "suffix-tree-scores") as work:
        blocks = build_word_blocks(work, docs, block_bytes)
        nodes = work.keep(tree.nodes.withColumn("shard", blocks.shard_of("key")))

        def lookup_ngrams(order: int) -> DataFrame:
            queries = blocks.dealt_grams(order).drop("counts").groupBy("shard")
            with_nodes = queries.cogroup(
                nodes.filter(col("order") == order).groupBy("shard")
            )
            schema = "block long, steps binary, log_prob binary, log_backoff binary"
            matches = with_nodes.applyInArrow(
                lambda shard, shard_nodes: _answers(shard, shard_nodes, order), schema
            )
            return work.keep(matches.withColumn("order", lit(order)))

        # The highest-order n-grams are the most numerous, so look them up first, while the fewest results are stored.
        lookups = reduce(
            DataFrame.union, map(lookup_ngrams, range(tree.depth + 1, 0, -1))
        )
        work.release(nodes)
        score = partial(_score_block, depth=tree.depth, unknown=unknown)
        schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, mean_depth double"
        with_lookups = blocks.table.groupBy("block").cogroup(lookups.groupBy("block"))
        return materialize(
            with_lookups.applyInArrow(
                lambda row, block_lookups: score(row, block_lookups), schema
            )
        )


def _dtype_for_order(order: int) -> type:
    """Use float64 to keep unigram values exact, and float32 to halve the shuffle size of the many other estimates."""
    return np.float64 if order == 1 else np.float32


def _answers(queries: pa.Table, nodes: pa.Table, order: int) -> pa.Table:
    """Look up each block's n-grams in this shard of the tree, and return the hits with their values.

    Hits are identified by their slots, delta-encoded in ``steps`` because small deltas compress well.
    """
    keys, offsets = unpack_binary(queries["keys"], np.int64)
    node_idx = lookup_indices(keys, nodes["key"].to_numpy())
    hits = np.flatnonzero(node_idx >= 0)
    hit_offsets = hits.searchsorted(offsets)
    row_idx = offsets_to_row_indices(hit_offsets)
    slots = hits + (queries["first_slot"].to_numpy() - offsets[:-1])[row_idx]
    columns = {
        "steps": np.where(
            run_start_mask(row_idx), slots, np.diff(slots, prepend=0)
        ).astype(np.int32)
    }
    for name, values in zip(_VALUE_COLUMNS, numbers(nodes, *_VALUE_COLUMNS)):
        columns[name] = values.astype(_dtype_for_order(order))[node_idx[hits]]
    return pa.table(
        {
            "block": queries["block"],
            **{
                name: pack_binary(values, hit_offsets)
                for name, values in columns.items()
            },
        }
    )


def _score_block(
    row: pa.Table, lookups: pa.Table, depth: int, unknown: float
) -> pa.Table:
    """Score all tokens of a block with a vectorized tree traversal, extending the context by one word per iteration."""
    block = TokenBlock(row)
    starts = sizes_to_offsets(block.sizes)[:-1]

    def get_node_values(order: int) -> list[np.ndarray]:
        """Return ``log_prob`` and ``log_backoff`` for the n-gram ending at each token, with NaN where missing."""
        order_lookups = lookups.filter(pc.equal(lookups["order"], order))
        deltas, offsets = unpack_binary(order_lookups["steps"], np.int32)
        prefix_sums = sizes_to_offsets(deltas)
        hit_keys = block.counted_grams(order)[0][
            prefix_sums[1:] - prefix_sums[offsets[offsets_to_row_indices(offsets)]]
        ]
        hit_idx = lookup_indices(block.grams(order), hit_keys)
        return [
            np.append(
                unpack_binary(order_lookups[name], _dtype_for_order(order))[0], np.nan
            ).take(hit_idx)
            for name in _VALUE_COLUMNS
        ]

    log_probs, backoffs = get_node_values(1)
    n_known = np.add.reduceat(~np.isnan(log_probs), starts, dtype=np.int64)
    log_probs[np.isnan(log_probs)] = unknown
    base_scores = np.add.reduceat(log_probs, starts)
    depths = np.zeros(len(starts))
    for order in range(2, depth + 2):
        backoffs = np.roll(backoffs, 1)
        has_state = ~np.isnan(backoffs)
        np.add(log_probs, backoffs, out=log_probs, where=has_state)
        depths += np.add.reduceat(has_state, starts, dtype=np.int64)
        ngram_log_probs, backoffs = get_node_values(order)
        np.copyto(log_probs, ngram_log_probs, where=~np.isnan(ngram_log_probs))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": block.sizes,
            "n_known": n_known,
            "base_score": base_scores,
            "score": np.add.reduceat(log_probs, starts),
            "mean_depth": depths / block.sizes,
        }
    )
