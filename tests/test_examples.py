from collections import Counter

import numpy as np
import pytest
from riskprint.queries import examples as queries
from riskprint.sources.tables import read_table
from riskprint.tokens import MASK, IGNORE_INDEX, TOKENS_COL
from tests.helpers import (
    assert_binomial,
    assert_same_rows,
    group_records,
    collect_records,
    read_table_records,
)


def assert_masking_rates(labels, input_ids):
    labels = np.asarray(labels)
    input_ids = np.asarray(input_ids)
    is_replaced = (input_ids != MASK) & (input_ids != labels)
    assert_binomial((input_ids == MASK).sum(), len(input_ids), 0.8)
    assert_binomial(is_replaced.sum(), len(input_ids), 0.1)
    assert 5 <= input_ids[is_replaced].min() and input_ids[is_replaced].max() <= 10_004
    assert_binomial((input_ids[is_replaced] < 5_005).sum(), is_replaced.sum(), 0.5)


def test_validation_masks_match_expected_rates_and_are_reversible(spark, medium_dir):
    masked = collect_records(queries.mask_validation_examples(spark, medium_dir))
    inputs, labels, attention_mask = (
        np.array([row[name] for row in masked])
        for name in ("input_ids", "labels", "attention_mask")
    )
    is_target = labels != IGNORE_INDEX
    lengths = attention_mask.sum(axis=1)
    is_maskable = (np.arange(200) > 0) & (np.arange(200) < lengths[:, None] - 1)
    assert not (is_target & ~is_maskable).any()
    assert_binomial(is_target.sum(), is_maskable.sum(), 0.15)
    assert_masking_rates(labels[is_target], inputs[is_target])
    restored = [
        {
            "apply_no": row["apply_no"],
            "input_ids": tokens,
            "attention_mask": row["attention_mask"],
        }
        for row, tokens in zip(masked, np.where(is_target, labels, inputs).tolist())
    ]
    assert_same_rows(restored, collect_records(queries.pad_examples(spark, medium_dir)))


def test_training_masks_are_independent_across_epochs(spark, medium_dir):
    lists_by_id = group_records(
        read_table_records(medium_dir, "encoded_lists"), "apply_no"
    )
    tokens_by_unique_id = {
        apply_no: rows[0][TOKENS_COL] or []
        for apply_no, rows in lists_by_id.items()
        if len(rows) == 1
    }
    rows_by_epoch = group_records(
        collect_records(queries.mask_training_epochs(spark, medium_dir)), "epoch_no"
    )
    assert {epoch: len(rows) for epoch, rows in rows_by_epoch.items()} == dict.fromkeys(
        range(1, 11), sum(map(len, lists_by_id.values()))
    )
    previous_targets = None
    for epoch in range(1, 11):
        rows = [
            row
            for row in rows_by_epoch[epoch]
            if row["apply_no"] in tokens_by_unique_id
        ]
        for row in rows:
            tokens = tokens_by_unique_id[row["apply_no"]][:198]
            assert row["kept"] == len(tokens) and row["positions"] == sorted(
                set(row["positions"])
            )
            assert row["labels"] == [
                tokens[position - 1] for position in row["positions"]
            ]
        num_tokens = sum(row["kept"] for row in rows)
        targets = {
            (row["apply_no"], position) for row in rows for position in row["positions"]
        }
        assert_binomial(len(targets), num_tokens, 0.15)
        assert_masking_rates(
            *(
                [token for row in rows for token in row[name]]
                for name in ("labels", "shown")
            )
        )
        if previous_targets:
            assert_binomial(len(targets & previous_targets), num_tokens, 0.15**2)
        previous_targets = targets


def test_mask_rates_match_training_mask_counts(spark, messy_dir):
    expected = []
    for epoch, rows in group_records(
        collect_records(queries.mask_training_epochs(spark, messy_dir)), "epoch_no"
    ).items():
        targets = [
            target for row in rows for target in zip(row["shown"], row["labels"])
        ]
        mask_counts = Counter(
            (
                "masked"
                if input_id == MASK
                else "unchanged" if input_id == label else "replaced"
            )
            for input_id, label in targets
        )
        expected.append(
            {
                "epoch_no": epoch,
                "places": sum(row["kept"] for row in rows),
                "targets": len(targets),
                **mask_counts,
            }
        )
    assert_same_rows(collect_records(queries.mask_rates(spark, messy_dir)), expected)


def test_pretrain_split_has_exact_sizes_and_preserves_all_rows(spark, messy_dir):
    result = collect_records(queries.pretrain_prepare_split(spark, messy_dir))
    stored = read_table_records(messy_dir, "encoded_lists")
    assert Counter(row["split"] for row in result) == {
        "train": len(stored) * 7 // 10,
        "val": -(len(stored) * -3 // 10),
    }
    assert_same_rows(
        [{"apply_no": row["apply_no"], TOKENS_COL: row["sequence"]} for row in result],
        stored,
    )
