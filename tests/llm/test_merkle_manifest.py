import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit, shiftright

from riskprint.llm import merkle_manifest
from riskprint.llm.merkle_manifest import (
    audit,
    diff_against_manifest,
    verify_inclusion_proof,
    read_manifest,
    write_manifest,
)
from riskprint.llm.tables import SCHEMAS
from tests.helpers import collect_records
from tests.llm.corpora import EDGE_CASE_TEXTS

SOURCES = ["hot", "hot", "hot", None, "", "é", "z", "😀", "Ａ"]
ROWS = [
    (doc_id, f"line {doc_id}\nmore", "en", SOURCES[doc_id % 9], doc_id)
    for doc_id in range(-5, 130)
]
ROWS += [
    (200 + i, text, None, "odd", None)
    for i, text in enumerate([*EDGE_CASE_TEXTS, "long\n" * 300_000])
]
ROWS += [
    (300, "-", "-", "lone", 1),
    (None, "no id", "en", "z", 5),
    *[(400, "copy", "en", "hot", 4)] * 20,
]
ROWS += [(400, "another text", "en", "hot", 12)]


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    doc_id, text, lang, source, n_chars = row
    fields = doc_id, source, lang, n_chars, text
    return sha256_hex(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def reference_merkle_tree(level, fan_out):
    """Return the root hash and each leaf's inclusion proof as (left siblings, right siblings) per level."""
    positions, proofs = range(len(level)), [[] for _ in level]
    while len(level) > 1:
        for pos, proof in zip(positions, proofs):
            start = pos - pos % fan_out
            proof.append(
                ("".join(level[start:pos]), "".join(level[pos + 1 : start + fan_out]))
            )
        level = [
            sha256_hex(*level[start : start + fan_out])
            for start in range(0, len(level), fan_out)
        ]
        positions = [pos // fan_out for pos in positions]
    return level[0], proofs


def reference_manifest(rows, fan_out=3):
    """Yield (row, subroot, root, inclusion proof) for each row."""
    sources = sorted(
        {row[3] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row))
    )
    groups = [[row for row in sorted_rows if row[3] == source] for source in sources]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, group)), fan_out) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    for group, (subroot, leaf_proofs), subroot_proof in zip(
        groups, trees, subroot_proofs
    ):
        for row, proof in zip(group, leaf_proofs):
            yield row, subroot, root, (*proof, *subroot_proof)


def reference_root_from_proof(digest, proof):
    for before, after in proof:
        digest = sha256_hex(before, digest, after)
    return digest


def create_docs_df(spark, rows, num_partitions=3):
    df = spark.createDataFrame(
        spark.createDataFrame(rows, SCHEMAS["documents"]).toArrow()
    ).repartition(num_partitions)
    return df.withColumns(
        dict.fromkeys(("digest", "node", "row", "tree", "key", "part"), lit("clashes"))
    )


def run_audit(manifest, docs):
    rows = collect_records(audit(manifest, docs))
    for row in rows:
        row["proof"] = tuple((step["before"], step["after"]) for step in row["proof"])
    return Counter(tuple(row.values()) for row in rows)


def reference_audit(rows, changes=None, fan_out=3):
    expected = Counter()
    for row, subroot, root, proof in reference_manifest(rows, fan_out):
        current_row = (changes or {}).get(row, row)
        computed_root = current_row and reference_root_from_proof(
            plain_leaf(current_row), proof
        )
        expected[
            row[0],
            plain_leaf(row),
            subroot,
            root,
            proof,
            computed_root,
            computed_root == root,
        ] += 1
    return expected


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("saved") / "manifest")
    write_manifest(create_docs_df(spark, ROWS), path)
    return read_manifest(spark, path)


def test_audit_fails_only_changed_and_missing_rows(spark, saved, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "LEAVES_PER_SALT", 4)
    # Deliberately corrupted copies of synthetic rows; None marks a missing row.
    changes = {row: (row[0], row[1].replace("\n", ""), *row[2:]) for row in ROWS[:40:3]}
    changes |= {
        ROWS[1]: None,
        ROWS[2]: (*ROWS[2][:3], "moved", ROWS[2][4]),
        ROWS[-1]: None,
    }
    changes |= {(None, "no id", "en", "z", 5): (None, "no id", None, "z", 5)}
    corrupted_df = create_docs_df(
        spark,
        [
            current_row
            for row in reversed(ROWS)
            if (current_row := changes.get(row, row))
        ],
        5,
    )
    # The last row was dropped, but other rows share its id, so it is audited against their text.
    assert run_audit(saved, corrupted_df) == reference_audit(
        ROWS, changes | {ROWS[-1]: ROWS[-2]}
    )


def test_parent_digest_is_hash_of_child_digests(saved):
    nodes = {row["node"]: row for row in collect_records(saved.nodes)}
    assert [row["digest"].hex() for row in nodes.values() if row["parent"] is None] == [
        saved.root
    ]
    for row in (row for row in nodes.values() if row["parent"] is not None):
        siblings = row["siblings"].hex()
        offset = 64 * row["slot"]
        assert (
            sha256_hex(siblings[:offset], row["digest"].hex(), siblings[offset:])
            == nodes[row["parent"]]["digest"].hex()
        )
    assert dict(saved.sources.select("source", "n_leaves").collect()) == Counter(
        row[3] for row in ROWS
    )


def test_skewed_source_is_indexed_across_multiple_tasks(saved):
    task_ids_df = (
        saved.leaves.join(saved.sources, "tree")
        .filter("source = 'hot'")
        .select(shiftright("node", 40))
    )
    assert task_ids_df.distinct().count() >= 3


def test_extract_is_verified_using_only_inclusion_proofs_and_root(spark):
    # Synthetic forgeries: modified text, another row's proof, malformed proofs, and a row whose hash is a valid row's text.
    unpublished_row = (7, "never published", "en", "z", 15)
    row_with_hash = (500, plain_leaf(unpublished_row), "en", "z", 64)
    rows, _, (root, *_), proofs = zip(*reference_manifest([*ROWS, row_with_hash]))
    forged_proof = (("3:5001:z2:en2:6464:", ""), *proofs[rows.index(row_with_hash)])
    assert reference_root_from_proof(plain_leaf(unpublished_row), forged_proof) == root
    forged_rows = [
        (rows[0][0], "changed", *rows[0][2:], proofs[0]),
        (*unpublished_row, forged_proof),
    ]
    forged_rows += [
        (*rows[0], proof)
        for proof in (proofs[1], proofs[0][:-1], (), None, [None], [(None, "")])
    ]

    schema = (
        f"{SCHEMAS['documents']}, proof array<struct<before: string, after: string>>"
    )
    extract_df = spark.createDataFrame(
        [*((*row, proof) for row, proof in zip(rows, proofs)), *forged_rows], schema
    )
    assert [
        is_valid
        for is_valid, in extract_df.select(verify_inclusion_proof(root)).collect()
    ] == [True] * len(rows) + [False] * 8


def test_diff_reports_added_missing_and_duplicated_rows(spark, saved):
    added_row = (999, "new", "en", "z", 3)
    actual = diff_against_manifest(
        saved, create_docs_df(spark, [*ROWS[1:], ROWS[5], added_row])
    ).collect()
    assert sorted(actual) == [
        (row[0], plain_leaf(row), n)
        for row, n in ((ROWS[0], -1), (ROWS[5], 1), (added_row, 1))
    ]


@pytest.mark.parametrize(("rows", "fan_out"), [([], 3), (ROWS[:1], 3), (ROWS[:9], 2)])
def test_audit_handles_small_tables_and_custom_fan_out_with_low_cte_row_limit(
    spark, tmp_path, rows, fan_out
):
    docs = create_docs_df(spark, rows)
    manifest = write_manifest(docs, str(tmp_path / "manifest"), fan_out=fan_out)
    spark.conf.set("spark.sql.cteRecursionRowLimit", "5")
    try:
        assert run_audit(manifest, docs) == (
            reference_audit(rows, fan_out=fan_out) if rows else {}
        )
    finally:
        spark.conf.unset("spark.sql.cteRecursionRowLimit")
    assert (manifest.root is None) == (not rows)
