"""Test that the manifest matches Merkle trees built in memory level by level, regardless of leaf partitioning."""

from functools import reduce
from hashlib import sha256
from itertools import groupby

import pytest

from tests.comparison import assert_same_rows, physical_plan, records, sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, frame, generate_long_text
from tripledger.llm.merkle import build_manifest, load_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
# These values sort differently by UTF-8 bytes than by UTF-16 code units.
LANGS = (None, "", "en", "En", "ｅ", "😀", "é")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_root_from_proof(leaf: str, path: list[tuple]) -> str:
    return reduce(
        lambda node, siblings: digest(siblings[0], node, siblings[1]), path, leaf
    )


def build_reference_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and the proof path of each leaf."""
    paths, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for index, path in enumerate(paths):
            parent, position = divmod(index // leaves_per_node, fanout)
            path.append(
                (
                    "".join(sibling_groups[parent][:position]),
                    "".join(sibling_groups[parent][position + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*siblings) for siblings in sibling_groups
        ], leaves_per_node * fanout
    return nodes[0], paths


def build_reference_manifest(rows: list[tuple], fanout: int = 2) -> list[tuple]:
    """Return (doc_id, leaf, subroot, root, path) for each row."""

    def group_key(row):
        return row[2] is not None, (row[2] or "").encode()

    ordered_rows = sorted(
        rows,
        key=lambda row: (
            group_key(row),
            row[0] is not None,
            row[0] or 0,
            compute_leaf_hash(row),
        ),
    )
    groups = [list(group) for _, group in groupby(ordered_rows, group_key)]
    subtrees = [
        build_reference_tree([compute_leaf_hash(row) for row in group], fanout)
        for group in groups
    ]
    root, upper_paths = build_reference_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row[0], compute_leaf_hash(row), subroot, root, (*path, *upper_path))
        for group, (subroot, paths), upper_path in zip(
            groups, subtrees, upper_paths, strict=True
        )
        for row, path in zip(group, paths, strict=True)
    ]


def collect_proofs(proofs_df) -> list[tuple]:
    rows = records(proofs_df.select("doc_id", "leaf", "subroot", "root", "path"))
    return [
        tuple(
            (
                row | {"path": tuple(tuple(step.values()) for step in row["path"])}
            ).values()
        )
        for row in rows
    ]


@pytest.mark.parametrize(("fanout", "partition_leaves"), [(2, 2), (3, 10)])
def test_manifest_matches_reference_across_tree_shapes(spark, fanout, partition_leaves):
    sizes = (*range(1, 12), 17, 27, 28, 33, 82)
    rows = [
        (37 * n % 101 - 50, "web", f"l{size}", n, f"text {n}")
        for size in sizes
        for n in range(size)
    ]
    manifest = build_manifest(
        frame(spark, rows, SCHEMA), fanout=fanout, partition_leaves=partition_leaves
    )
    expected = build_reference_manifest(rows, fanout)
    assert_same_rows(collect_proofs(manifest.proofs()), expected)
    assert manifest.root() == expected[0][3]
    assert "Python" not in physical_plan(manifest.proofs())


def test_audit_of_edge_case_rows_flags_only_modified_and_missing_rows(spark):
    texts = [
        *EDGE_CASE_ROWS,
        *[(9, "a third of all rows")] * 10,
        (11, generate_long_text()),
    ]
    rows = [
        (doc_id, LANGS[n % 3], LANGS[len(text or "") % 7], n % 2 or None, text)
        for n, (doc_id, text) in enumerate(texts)
    ]
    modified = {
        compute_leaf_hash(rows[0]): (*rows[0][:4], ""),
        compute_leaf_hash(rows[4]): (*rows[4][:2], "moved", *rows[4][3:]),
    }
    tampered_rows = [
        modified.get(compute_leaf_hash(row), row) for row in rows if row[0] != 6
    ] + [(99, "web", "en", 3, "new")]

    audit_df = build_manifest(frame(spark, rows, SCHEMA), partition_leaves=4).audit(
        frame(spark, tampered_rows, SCHEMA)
    )
    expected = []
    for doc_id, leaf, _, root, path in build_reference_manifest(rows):
        computed_root = (
            None
            if doc_id == 6
            else compute_root_from_proof(
                compute_leaf_hash(modified[leaf]) if leaf in modified else leaf, path
            )
        )
        expected.append((doc_id, leaf, root, computed_root, computed_root == root))
    assert_same_rows(
        sorted_rows(audit_df, "doc_id", "leaf", "root", "folded_root", "verified"),
        expected,
    )
    assert sorted(doc_id for doc_id, *_, verified in expected if not verified) == [
        1,
        5,
        6,
    ]


def test_saved_manifest_proves_selected_rows_and_reports_added_rows_and_missing_duplicates(
    spark, tmp_path
):
    rows = [(n, "web", LANGS[n % 3], n, f"text {n}") for n in range(40)] + [
        (None, None, None, None, "twice")
    ] * 2
    original_manifest = build_manifest(
        frame(spark, rows, SCHEMA), fanout=3, partition_leaves=3
    )
    original_manifest.save(str(tmp_path))
    with pytest.raises(FileExistsError):
        original_manifest.save(str(tmp_path))
    with pytest.raises(ValueError, match="does not have the root"):
        load_manifest(spark, str(tmp_path), trusted_root=digest("another dataset"))

    expected = build_reference_manifest(rows, fanout=3)
    manifest = load_manifest(spark, str(tmp_path), trusted_root=expected[0][3])
    requested_df = frame(
        spark,
        [(doc_id, "ignored") for doc_id in (7, 7, 39, 99, None)],
        "doc_id long, leaf string",
    )
    assert_same_rows(
        collect_proofs(manifest.proofs(requested_df)),
        [proof for proof in expected if proof[0] in (7, 39)],
    )

    edited_row = (*rows[0][:4], "edited")
    added_row = (99, "web", "en", 3, "new")
    diff_df = manifest.differences(
        frame(spark, [edited_row, *rows[1:-1], added_row], SCHEMA)
    )
    expected_counts = {
        rows[0]: (1, 0),
        edited_row: (0, 1),
        added_row: (0, 1),
        rows[-1]: (2, 1),
    }
    assert_same_rows(
        sorted_rows(diff_df),
        [
            (row[0], compute_leaf_hash(row), *counts)
            for row, counts in expected_counts.items()
        ],
    )


def test_single_row_root_equals_leaf_and_empty_table_has_no_root(spark, tmp_path):
    row = (1, None, None, None, None)
    single_row_manifest = build_manifest(frame(spark, [row], SCHEMA))
    assert collect_proofs(single_row_manifest.proofs()) == [
        (1, *[digest("1:1----")] * 3, ())
    ]
    build_manifest(frame(spark, [], SCHEMA)).save(str(tmp_path))
    empty_manifest = load_manifest(spark, str(tmp_path))
    assert (
        empty_manifest.root() is None
        and empty_manifest.audit(frame(spark, [row], SCHEMA)).isEmpty()
    )
