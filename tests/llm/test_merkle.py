"""Tests that roots and proofs from the stored Merkle DAG match a pure-Python reference."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from sunledger.llm import jobs
from sunledger.llm.merkle import (
    Manifest,
    audit,
    build_manifest,
    compute_root_from_proof,
    generate_proofs,
)
from sunledger.sources.arrow import create_small_dataframe
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENT_METADATA_SCHEMA,
    sort_rows,
    random_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import collect_tuples


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(doc_id, text, source, lang, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_tree(digests, fanout):
    """Return the Merkle root and an inclusion proof for each leaf."""
    proofs, leaves_per_node = [[] for _ in digests], 1
    while len(digests) > 1:
        groups = [digests[i : i + fanout] for i in range(0, len(digests), fanout)]
        for leaf_index, proof in enumerate(proofs):
            group_index, position = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                (
                    position,
                    groups[group_index][:position]
                    + groups[group_index][position + 1 :],
                )
            )
        digests, leaves_per_node = [
            sha256_hex(*group) for group in groups
        ], leaves_per_node * fanout
    return digests[0], proofs


def brute_force_proofs(rows, fanout=16):
    """Return each row's id, leaf hash, subroot, root and proof, in leaf order."""
    leaves = sort_rows((row[2], row[0], hash_leaf(*row)) for row in rows)
    source_groups = [list(group) for _, group in groupby(leaves, lambda leaf: leaf[0])]
    subtrees = [
        build_merkle_tree([leaf for *_, leaf in group], fanout)
        for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (doc_id, leaf, subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(group, leaf_proofs)
    ]


def create_documents_df(spark, rows):
    df = create_small_dataframe(spark, rows, DOCUMENT_METADATA_SCHEMA).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def edge_case_rows():
    source_counts = {
        None: 3,
        "": 1,
        "a": 16,
        "B": 17,
        "é": 257,
        "\U0001f31e": 2,
        "\uffee": 2,
    }
    source_counts |= {f"lone{n}": 1 for n in range(12)}
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    rows = [
        (n * 37 % 401 - 9, f"text {n}", source, "en", n)
        for n, source in enumerate(sources)
    ]
    null_and_empty_rows = [
        (None,) * 5,
        (900, "", "a2", "", 0),
        (900, "-", "a2", None, None),
    ]
    duplicates = [(902, "é", "c", "de", 1)] * 150
    return [
        *rows,
        *null_and_empty_rows,
        (901, random_text(200_000, 1), "a2", "fr", -1),
        *duplicates,
    ]


@pytest.mark.parametrize("fanout", [16, 5])
def test_proofs_match_brute_force(spark, tmp_path, fanout):
    rows = edge_case_rows()
    manifest = build_manifest(
        create_documents_df(spark, rows), f"{tmp_path}/manifest", fanout
    )
    proof_rows = sorted(
        generate_proofs(manifest, manifest.leaves).collect(), key=lambda row: row.path
    )
    actual = [
        (row.doc_id, row.leaf, row.subroot, manifest.root, row.proof)
        for row in proof_rows
    ]
    assert actual == brute_force_proofs(rows, fanout)

    nodes = manifest.nodes.collect()
    assert all(node.digest == sha256_hex(*node.children) for node in nodes)
    assert (
        len({node.digest for node in nodes})
        == len(nodes)
        < sum(n["count"] for n in nodes)
    )


def test_audit_flags_only_modified_and_unknown_documents(spark, tmp_path):
    rows = [(n, f"text {n}", f"s{n % 2}", "en", 6) for n in range(40)]
    rows += [
        (7, "another seven", "s1", "en", 6),
        (None, None, None, None, None),
        rows[0],
    ]
    build_manifest(create_documents_df(spark, rows), f"{tmp_path}/manifest")
    manifest = Manifest.read(spark, f"{tmp_path}/manifest")
    changed_rows = [
        (1, "Text 1", "s1", "en", 6),
        (2, "text 2", "s1", "en", 6),
        (99, "", "s0", "en", 0),
    ]
    audit_rows = audit(
        manifest, create_documents_df(spark, rows + changed_rows)
    ).collect()
    assert len(audit_rows) == len(rows + changed_rows)
    assert sorted((row.doc_id, row.leaf) for row in audit_rows if not row.verified) == [
        (1, hash_leaf(*rows[1])),
        (2, hash_leaf(*rows[2])),
        (99, None),
    ]

    proof_df = generate_proofs(manifest, manifest.leaves.filter("doc_id = 33"))
    assert (
        proof_df.select(compute_root_from_proof(F.col("leaf"), F.col("proof"))).first()[
            0
        ]
        == manifest.root
    )


def test_deleted_documents_fail_audit(spark, tmp_path):
    rows = [(doc_id, "text", "s", "en", 4) for doc_id in (1, 2, 2, 3, None)]
    build_manifest(create_documents_df(spark, rows), f"{tmp_path}/manifest")
    data_dir = write_corpus(
        tmp_path, {"documents": DOCUMENT_METADATA_SCHEMA}, documents=rows[:2]
    )
    assert collect_tuples(
        jobs.audit_documents(spark, data_dir), "doc_id", "leaf", "verified"
    ) == sort_rows((row[0], hash_leaf(*row), i < 2) for i, row in enumerate(rows))


def test_single_document_root_equals_leaf_hash(spark, tmp_path):
    row = (1, "only", "s", "en", 4)
    docs_df = create_documents_df(spark, [row])
    audit_df = audit(build_manifest(docs_df, f"{tmp_path}/manifest"), docs_df)
    assert collect_tuples(audit_df, "root", "proof", "verified") == [
        (hash_leaf(*row), [], True)
    ]


def test_jobs_match_brute_force(spark, fleet, tmp_path):
    rows = read_stored_rows(
        fleet, "documents", "doc_id", "text", "source", "lang", "n_chars"
    )
    expected = [
        (
            *fields,
            root,
            sha256_hex(*(digest for _, siblings in proof for digest in siblings)),
            root,
            True,
        )
        for *fields, root, proof in brute_force_proofs(rows)
    ]
    assert jobs.merkle_manifest(spark, fleet, str(tmp_path)).count() == len(rows)
    audit_df = jobs.audit_documents(spark, fleet, f"{tmp_path}/manifest")
    assert sorted(audit_df.collect()) == sorted(expected)
