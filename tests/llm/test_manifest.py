"""Test the manifest and its inclusion proofs against full Merkle trees built in pure Python."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loangauge.llm import queries
from loangauge.llm.manifest import (
    DOCUMENT_FIELDS,
    Manifest,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
)
from loangauge.llm.multiproofs import MerkleTreeShape
from tests.llm.support import with_conflicting_columns, prose, table
from tests.support import values


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row):
    fields = (row[name] for name in DOCUMENT_FIELDS)
    return sha256(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs, indices = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, index in zip(proofs, indices):
            start = index - index % arity
            proof.append(
                ("".join(nodes[start:index]), "".join(nodes[index + 1 : start + arity]))
            )
        nodes = [
            sha256(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        indices = [index // arity for index in indices]
    return nodes[0], proofs


def reference_proofs(rows, arity=3):
    """Return a multiset of the expected (doc_id, leaf, subroot, root, proof) for each row."""
    sources = sorted(
        {row["source"] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    sorted_leaves = sorted(
        (
            row["doc_id"] is not None,
            row["doc_id"],
            reference_leaf_hash(row),
            row["source"],
        )
        for row in rows
    )
    groups = [
        [
            (doc_id, leaf)
            for _, doc_id, leaf, leaf_source in sorted_leaves
            if leaf_source == source
        ]
        for source in sources
    ]
    trees = [
        reference_merkle_tree([leaf for _, leaf in group], arity) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return Counter(
        (doc_id, leaf, subroot, root, (*proof, *subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for (doc_id, leaf), proof in zip(group, proofs)
    )


def collect_proofs(proofs_df):
    rows = values(proofs_df, "doc_id", "leaf", "subroot", "root", "proof")
    return Counter((*row, tuple(map(tuple, proof))) for *row, proof in rows)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Build a skewed corpus: one dominant source and many small ones that sort differently in UTF-8 and UTF-16."""
    sources = (
        ["hot"] * 244
        + [None, "", "￮", "😀"] * 9
        + [f"s{n}" for n in range(24) for _ in range(1 + n % 4)]
    )
    random.Random(0).shuffle(sources)
    return table(
        spark,
        "documents",
        [(n - 50, f"é\n{n}", None, source, n) for n, source in enumerate(sources)],
    )


def test_query_matches_reference_proofs(spark, medium_folder):
    rows = queries.read_table(spark, medium_folder, "documents").collect()
    assert collect_proofs(
        queries.document_proofs(spark, medium_folder)
    ) == reference_proofs(rows)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("arity", [2, 3])
def test_proofs_are_independent_of_block_and_part_size(lopsided, arity):
    manifest = build_manifest(lopsided, arity=arity, block_nodes=9)
    expected = reference_proofs(lopsided.collect(), arity)
    assert collect_proofs(manifest.proofs(part_size=7)) == expected
    filtered_proofs = collect_proofs(
        manifest.proofs(F.col("row.doc_id") % 11 == 0, part_size=100)
    )
    assert filtered_proofs == {proof: 1 for proof in expected if proof[0] % 11 == 0}
    assert (
        manifest.multiproofs(part_size=1000).count()
        == 0
        < manifest.multiproofs(part_size=100).count()
        < 60
    )


@pytest.mark.parametrize("seed", range(20))
def test_multiproof_contains_exactly_the_off_path_siblings(seed):
    rng = random.Random(seed)
    tree = MerkleTreeShape(rng.randint(1, 200), rng.randint(2, 5))
    leaves = rng.sample(range(tree.width), rng.randint(1, min(tree.width, 30)))
    widths = list(tree.widths())
    path_nodes = {
        (level, leaf // tree.arity**level)
        for leaf in leaves
        for level in range(len(widths))
    }
    siblings = {
        (level, sibling_index)
        for level, index in path_nodes
        for sibling_index in range(widths[level])
        if sibling_index // tree.arity == index // tree.arity
    }
    assert sorted(tree.missing(leaves)) == sorted(siblings - path_nodes)


def test_saved_manifest_detects_modified_fields(spark, lopsided, tmp_path):
    build_manifest(lopsided, arity=4).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    changes = {
        "text": "if(doc_id = 1, 'x', text)",
        "lang": "if(doc_id = 2, '', lang)",
        "n_chars": "if(doc_id = 3, NULL, n_chars)",
    }
    tampered_df = lopsided.withColumns(
        {name: F.expr(change) for name, change in changes.items()}
    )
    with_proofs_df = tampered_df.join(
        manifest.proofs().select("doc_id", "proof"), "doc_id"
    )
    invalid_df = with_proofs_df.filter(
        compute_root_from_proof(leaf_digest(*DOCUMENT_FIELDS)) != manifest.root()
    )
    assert sorted(values(invalid_df, "doc_id")) == [1, 2, 3]


@pytest.mark.parametrize(
    "rows",
    [
        [(7, "alone")],
        [
            (None, None),
            (None, ""),
            *[(1, "twice")] * 2,
            (1, "a tie"),
            (2, prose(1, 300_000), "en", "b"),
        ],
    ],
    ids=["one row", "odd rows"],
)
def test_handles_edge_case_rows(spark, rows):
    docs = with_conflicting_columns(table(spark, "documents", rows))
    assert collect_proofs(build_manifest(docs).proofs()) == reference_proofs(
        docs.collect()
    )


def test_empty_table_has_no_root(spark):
    manifest = build_manifest(table(spark, "documents", []))
    assert manifest.root() is None and manifest.proofs().collect() == []
