"""The Merkle manifest against a plain recursive version (all documents are made up for the tests)."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from labourlens.llm import manifest, queries

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of some nodes, and for each the digests before and after it on every level."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, held = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for k in range(len(run)):
                for leaf in members[at + k]:
                    proofs[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(sha("".join(run)))
            held.append([leaf for group in members[at : at + 8] for leaf in group])
        nodes, members = above, held
    return nodes[0], proofs


def expected(rows) -> dict[int, tuple]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        groups[row[2]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = {g: climb([leaf_of(r) for r in groups[g]]) for g in names}
    root, upper = climb([inner[g][0] for g in names])
    result = {}
    for g, above in zip(names, upper):
        for row, below in zip(groups[g], inner[g][1]):
            digest = leaf_of(row)
            if zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None:
                digest = leaf_of((*row[:4], "".join(c.lower() if c.isascii() else c for c in row[4])))
            proof = below + above
            for before, after in proof:
                digest = sha(before + digest + after)
            result[row[0]] = (leaf_of(row), inner[g][0], root, sha("".join(b + a for b, a in proof)), digest, digest == root)
    return result


@pytest.mark.parametrize("counts", [{"en": 700, None: 9, "é": 1, "fr": 8}, {"en": 1}, {f"l{i}": 1 + i % 3 for i in range(70)}, {"en": 65}])
def test_manifest_equals_a_plain_tree(spark, tmp_path, counts):
    rows, doc_id = [], 0
    for lang, count in counts.items():
        for _ in range(count):
            doc_id += 7
            text = [f"Text {doc_id} É", "no capitals", "", None][doc_id % 4]
            rows.append((doc_id, None if doc_id % 5 else "web", lang, None if doc_id % 3 else doc_id, text))
    spark.createDataFrame(rows[::-1], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.manifest_verification(spark, str(tmp_path))
    assert result.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {r[0]: tuple(r)[1:] for r in result.collect()} == expected(rows)


def test_rows_without_id_and_repeated_rows_keep_their_place(spark):
    rows = [(None, None, None, None, None), (3, "a", "en", 1, "x"), (3, "a", "en", 1, "x"), (None, "b", "en", 2, "y" * 100_000)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS tree", "2 AS place", "3 AS root")
    result = manifest.dataset_manifest(docs, manifest.digest_of(docs["doc_id"], docs["text"])).collect()
    assert len(result) == 4 and all(r["folded_root"] == r["root"] for r in result)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest.dataset_manifest(docs, manifest.digest_of(docs["text"])).collect() == []
