"""The hash tree equals one built in a plain loop, and proofs lead to its root."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ludoteca.llm.merkle import folded, merkle_proofs, record_hash, siblings_hash


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves, fanout):
    """Root and, for each leaf, the (before, after) texts of its way up."""
    ways, nodes = [[] for _ in leaves], [(leaf, [k]) for k, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), fanout):
            run = nodes[at : at + fanout]
            digests = [digest for digest, _ in run]
            for slot, (_, members) in enumerate(run):
                for k in members:
                    ways[k].append(("".join(digests[:slot]), "".join(digests[slot + 1 :])))
            above.append((sha("".join(digests)), [k for _, members in run for k in members]))
        nodes = above
    return nodes[0][0], ways


def expected(rows, fanout):
    key = lambda row: (row[1] is not None, (row[1] or "").encode())
    rows = sorted(rows, key=lambda row: (*key(row), row[0] is not None, row[0] or 0, leaf_of(*row)))
    groups = [list(group) for _, group in groupby(rows, key)]
    trees = [tree([leaf_of(*row) for row in group], fanout) for group in groups]
    root, tops = tree([subroot for subroot, _ in trees], fanout)
    return sorted((leaf_of(*row), subroot, root, sha("".join(b + a for b, a in way + top)))
                  for group, (subroot, ways), top in zip(groups, trees, tops) for row, way in zip(group, ways))


ROWS = ([(k, "en", f"text {k}") for k in range(11)] + [(k, "de", "") for k in range(20, 25)]
        + [(30, None, None), (None, "pt", "no id"), (40, "zh", "漢字"), (41, "", "empty name"), (5, "en", "text 5"), (5, "en", "other")])


@pytest.mark.parametrize("fanout", [2, 3])
def test_tree_equals_a_plain_one(spark, fanout):
    docs = spark.createDataFrame(ROWS, "doc_id long, lang string, text string").repartition(5)
    docs = docs.withColumn("leaf", record_hash("doc_id", "lang", "text")).withColumn("at", F.lit("clashes")).withColumn("digest", F.lit(1))
    proofs = merkle_proofs(docs, fanout=fanout)
    rows = proofs.select("row.leaf", "subroot", "root", siblings_hash("proof"), folded("row.leaf", "proof"), "row.at").collect()
    assert sorted(tuple(row[:4]) for row in rows) == expected(ROWS, fanout)
    assert all(row[4] == row.root and row.at == "clashes" for row in rows)


def test_changed_record_leads_elsewhere(spark):
    docs = spark.createDataFrame([(k, "en", "x" * k) for k in range(9)], "doc_id long, lang string, text string")
    docs = docs.withColumn("leaf", record_hash("doc_id", "text")).withColumn("changed", record_hash("doc_id", F.concat("text", F.lit("!"))))
    rows = merkle_proofs(docs).select("root", folded("row.leaf", "proof").alias("own"), folded("row.changed", "proof").alias("other")).collect()
    assert all(row.own == row.root != row.other for row in rows)


def test_one_record_is_its_own_root_and_none_give_none(spark):
    one = spark.createDataFrame([(1, "en")], "doc_id long, lang string").withColumn("leaf", record_hash("doc_id"))
    [row] = merkle_proofs(one).collect()
    assert row.subroot == row.root == row.row.leaf and row.proof == []
    assert merkle_proofs(one.filter("doc_id > 1")).collect() == []
