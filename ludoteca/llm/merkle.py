"""Merkle manifest of a dataset: one root hash for all records, and a short proof for each.

Every group of records (a language, say) has a hash tree of its own, and the groups' roots are the
leaves of one more tree. Trees are built level by level: each node meets its siblings in a self-join
on their computed positions, and the node in slot zero emits the parent. On the way back down each
node puts its siblings before its parent's proof. No task sees a tree as a whole.

A hash is sha256 as lowercase hex text; a parent hashes the texts of its run one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludoteca.session import stored


def record_hash(*values: Column | str) -> Column:
    """Hash of a record: `-` for each NULL, else the value's UTF-8 bytes, a colon and its text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's hash and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, level: F.sha2(
        F.concat(_hex(level["before"]), node, _hex(level["after"])), 256))


def siblings_hash(proof: Column | str) -> Column:
    """One hash over all siblings in a proof, from the leaf's to those below the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda x: F.concat(_hex(x["before"]), _hex(x["after"]))), ""), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """(group, at, size, digest, row) of `leaves`: each one's place in its group and the group's size.

    Rows are sorted over all tasks and numbered in each; the row counts of the tasks tell where each begins.
    """
    keys = ["group", "order", "digest", F.xxhash64("entry")]
    rows = stored(leaves.withColumn("entry", F.monotonically_increasing_id()))
    rows = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()))
    rows = rows.withColumn("task", F.shiftright("place", 33))
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = (rows.groupBy("group", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select("group", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(group).alias("size")))
    return rows.join(starts, ["group", "task"]).select("group", (F.col("place") + F.col("shift")).alias("at"), "size", "digest", "row")


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """`nodes` with `before` and `after`: the digests of the others in their run, one after the other."""
    digests, found = nodes.select("group", "at", "digest"), []
    at = F.col("at")
    for k in range(1, fanout):
        sibling = at.bitwiseXOR(F.lit(1)) if fanout == 2 else at - at % fanout + (at + k) % fanout
        nodes = nodes.withColumn(f"to{k}", sibling).join(digests.toDF("group", f"to{k}", f"digest{k}").hint("merge"), ["group", f"to{k}"], "left")
        found.append((F.col(f"to{k}"), F.coalesce(f"digest{k}", F.lit(b""))))
    # Siblings are met in the order of their slots from the node's own on, so those before it come last.
    sides = {"before": [F.when(to < at, digest).otherwise(F.lit(b"")) for to, digest in found],
             "after": [F.when(to > at, digest).otherwise(F.lit(b"")) for to, digest in found]}
    return (nodes.withColumns({side: F.concat(*digests) for side, digests in sides.items()})
            .drop(*(f"{name}{k}" for name in ("to", "digest") for k in range(1, fanout))))


def _grown(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of every group's tree from the leaves on, and the roots as (group, digest).

    A group with one node left hands it up as it is.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [], leaves
    while not levels or largest > 1:
        levels.append(stored(_with_siblings(nodes, fanout)))
        run = F.concat(_hex(F.col("digest")), _hex(F.col("after")))
        nodes = levels[-1].filter(F.col("at") % fanout == 0).select(
            "group", (F.col("at") / fanout).cast("long").alias("at"), F.ceil(F.col("size") / fanout).alias("size"),
            F.when(F.col("size") > 1, F.unhex(F.sha2(run, 256))).otherwise(F.col("digest")).alias("digest"))
        largest = -(-largest // fanout)
    return levels, stored(nodes.select("group", "digest"))


def _proved(levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """(row, subroot, proof) of every leaf, from (group, subroot, proof) of the roots."""
    above = roots.withColumn("parent", F.lit(0).cast("long"))
    for height, level in reversed(list(enumerate(levels))):
        if height % 4 == 3:
            above = stored(above)  # a plan of all levels would be large
        nodes = level.withColumn("parent", (F.col("at") / fanout).cast("long")).join(above.hint("merge"), ["group", "parent"])
        own = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array())
        above = nodes.withColumn("proof", F.concat(own, "proof")).select(
            "group", F.col("at").alias("parent"), "subroot", "proof", *(["row"] if "row" in level.columns else []))
    return above.select("row", "subroot", "proof")


def merkle_proofs(leaves: DataFrame, leaf_col: str = "leaf", group_col: str = "lang", order_col: str = "doc_id",
                  fanout: int = 2) -> DataFrame:
    """(row, subroot, root, proof) for every row of `leaves`; `row` holds its columns.

    `leaf_col` is a row's hash (see `record_hash`). The leaves of a group stand by `order_col`, equal
    ones by their hash; every `fanout` of them have one parent, and so on up to `subroot`. The subroots,
    ordered by the group's text, NULL first, lead to `root` in the same way. A group of one row
    has its leaf for a subroot. `proof` lists the siblings on the way up, as (before, after) for each level;
    `folded` follows it. Rows without an order value stand first. No rows give none.
    """
    # Groups become text that is never NULL and sorts as they do.
    group = F.when(F.col(group_col).isNotNull(), F.concat(F.lit("="), F.col(group_col).cast("string"))).otherwise("")
    rows = leaves.select(group.alias("group"), F.col(order_col).alias("order"), F.unhex(leaf_col).alias("digest"), F.struct("*").alias("row"))
    levels, subroots = _grown(_numbered(rows), fanout)
    tops = subroots.select(F.lit("").alias("group"), F.col("group").alias("order"), "digest", F.struct("group", "digest").alias("row"))
    upper, root = _grown(_numbered(tops), fanout)
    nothing = F.array().cast("array<struct<before:binary,after:binary>>")
    whole = root.select("group", "digest", nothing.alias("proof"))
    ends = _proved(upper, whole.withColumnRenamed("digest", "subroot"), fanout)
    roots = ends.select("row.group", F.struct(F.col("row.digest").alias("group"), F.col("subroot").alias("all")).alias("subroot"), "proof")
    return _proved(levels, roots, fanout).select("row", _hex(F.col("subroot.group")).alias("subroot"), _hex(F.col("subroot.all")).alias("root"), "proof")
