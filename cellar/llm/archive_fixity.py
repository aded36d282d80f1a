"""Fixity audit of archive replicas with Merkle trees.

Every record is hashed once.  Above the records, each node of the tree covers a
range of byte offsets and hashes the ordered hashes of the ranges inside it, up
to one root per archive.  Equal roots prove equal archives.  Where roots differ,
only the branches that differ are followed down to the damaged records.

Ranges are cut by offset, not by record number, so a lost record changes its own
branch only.  Every node has at most ``FANOUT`` children, so an archive of any
size is hashed in many small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.operators.persist import checkpointed

FANOUT = 64
LEAF_BYTES = 1 << 20  # offsets covered by a lowest node


def _node_hash(place: str, value: str) -> Column:
    """Hash of the children in order, with their places."""
    children = F.array_sort(F.collect_list(F.struct(F.col(place), F.col(value))))
    return F.sha2(F.to_json(children), 256)


def record_digests(records: DataFrame) -> DataFrame:
    """``archive``, ``offset``, ``length`` and ``digest`` of every record of
    ``records`` (``archive``, ``offset``, ``content`` as binary).  Repeated rows
    count once."""
    content = F.coalesce("content", F.lit("").cast("binary"))
    return records.select(
        F.coalesce(F.col("archive").cast("string"), F.lit("")).alias("archive"),
        F.col("offset").cast("long"),
        F.octet_length(content).cast("long").alias("length"),
        F.sha2(content, 256).alias("digest"),
    ).where("offset is not null").distinct()


def hash_tree(digests: DataFrame) -> list[DataFrame]:
    """The levels of the trees, from the lowest nodes to the roots, each with
    ``archive``, ``range`` and ``hash``."""
    leaf = digests.withColumn("range", F.floor(F.col("offset") / LEAF_BYTES)).withColumn(
        "hash", F.concat_ws(":", "length", "digest")
    )
    levels = [checkpointed(leaf.groupBy("archive", "range").agg(_node_hash("offset", "hash").alias("hash")))]
    last = levels[0].agg(F.max("range")).first()[0] or 0
    while last > 0:
        inner = levels[-1].withColumn("child", F.col("range")).withColumn("range", F.floor(F.col("range") / FANOUT))
        levels.append(checkpointed(inner.groupBy("archive", "range").agg(_node_hash("child", "hash").alias("hash"))))
        last //= FANOUT
    return levels


def _differing(a: DataFrame, b: DataFrame, key: list[str], value: str) -> DataFrame:
    left, right = (side.select(*key, F.col(value).alias(name)) for side, name in ((a, "_a"), (b, "_b")))
    return left.join(right, key, "full").where("not (_a <=> _b)")


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas of the same archives:
    ``archive``, ``offset``, ``status`` (``changed``, or ``missing`` from the
    ``first`` or ``second`` replica), and both lengths and digests.

    Equal replicas give no rows; an archive that only one replica has is
    reported record by record.  A null content counts as empty and a null
    archive name as an empty one; rows without an offset are ignored.  Of
    several different records at one offset all count.
    """
    digests = [checkpointed(record_digests(side)) for side in (first, second)]
    trees = [hash_tree(side) for side in digests]
    height = max(map(len, trees))
    for tree, side in zip(trees, digests, strict=True):  # a shorter tree gets more roots
        while len(tree) < height:
            top = tree[-1].withColumn("child", F.col("range")).withColumn("range", F.floor(F.col("range") / FANOUT))
            tree.append(top.groupBy("archive", "range").agg(_node_hash("child", "hash").alias("hash")))
    suspects = None
    for a, b in zip(reversed(trees[0]), reversed(trees[1]), strict=True):
        if suspects is not None:
            parent = [F.floor(F.col("range") / FANOUT).alias("parent")]
            a, b = (
                side.select("*", *parent).join(suspects.select("archive", F.col("range").alias("parent")), ["archive", "parent"], "left_semi")
                for side in (a, b)
            )
        suspects = checkpointed(_differing(a, b, ["archive", "range"], "hash").select("archive", "range"))
    sides = [
        side.withColumn("range", F.floor(F.col("offset") / LEAF_BYTES)).join(suspects, ["archive", "range"], "left_semi")
        .groupBy("archive", "offset").agg(F.array_sort(F.collect_set(F.struct("length", "digest"))).alias("found"))
        for side in digests
    ]
    status = F.when(F.col("_a").isNull(), "missing from first").when(F.col("_b").isNull(), "missing from second").otherwise("changed")
    return _differing(*sides, ["archive", "offset"], "found").select(
        "archive", "offset", status.alias("status"),
        F.col("_a")[0]["length"].alias("first_length"), F.col("_b")[0]["length"].alias("second_length"),
        F.col("_a")[0]["digest"].alias("first_digest"), F.col("_b")[0]["digest"].alias("second_digest"),
    )
