"""A Merkle tree over a dataset: one digest stands for all rows, and every row can prove that it belongs.

Every row becomes a leaf. The leaves of a language, ordered by id, are hashed two by two until one digest
is left, and so are the digests of the languages. To do this without one task per language, leaves are
numbered and cut into blocks. The binary digits of the number are columns, and grouping one away after the other
nests two nodes in their parent. All these groupings work on one shuffle by block. A block's node then stands for
it as a leaf of the next, far smaller tree. Each nested block is opened again at the end: a transform over
the nested nodes gives every leaf the digests beside its path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.windows import ranged_running
from logweave.staging import staged

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Binary digits grouped away within one block, which thus holds up to 256 leaves.
BLOCK_DIGITS = 8


_NO_STEPS = "cast(array() as array<struct<before:string,after:string>>)"


def leaf_digest(row: Column) -> Column:
    """SHA-256 of the fields of ``row``, each written with its length in bytes, so that no two rows are written alike; null is ``-``."""
    texts = [row[name].cast("string") for name in FIELDS]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def _nested(nodes: DataFrame) -> DataFrame:
    """One row per block of ``nodes`` (tree, at, digest, row): tree, block and ``node``, which nests the nodes of the block."""
    digits = [f"digit{d}" for d in range(BLOCK_DIGITS)]
    rows = nodes.select("tree", F.shiftright("at", BLOCK_DIGITS).alias("block"),
                        *[F.shiftright("at", d).bitwiseAND(1).alias(digit) for d, digit in enumerate(digits)],
                        F.struct("digest", "row").alias("node")).repartition("tree", "block")
    for d in range(BLOCK_DIGITS):
        above = digits[d + 1:]
        rows = rows.groupBy("tree", "block", *above).agg(F.array_sort(F.collect_list(F.struct(digits[d], "node")))["node"].alias("below"))
        # A node without a neighbour at the start of its tree is the only one left there, so it stays as it is.
        top = F.size("below") == 1
        for c in ("block", *above):
            top = top & (F.col(c) == 0)
        digests = F.col("below")["digest"]
        digest = F.when(top, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256))
        rows = rows.select("tree", "block", *above, F.struct(digest.alias("digest"), top.alias("top"), "below").alias("node"))
    return rows


def _leaves(node: Column, path: Column, shared: list[str], depth: int = BLOCK_DIGITS) -> Column:
    """All leaves under ``node`` as (digest, row, path, and the columns ``shared``), where the path of ``node`` itself is given."""
    if depth == 0:
        return F.array(F.struct(node["digest"].alias("digest"), node["row"].alias("row"), path.alias("path"), *shared))

    def opened(child: Column, i: Column) -> Column:
        digests = node["below"]["digest"]
        step = F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
                        F.array_join(F.slice(digests, i + 2, F.lit(1)), "").alias("after"))
        return _leaves(child, F.concat(F.when(node["top"], F.expr(_NO_STEPS)).otherwise(F.array(step)), path), shared, depth - 1)

    return F.flatten(F.transform(node["below"], opened))


def _ends(tops: DataFrame) -> DataFrame:
    """Trees that end at their tops."""
    return tops.select("tree", F.expr(_NO_STEPS).alias("path"), F.col("digest").alias("root"))


def _ends_in_one(tops: DataFrame) -> DataFrame:
    """Trees whose tops, in the order of the trees, are the leaves of one more tree."""
    ordered = ranged_running(tops, [], ["tree"], "at")
    paths = tree_paths(ordered.select(F.lit(0).alias("tree"), F.col("at") - 1, "digest", F.struct("tree").alias("row")).toDF("tree", "at", "digest", "row"))
    return paths.select("row.tree", "path", F.col("digest").alias("subroot"), "root")


def tree_paths(nodes: DataFrame, ends: Callable[[DataFrame], DataFrame] = _ends) -> DataFrame:
    """The way from every node to the root, for ``nodes`` (tree, at, digest, row) numbered from 0 in each tree by ``at``.

    Returns tree, digest, row (anything to tell the node by), path, and what ``ends`` adds for the tops (tree, digest)
    of all trees. A path lists, from the node on, the digests that stand before and after it at each level.
    """
    blocks = staged(_nested(nodes), "manifest-blocks")
    tops = blocks.select("tree", "block", "node.digest")
    if blocks.where("block > 0").isEmpty():
        above = ends(tops.drop("block")).withColumn("block", F.lit(0).cast("long"))
    else:
        above = tree_paths(tops.select("tree", F.col("block").alias("at"), "digest", F.col("block").alias("row")), ends)
        above = above.drop("digest").withColumnRenamed("row", "block")
    above = above.withColumnsRenamed({"tree": "_tree", "block": "_block"})
    placed = blocks.join(above, (F.col("block") == F.col("_block")) & F.col("tree").eqNullSafe(F.col("_tree")))
    shared = ["tree", *[c for c in above.columns if c not in ("path", "_tree", "_block")]]
    return placed.select(F.inline(_leaves(F.col("node"), F.col("path"), shared)))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``path`` leads to from ``leaf``."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proofs(docs: DataFrame, received: str | None = None) -> DataFrame:
    """Prove every row of ``docs`` (the columns in FIELDS; others are ignored).

    Returns one row per input row: doc_id, leaf, subroot (of its language), root (of the dataset), path, folded_root
    and verified. Give ``received``, the name of a struct column with the same fields, to check a copy of each row: its
    leaf, folded along the path, gives the root only if nothing was changed. Repeated rows are leaves of their own;
    rows with equal doc_id are ordered by their leaf, and a null doc_id comes first.
    """
    row = F.struct(*FIELDS)
    leaves = docs.select("doc_id", F.col("lang").alias("tree"), leaf_digest(row).alias("digest"),
                         *([] if received is None else [F.when(~row.eqNullSafe(F.col(received)), leaf_digest(F.col(received))).alias("changed")]))
    if received is None:
        leaves = leaves.withColumn("changed", F.lit(None).cast("string"))
    numbered = ranged_running(leaves, ["tree"], ["doc_id", "digest", "changed"], "at")
    nodes = numbered.select("tree", (F.col("at") - 1).alias("at"), "digest", F.struct("doc_id", "changed").alias("row"))
    found = tree_paths(nodes, _ends_in_one)
    return (found.select("row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path",
                         folded(F.coalesce("row.changed", "digest"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests that a path holds, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
