"""A Merkle tree over a dataset, with a proof for every row.

Every row is a leaf. The leaves of each group form a tree in ``doc_id`` order,
and the groups' roots form the tree whose root stands for the whole dataset.
Blocks of consecutive leaves are hashed in one task each. Above them blocks
exchange roots like a butterfly: in each round ``fanout`` blocks, as far apart as
the subtrees known so far are wide, swap those subtrees' roots, and each hashes the
common parent itself. So after the last round every block knows its own path to
the root, and nothing has to be passed down.

A proof is a list of steps from the leaf up. A step holds the digests that are
hashed together, with a dot in the place of the node the path comes from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caregrid.llm.ranks import ranked
from caregrid.llm.storage import stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Most leaves that one task hashes at a time.
BLOCK_LEAVES = 1024


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(columns: Sequence[str] = COLUMNS) -> Column:
    """SHA-256 over the columns, each as its length in bytes, a colon and its text; null is ``-``."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _steps(run: Sequence[str]) -> list[str]:
    """The step of each node of a run of siblings."""
    return ["".join([*run[:i], ".", *run[i + 1 :]]) for i in range(len(run))]


def _local_tree(leaves: list[str], fanout: int, levels: int | None) -> tuple[str, list[list[str]]]:
    """Top digest of a block and, per level, every node's step; without ``levels``, up to the first single node."""
    steps, nodes = [], leaves
    while len(nodes) > 1 if levels is None else len(steps) < levels:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        steps.append([step for run in runs for step in _steps(run)])
        nodes = [sha256("".join(run)) for run in runs]
    return nodes[0], steps


def _block(rows: pa.Table, fanout: int, levels: int) -> tuple[pa.Table, str, list[list[str]]]:
    rows = rows.sort_by("rank")
    whole = rows["in_group"][0].as_py() <= fanout**levels
    return rows, *_local_tree(rows["leaf"].to_pylist(), fanout, None if whole else levels)


def _swap_roots(blocks: DataFrame, fanout: int) -> DataFrame:
    """Blocks (``tree``, ``block``, ``blocks`` in the tree, ``top`` digest) with their tree's root and ``steps`` to it."""
    most = blocks.agg(F.max("blocks")).first()[0] or 1
    widths = [1]
    while widths[-1] < most:
        widths.append(widths[-1] * fanout)
    rows = blocks.withColumn("steps", F.array().cast("array<string>"))
    if most > 1:
        # Missing blocks of an incomplete tree take part without a digest, so that everyone has partners in each round.
        full = F.element_at(F.filter(F.array(*[F.lit(w).cast("bigint") for w in widths]), lambda w: w >= F.col("blocks")), 1)
        last = rows.filter(F.col("block") == F.col("blocks") - 1).withColumn("full", full).filter("full > blocks")
        absent = last.select("tree", F.explode(F.sequence("blocks", F.col("full") - 1)).alias("block"), "blocks", F.lit(None).cast("string").alias("top"), "steps")
        rows = rows.select("tree", "block", "blocks", "top", "steps").union(absent)
    for width in widths[:-1]:
        digit = F.expr(f"(block div {width}) % {fanout}")
        member = F.struct(digit.alias("digit"), "block", "top", "steps")
        groups = rows.groupBy("tree", "blocks", (F.col("block") - digit * width).alias("partners")).agg(F.array_sort(F.collect_list(member)).alias("members"))
        known = F.filter("members", lambda m: m["top"].isNotNull())
        groups = groups.withColumn("known", known).select("tree", "blocks", "known", F.explode("members").alias("m"))
        step = F.array_join(F.transform("known", lambda k: F.when(k["digit"] == F.col("m.digit"), ".").otherwise(k["top"])), "")
        parent = F.when(F.size("known") > 0, F.sha2(F.array_join(F.col("known.top"), ""), 256))
        # A tree that has reached its root sits out the remaining rounds.
        growing = F.col("blocks") > width
        rows = groups.select(
            "tree",
            F.col("m.block").alias("block"),
            "blocks",
            F.when(growing, parent).otherwise(F.col("m.top")).alias("top"),
            F.when(growing, F.concat("m.steps", F.array(step))).otherwise(F.col("m.steps")).alias("steps"),
        )
    return rows.filter("block < blocks").select("tree", "block", F.col("top").alias("root"), "steps")


def _trees(leaves: DataFrame, fanout: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """Leaves (``tree``, ``leaf``, ``doc_id``, ...) with their ``block``, and every block's path to its tree's root."""
    placed = ranked(leaves, "tree", "doc_id", "leaf").withColumn("block", F.expr(f"rank div {fanout**levels}"))

    def hash_block(rows: pa.Table) -> pa.Table:
        rows, top, _ = _block(rows, fanout, levels)
        first = rows.slice(0, 1)
        blocks = -(-first["in_group"][0].as_py() // fanout**levels)
        return pa.table({"tree": first["tree"], "block": first["block"], "blocks": [blocks], "top": [top]})

    slim = placed.select("tree", "block", "rank", "in_group", "leaf")
    blocks = slim.groupBy("tree", "block").applyInArrow(hash_block, "tree string, block bigint, blocks bigint, top string")
    return placed, stored(_swap_roots(stored(blocks), fanout))


def _proofs(leaves: DataFrame, paths: DataFrame, fanout: int, levels: int) -> DataFrame:
    """The leaves with their ``proof``: the steps inside their block, then those of its path."""
    schema = leaves.withColumn("proof", F.array().cast("array<string>")).schema

    def prove(rows: pa.Table, path: pa.Table) -> pa.Table:
        rows, _, steps = _block(rows, fanout, levels)
        above = path["steps"][0].as_py()
        proofs = [[*(level[i // fanout**n] for n, level in enumerate(steps)), *above] for i in range(rows.num_rows)]
        return rows.append_column("proof", pa.array(proofs, pa.list_(pa.string())))

    return leaves.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block")).applyInArrow(prove, schema)


@F.arrow_udf(StringType())
def folded(leaf: pa.Array, proof: pa.Array) -> pa.Array:
    """The root that a leaf and its proof lead to; null without a leaf."""
    roots = []
    for node, steps in zip(leaf.to_pylist(), proof.to_pylist(), strict=True):
        for step in steps if node else ():
            node = sha256(step.replace(".", node))
        roots.append(node)
    return pa.array(roots, pa.string())


def _leaves(docs: DataFrame, columns: Sequence[str], group: str) -> DataFrame:
    # Null sorts first, then text by its bytes.
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    return stored(docs.select("doc_id", tree.alias("tree"), leaf_digest(columns).alias("leaf")))


def _proven(leaves: DataFrame, fanout: int) -> DataFrame:
    """The leaves with ``subroot`` (their group's), ``root`` and ``proof``."""
    levels = next(n for n in range(1, 11) if fanout ** (n + 1) > BLOCK_LEAVES)
    placed, paths = _trees(leaves, fanout, levels)
    groups = paths.filter("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("doc_id"), F.col("root").alias("leaf"))
    upper, upper_paths = _trees(groups, fanout, levels)
    root = upper_paths.select("tree", "root")
    upper = _proofs(upper, upper_paths, fanout, levels).join(root.distinct(), "tree").select(F.col("doc_id").alias("tree"), "root", F.col("proof").alias("upper"))
    paths = stored(paths.withColumnRenamed("root", "subroot").join(upper, "tree").withColumn("steps", F.concat("steps", "upper")).drop("upper"))
    proofs = _proofs(placed, paths.select("tree", "block", "steps"), fanout, levels)
    roots = paths.filter("block = 0").select("tree", "subroot", "root")
    return proofs.join(roots, "tree").select(*leaves.columns, "subroot", "root", "proof")


def dataset_manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, group: str = "lang", fanout: int = 2) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row.

    Leaves of one ``group`` value are ordered by ``doc_id`` (null first), then
    digest, so repeated rows are leaves side by side. The groups are ordered by
    value, null first. Columns not listed don't count. An empty table has no rows.
    """
    return _proven(_leaves(docs, columns, group), fanout).drop("tree")


def verify_dataset(
    docs: DataFrame, received: DataFrame, columns: Sequence[str] = COLUMNS, group: str = "lang", fanout: int = 2
) -> DataFrame:
    """The manifest of ``docs`` with what the rows of a ``received`` copy give under its proofs.

    ``folded_root`` is computed from the received row and the original's proof;
    ``verified`` tells whether it is the root. A row that arrived unchanged counts
    as received even if its id is repeated; any other is compared with the changed
    row of the same id (of several, the one with the smallest digest). Without one,
    ``folded_root`` is null. Rows that only ``received`` has are not listed.
    """
    leaves, arrived = _leaves(docs, columns, group), _leaves(received, columns, group)
    same = arrived.select(F.col("leaf").alias("same")).distinct()
    changed = arrived.join(leaves.select("leaf"), "leaf", "left_anti").groupBy(F.col("doc_id").alias("id")).agg(F.min("leaf").alias("changed"))
    paired = leaves.join(same, leaves["leaf"] == same["same"], "left").join(changed, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    proven = _proven(paired.select(*leaves.columns, F.coalesce("same", "changed").alias("received")), fanout)
    checked = proven.withColumn("folded_root", folded("received", "proof")).drop("tree", "received")
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def proof_digest(proof: str) -> Column:
    """SHA-256 over all digests of a proof, from the leaf's siblings up."""
    return F.sha2(F.translate(F.array_join(proof, ""), ".", ""), 256)
