"""A Merkle tree over a dataset: one root digest vouches for every row, and short proofs for single ones.

The rows of each group (a source) are leaves in the order of their ids.  Up to 16
consecutive nodes are hashed into one node of the next level until one is left, the
group's subroot; the subroots make the root in the same way.

Trees are built by aligned builders.  Each takes a block of 16^3 consecutive leaves
and appends its nodes to a log in the order in which they are completed (postorder).
In such a log a node's position follows from its level and index alone, so a proof
finds the siblings it needs without an index.  The builders' last nodes are the
leaves of the next tier of blocks.

Defined results: nulls are told apart from empty values; rows with equal ids are
ordered by their digest; a group of one row has its leaf as subroot; an empty table
has no nodes and gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscore.llm.texts import fold, read_texts
from twinscore.operators.positions import checkpoint_shared, with_global_position
from twinscore.operators.small import broadcast_if_small

FAN = 16

# Levels that a builder completes, and types of what it returns.
LEVELS = 3
TEXTS = T.ArrayType(T.StringType())
CHECKS = T.ArrayType(T.StructType([T.StructField("proof", T.StringType()), T.StructField("folded", T.StringType())]))


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of values written one after the other, each with its length; null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def level_sizes(leaves: int, whole: bool, levels: int = LEVELS) -> list[int]:
    """Nodes per level of a block; one that is a whole tree ends with its only node."""
    sizes = [leaves]
    while len(sizes) <= levels and not (whole and sizes[-1] == 1):
        sizes.append(-(-sizes[-1] // FAN))
    return sizes


def log_position(level: int, index: int, leaves: int, height: int) -> int:
    """Where a block's log has a node: after the leaves up to its last one and all nodes that were complete by then."""
    last = min((index + 1) * FAN ** level, leaves) - 1
    return last + sum(last // FAN ** k for k in range(1, height + 1)) + level


def build_log(leaves: Sequence[str], whole: bool, levels: int = LEVELS) -> list[str]:
    """A block's nodes in the order of their completion; the last one is its root."""
    height = len(level_sizes(len(leaves), whole, levels)) - 1
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]
    for i, node in enumerate(leaves):
        log.append(node)
        waiting[0].append(node)
        level = 0
        while level < height and (len(waiting[level]) == FAN or i == len(leaves) - 1):
            node = digest(*waiting[level])
            waiting[level] = []
            log.append(node)
            level += 1
            waiting[level].append(node)
    return log


def siblings(log: Sequence[str], leaves: int, whole: bool, levels: int = LEVELS) -> list[list[str]]:
    """Per leaf, level by level, the joined digests left of its node within the run, then those right of it."""
    sizes = level_sizes(leaves, whole, levels)
    beside = []
    for level, size in enumerate(sizes[:-1]):
        nodes = [log[log_position(level, x, leaves, len(sizes) - 1)] for x in range(size)]
        beside.append([["".join(nodes[x // FAN * FAN:x]), "".join(nodes[x + 1:(x // FAN + 1) * FAN])] for x in range(size)])
    return [[side for level, row in enumerate(beside) for side in row[i // FAN ** level]] for i in range(leaves)]


def fold_proof(leaf: str, proof: Sequence[str]) -> str:
    """The root that follows from a leaf and its siblings (left, right, left, right, ...)."""
    for left, right in zip(proof[::2], proof[1::2]):
        leaf = digest(left, leaf, right)
    return leaf


def _logs(levels: int):
    @F.pandas_udf(TEXTS)
    def logs(leaves: pd.Series, whole: pd.Series) -> pd.Series:
        return pd.Series([build_log(x, w, levels) for x, w in zip(leaves, whole)], dtype=object)
    return logs("items.digest", "whole")


def _siblings(levels: int):
    @F.pandas_udf(T.ArrayType(TEXTS))
    def beside(log: pd.Series, leaves: pd.Series, whole: pd.Series) -> pd.Series:
        return pd.Series([siblings(*x, levels) for x in zip(log, leaves, whole)], dtype=object)
    return beside("log", F.size("items"), "whole")


def _checks(levels: int):
    """Per leaf, the digest of its proof, and the root that its claimed digest leads to."""
    @F.pandas_udf(CHECKS)
    def checks(log: pd.Series, claimed: pd.Series, whole: pd.Series, above: pd.Series) -> pd.Series:
        out = []
        for nodes, claims, w, higher in zip(log, claimed, whole, above):
            proofs = [[*own, *higher] for own in siblings(nodes, len(claims), w, levels)]
            out.append([{"proof": digest(*p), "folded": fold_proof(c, p)} for c, p in zip(claims, proofs)])
        return pd.Series(out, dtype=object)
    return checks("log", "items._claimed", "whole", "above")


def build_trees(leaves: DataFrame, levels: int = LEVELS) -> tuple[list[DataFrame], DataFrame]:
    """From leaves (``tree``, ``n`` leaves in it, ``rank`` from 0, ``item`` with a ``digest``): tiers of blocks, and roots.

    A tier has ``tree``, ``block``, ``whole`` (the tree ends here), ``items`` and the ``log`` of its nodes.
    """
    tiers, roots, size = [], None, FAN ** levels
    while True:
        blocks = (leaves.groupBy("tree", F.expr(f"rank div {size}").alias("block"), (F.col("n") <= size).alias("whole"), "n")
                  .agg(F.array_sort(F.collect_list(F.struct("rank", "item"))).alias("items")))
        tier = checkpoint_shared(blocks.withColumn("items", F.col("items.item"))
                                 .withColumn("log", _logs(levels)))
        tiers.append(tier)
        top = F.element_at("log", -1)
        ended = tier.filter("whole").select("tree", top.alias("root"))
        roots = ended if roots is None else roots.unionByName(ended)
        leaves = tier.filter("not whole").select("tree", F.expr(f"(n + {size - 1}) div {size}").alias("n"),
                                                 F.col("block").alias("rank"), F.struct(top.alias("digest")).alias("item"))
        if leaves.isEmpty():
            return tiers, roots


def paths_above(tiers: Sequence[DataFrame], above: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Siblings ``above`` every block of the first tier (``tree``, ``block``, ``whole``), given those above every tree."""
    known = trees = above.select("tree", "above", F.lit(0).cast("long").alias("block"), F.lit(True).alias("whole"))
    for tier in reversed(tiers[1:]):
        inner = tier.join(known, ["tree", "block", "whole"]).select(
            "tree", "block", "above", F.posexplode(_siblings(levels)).alias("at", "own"))
        known = trees.unionByName(inner.select("tree", F.concat("own", "above").alias("above"), F.lit(False).alias("whole"),
                                               (F.col("block") * FAN ** levels + F.col("at")).alias("block")))
    return known


def prove_rows(leaves: DataFrame, group_col: str, id_col: str, leaf_col: str = "leaf",
               claimed_col: str = "claimed", levels: int = LEVELS) -> DataFrame:
    """Per row: id, ``leaf``, ``subroot`` of its group, ``root``, ``proof_sha256`` of its siblings from bottom to top, and
    ``folded_root``, to which the ``claimed`` digest leads.  It equals the root if and only if the row is unchanged.
    """
    held = leaves.select(F.col(group_col).alias("_group"), F.col(id_col).alias("_id"), F.col(leaf_col).alias("_leaf"),
                         F.col(claimed_col).alias("_claimed"))
    order = [F.col("_group").asc_nulls_first(), F.col("_id").asc_nulls_first(), F.col("_leaf").asc()]
    placed = checkpoint_shared(with_global_position(held, order, "_pos"))
    groups = broadcast_if_small(placed.groupBy(F.col("_group").alias("_g")).agg(F.min("_pos").alias("tree"),
                                                                              F.count("*").alias("n")))
    item = F.struct(F.col("_leaf").alias("digest"), "_id", "_claimed")
    tiers, subroots = build_trees(placed.join(groups, F.col("_group").eqNullSafe(F.col("_g")))
                                  .select("tree", "n", (F.col("_pos") - F.col("tree")).alias("rank"), item.alias("item")), levels)
    subroots = checkpoint_shared(subroots)
    ordered = with_global_position(subroots, [F.col("tree")], "_pos", tie_break=False)
    item = F.struct(F.col("root").alias("digest"), F.col("tree").alias("group"))
    top, roots = build_trees(ordered.select(F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).alias("n"),
                                            (F.col("_pos") - 1).alias("rank"), item.alias("item")), levels)
    none = F.array().cast("array<string>")
    across = (top[0].join(paths_above(top, roots.select("tree", none.alias("above")), levels), ["tree", "block", "whole"])
              .join(F.broadcast(roots), "tree")  # one row
              .select("root", "above", F.explode(F.arrays_zip("items", _siblings(levels).alias("own"))).alias("x"))
              .select("root", F.col("x.items.group").alias("tree"), F.concat("x.own", "above").alias("above")))
    across = checkpoint_shared(across)
    checked = (tiers[0].join(paths_above(tiers, across, levels), ["tree", "block", "whole"])
               .select("tree", F.explode(F.arrays_zip("items", _checks(levels).alias("check"))).alias("x")))
    subroots = subroots.withColumnRenamed("root", "subroot").join(across.select("tree", "root"), "tree")
    return (checked.join(broadcast_if_small(subroots), "tree")
            .select(F.col("x.items._id").alias(id_col), F.col("x.items.digest").alias("leaf"), "subroot", "root",
                    F.col("x.check.proof").alias("proof_sha256"), F.col("x.check.folded").alias("folded_root")))


def document_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proof of every document, with a fifth of the texts lower-cased behind the manifest's back.

    doc_id, leaf, subroot, root, proof_sha256, folded_root, and ``verified``, whether the document passes.
    """
    docs = read_texts(spark, base_dir)
    fields = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    text = F.when(fold() == 0, lowered).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", leaf_digest([*fields, "text"]).alias("leaf"),
                         leaf_digest([*fields, text]).alias("claimed"))
    return prove_rows(leaves, "source", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))
