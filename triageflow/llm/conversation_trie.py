"""The prefix trie of a set of conversations.

Every distinct sequence of first turns is a node. Conversations that begin alike share
nodes, so the trie shows how much text a cache of prefixes saves. A prefix is known by a
128-bit digest. Pieces of conversations are dealt out to shards, and each shard puts its
distinct digests into a minimal perfect hash table: a digest leads to a slot, and the
digest stored there confirms it. Counts are scattered into flat arrays by slot and
added up from the deepest nodes to their parents' slots. Shards then meet in one sum for
each node, so a turn that very many conversations start with is no hot key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triageflow.llm.common import settle

PIECE = 1024  # turns of one conversation that are handled together
SHARD_ROWS = 50_000
HOT_SHARE = 1000  # a node with more than 1/1000 of all nodes as children is looked up apart
DIGEST = ["a", "b"]
PARENT = ["pa", "pb"]


class SlotTable:
    """Distinct 128-bit digests, each with a slot of its own from 0 on."""

    def __init__(self, digests: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, int]] = []
        rest, taken = digests, 0
        while len(rest):
            place = self._place(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(place, minlength=2 * len(rest)) == 1
            self.levels.append((alone, taken))
            taken += int(alone.sum())
            rest = rest[~alone[place]]
        self.ranks = [np.cumsum(alone) - 1 + before for alone, before in self.levels]
        self.stored = np.zeros_like(digests)
        self.stored[self._find(digests)] = digests

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] ^ (digests[:, 1] * np.uint64(2 * level + 1))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def _find(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        for level, ((alone, _), ranks) in enumerate(zip(self.levels, self.ranks)):
            open_ = np.flatnonzero(slots < 0)
            place = self._place(digests[open_], level, len(alone))
            slots[open_] = np.where(alone[place], ranks[place], -1)
        return slots

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 for one that the table doesn't hold."""
        found = self._find(digests)
        return np.where((self.stored[found] == digests).all(axis=1), found, -1) if len(self.stored) else found


def number_turns(turns: DataFrame) -> DataFrame:
    """conv_id, role, text and ``depth``, from 1 on: by turn (NULL first), then role, then text.

    NULL roles and texts become empty. Rows without a conv_id belong to no
    conversation and are left out. Places come from counts for each stretch of turn
    numbers, so a conversation with very many turns is spread over tasks.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / PIECE), F.lit(-(1 << 62))).alias("stretch"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("conv_id", "stretch").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("conv_id", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("conv_id", "stretch").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.withColumn("at", F.row_number().over(inside)).join(before, ["conv_id", "stretch"])
    return placed.select("conv_id", "role", "text", (F.col("before") + F.col("at")).alias("depth"))


def prefixes(numbered: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every prefix of every conversation, the empty one included.

    A digest is the exclusive or of one hash for each turn and its depth, so that
    pieces of a long conversation are digested apart and joined afterwards.
    """
    rows = numbered.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.floor((F.col("depth") - 1) / PIECE).alias("piece"),
        F.xxhash64("depth", "role", "text").alias("ha"), F.xxhash64("text", "depth", "role").alias("hb"),
        F.octet_length("text").cast("long").alias("size"),
    )
    pieces = rows.groupBy("conv_id", "piece").agg(F.bit_xor("ha").alias("xa"), F.bit_xor("hb").alias("xb"), F.max("depth").alias("upto"))
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    before = pieces.select(
        "conv_id", "piece", F.max("upto").over(whole).alias("length"),
        *[F.coalesce(F.bit_xor(x).over(earlier), F.lit(0)).alias(x) for x in ("xa", "xb")],
    )
    so_far = Window.partitionBy("conv_id", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    digests = rows.select("*", F.bit_xor("ha").over(so_far).alias("ya"), F.bit_xor("hb").over(so_far).alias("yb"))
    a, b = F.col("xa").bitwiseXOR(F.col("ya")), F.col("xb").bitwiseXOR(F.col("yb"))
    full = digests.join(before, ["conv_id", "piece"]).select(
        "conv_id", "depth", "piece", a.alias("a"), b.alias("b"), a.bitwiseXOR(F.col("ha")).alias("pa"), b.bitwiseXOR(F.col("hb")).alias("pb"),
        "size", (F.col("depth") == F.col("length")).alias("last"),
    )
    zero = F.lit(0).cast("long")
    empty = conversations.join(before.select("conv_id").distinct().withColumn("some", F.lit(True)), "conv_id", "left").select(
        "conv_id", zero.alias("depth"), zero.alias("piece"), *[zero.alias(c) for c in (*DIGEST, *PARENT, "size")], F.col("some").isNull().alias("last")
    )
    return full.unionByName(empty)


def _shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums of one shard for each of its nodes, everything below them in the same piece included."""
    digests, parents = (rows[c].to_numpy(np.int64).view(np.uint64) for c in (DIGEST, PARENT))
    table = SlotTable(np.unique(digests, axis=0))
    slot, size = table.slots(digests), len(table.stored)
    depth = np.zeros(size, np.int64)
    depth[slot] = rows["depth"]
    above = np.full(size, -1)
    above[slot] = np.where(rows["opens"], -1, table.slots(parents))
    sums = np.zeros((size, 4), np.int64)  # conversations, children, leaves, saved
    np.add.at(sums, slot, np.stack([np.ones(len(rows), np.int64), *(rows[c].to_numpy(np.int64) for c in ("child", "leaf", "saved"))], axis=1))
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[above[level] >= 0]
        np.add.at(sums[:, 2:], above[level], sums[level, 2:])
    out = pd.DataFrame(sums, columns=["n_convs", "n_children", "n_leaves", "saved_bytes"])
    out[DIGEST] = table.stored.view(np.int64)
    first = rows.assign(slot=slot).groupby("slot")
    return out.join(first[["depth", "conv_id", *PARENT]].min()).join(first["inherits"].max())


@dataclass(frozen=True)
class Trie:
    """``nodes`` has one row for each node, ``ends`` one for each conversation and the node that it ends in.

    ``a`` and ``b`` name a node in both. A node has its smallest member ``conv_id``,
    ``depth``, ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_bytes``, the text that a cache of prefixes saves in its subtree.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of integer ``conv_id``s with ``turn``, ``role`` and ``text``; see ``number_turns`` for their order.

    ``conversations`` may name further ones (``conv_id``) without any turn; they are
    members of the root. No conversations make an empty trie. Two prefixes with the same
    digest but different parents or lengths would stop the job.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    rows = settle(prefixes(number_turns(turns), ids.where(F.col("conv_id").isNotNull()).distinct()), "prefixes")
    kinds = ["depth", "size", *PARENT]
    same = F.min(F.struct(*kinds)) == F.max(F.struct(*kinds))
    owned = rows.groupBy(*DIGEST).agg(
        F.min("conv_id").alias("conv_id"), F.min("last").alias("childless"),
        F.when(same, F.min("depth")).otherwise(F.raise_error(F.lit("two prefixes have the same digest"))).alias("depth"),
    )
    # A conversation is the smallest member of its nodes from some depth on, down to its end.
    owners = owned.groupBy("conv_id").agg(F.min("depth").alias("own"), F.max("depth").alias("upto"), F.max("childless").alias("leaf"))
    # The turn before the first of these nodes needs to know of it, too: it has one child more.
    piece = F.sequence(*[F.floor(F.greatest(last - 1, F.lit(0)) / PIECE) for last in (F.col("own") - 1, F.col("upto"))])
    known = rows.join(owners.select("conv_id", "own", "leaf", F.explode(piece).alias("piece")), ["conv_id", "piece"], "left")
    mine = F.coalesce(F.col("depth") >= F.col("own"), F.lit(False))
    ends_here = F.col("last") & mine & F.coalesce("leaf", F.lit(False))
    marked = settle(
        known.select(
            "conv_id", "piece", "depth", *DIGEST, *PARENT, "last",
            (~F.col("last") & F.coalesce(F.col("depth") + 1 >= F.col("own"), F.lit(False))).cast("long").alias("child"),
            ends_here.cast("long").alias("leaf"), F.when(mine, 0).otherwise(F.col("size")).alias("saved"),
            F.coalesce(F.col("depth") > F.col("own"), F.lit(False)).alias("inherits"),
            # A piece's first turn hands nothing on: the piece before has the sums of all later ones.
            ((F.col("depth") == 0) | (F.col("depth") > 1) & ((F.col("depth") - 1) % PIECE == 0)).alias("opens"),
        ),
        "marked",
    )
    # The last turn of a full piece also stands for all that follows in its conversation.
    later = Window.partitionBy("conv_id").orderBy(F.col("piece").desc()).rowsBetween(Window.unboundedPreceding, -1)
    long_ones = marked.where(F.col("depth") > PIECE).select("conv_id").distinct()
    follows = (
        marked.join(long_ones, "conv_id", "left_semi").groupBy("conv_id", "piece").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
        .select("conv_id", ((F.col("piece") + 1) * PIECE).alias("depth"), F.sum("leaf").over(later).alias("more_leaf"), F.sum("saved").over(later).alias("more_saved"))
    )
    ready = marked.join(follows, ["conv_id", "depth"], "left").withColumns(
        {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("leaf", "saved")}
    ).drop("more_leaf", "more_saved", "last")
    shards = rows.count() // SHARD_ROWS + 1
    parts = ready.groupBy(F.pmod(F.xxhash64("conv_id", "piece"), F.lit(shards))).applyInPandas(
        _shard, "n_convs long, n_children long, n_leaves long, saved_bytes long, a long, b long, depth long, conv_id long, pa long, pb long, inherits boolean"
    )
    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    nodes = settle(
        parts.groupBy(*DIGEST).agg(*[F.min(c).alias(c) for c in ("conv_id", "depth", *PARENT)], F.max("inherits").alias("inherits"), *totals), "nodes"
    )
    return Trie(_with_parents(nodes), rows.where("last").select(*DIGEST, "conv_id"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``: most nodes have their parent's smallest member, the others look it up."""
    parent = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    # At most HOT_SHARE nodes have so many children, so their rows can be sent to every task.
    hot = F.col("n_children") > nodes.count() // HOT_SHARE
    branches = nodes.where(~F.col("inherits") & (F.col("depth") > 0))
    quick = branches.join(F.broadcast(parent.where(hot).drop("n_children")), PARENT, "left")
    slow = quick.where(F.col("parent_conv_id").isNull()).drop("parent_conv_id").join(parent.where(~hot).drop("n_children"), PARENT)
    rest = nodes.where(F.col("inherits") | (F.col("depth") == 0)).withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return rest.unionByName(quick.where(F.col("parent_conv_id").isNotNull())).unionByName(slow).drop(*PARENT, "inherits")
