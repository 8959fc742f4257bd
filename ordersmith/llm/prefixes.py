"""The prefix tree of conversations: which openings they share, and what a cache of
shared openings would save.

Conversations sorted by id are cut into shards. A shard indexes (position, turn) to the
set of its conversations, a bitmap kept as one whole number. A depth-first walk
intersects the set of a node with these postings; each intersection is a child,
its set bits are the child's members. A node that occurs in several shards is put
together by a digest of its turns. Sums over subtrees are taken within the shards: the
shard that holds a node's smallest member counts it for all its ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.frames import written

#: A shard is closed once it holds so many conversations or so many turns.
SHARD_CONVERSATIONS, SHARD_TURNS = 1_024, 50_000
#: Conversations in one range of ids, sorted and walked by one task.
RANGE_CONVERSATIONS = 100_000
DIGEST_BYTES = 16
ROOT = hashlib.blake2b(b"", digest_size=DIGEST_BYTES).digest()

LOCAL = (
    "shard long, place int, parent int, node binary, depth int, first_id long, n_convs long, "
    "n_children int, last_bytes long, ends string"
)


def turns_of(rows: DataFrame) -> DataFrame:
    """conv_id and turns, an array of (role, text), of conversation rows (conv_id, turn,
    role, text). Rows without a turn number come first; equal numbers are ordered by role
    and text, so that the result doesn't depend on the order of rows. Null roles and texts are empty."""
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = F.array_sort(F.collect_list(turn))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t.role, t.text)).alias("turns"))


def _turn_digest(turn: Column) -> Column:
    """Equal for equal (role, text) only; the role's length keeps the two apart."""
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    return F.unhex(F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * DIGEST_BYTES))


class Shard:
    """Conversations in ascending order of id, as postings of turns."""

    def __init__(self):
        self.ids: list[int] = []
        self.turns: list[bytes] = []
        self.sizes: list[np.ndarray] = []
        self.postings: dict[tuple[int, bytes], int] = {}
        self.ending: dict[int, int] = {}
        self.n_turns = 0

    def add(self, conv_id: int, turns: bytes, sizes: np.ndarray) -> None:
        bit = 1 << len(self.ids)
        for depth in range(len(sizes)):
            key = depth, turns[depth * DIGEST_BYTES : (depth + 1) * DIGEST_BYTES]
            self.postings[key] = self.postings.get(key, 0) | bit
        self.ending[len(sizes)] = self.ending.get(len(sizes), 0) | bit
        self.ids.append(conv_id)
        self.turns.append(turns)
        self.sizes.append(sizes)
        self.n_turns += len(sizes)

    def full(self) -> bool:
        return len(self.ids) >= SHARD_CONVERSATIONS or self.n_turns >= SHARD_TURNS

    def _members(self, bits: int) -> Iterator[int]:
        while bits:
            yield (bits & -bits).bit_length() - 1
            bits &= bits - 1

    def nodes(self) -> Iterator[tuple]:
        """Nodes in depth-first order: place, parent's place, digest, depth, smallest member,
        members, children, bytes of the last text, and ids of the conversations that end here."""
        waiting, place = [((1 << len(self.ids)) - 1, -1, ROOT, 0)], 0
        while waiting:
            members, parent, node, depth = waiting.pop()
            first = (members & -members).bit_length() - 1
            ends = members & self.ending.get(depth, 0)
            left, children = members ^ ends, []
            while left:
                # the turn that the first of them says next has a posting; who shares it is a child
                at = (left & -left).bit_length() - 1
                turn = self.turns[at][depth * DIGEST_BYTES : (depth + 1) * DIGEST_BYTES]
                child = left & self.postings[depth, turn]
                left ^= child
                children.append((child, place, hashlib.blake2b(node + turn, digest_size=DIGEST_BYTES).digest(), depth + 1))
            last = int(self.sizes[first][depth - 1]) if depth else 0
            ids = ",".join(str(self.ids[i]) for i in self._members(ends))
            yield place, parent, node, depth, self.ids[first], members.bit_count(), len(children), last, ids
            waiting += reversed(children)
            place += 1


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in LOCAL.split(", ")]
    number, shard = TaskContext.get().partitionId() << 32, Shard()

    def leave() -> pd.DataFrame:
        return pd.DataFrame([(number, *node) for node in shard.nodes()], columns=names)

    for batch in batches:
        for conv_id, digests, sizes in zip(batch.conv_id, batch.digests, batch.sizes, strict=True):
            shard.add(int(conv_id), b"".join(digests), np.asarray(sizes, np.int64))
            if shard.full():
                yield leave()
                number, shard = number + 1, Shard()
    if shard.ids:
        yield leave()


def _subtrees(rows: pd.DataFrame) -> pd.DataFrame:
    """What a shard adds to its nodes: children, leaves and saved bytes of the nodes it owns."""
    rows = rows.sort_values("place", ignore_index=True)
    parent, own = rows.parent.to_numpy(), rows.own.to_numpy()
    leaves = (own & rows.leaf.to_numpy()).astype(np.int64)
    saved = np.where(own, (rows.n_convs - 1) * rows.last_bytes, 0).astype(np.int64)
    children = np.bincount(parent[own & (parent >= 0)], minlength=len(rows))
    # a node stands after its parent, so that going backwards adds up whole subtrees
    for at in range(len(rows) - 1, 0, -1):
        leaves[parent[at]] += leaves[at]
        saved[parent[at]] += saved[at]
    parents = rows.conv_id.to_numpy()[np.maximum(parent, 0)]
    return pd.DataFrame(
        {
            "node": rows.node,
            "conv_id": rows.conv_id,
            "depth": rows.depth,
            "parent_conv_id": pd.Series(parents).where(parent >= 0).astype("Int64"),
            "n_convs": rows.n_convs,
            "n_children": children,
            "n_leaves": leaves,
            "saved_tokens": saved,
        }
    )


def _end_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's list of ids, fed part by part in order, however long it is."""
    node, running = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.node, batch.ends, strict=True):
            if key == node:
                running.update(b",")
            else:
                if node is not None:
                    done.append((node, running.hexdigest()))
                node, running = key, hashlib.sha256()
            running.update(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, running.hexdigest())], columns=["node", "ends_sha256"])


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    conversations has conv_id, each one once, and turns, an array of (role, text); a null array
    has no turns, null roles and texts are empty, rows without a conv_id take no part.

    conv_id is the smallest of the node's members, the conversations that start so, and
    with depth names the node; parent_conv_id does so for its parent. n_convs, n_children and n_leaves
    count members, children and the childless nodes of the subtree. saved_tokens adds up,
    over the subtree, the UTF-8 bytes of each node's last text for all members but one.
    ends_sha256 is the digest of the comma-joined ids that end at the node, in ascending order.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    digested = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.transform(turns, _turn_digest).alias("digests"),
        F.transform(turns, lambda t: F.coalesce(F.octet_length(t.text), F.lit(0))).alias("sizes"),
    )
    digested = written(digested, "conversation-turns")
    ranges = digested.count() // RANGE_CONVERSATIONS + 1
    in_order = digested.repartitionByRange(ranges, "conv_id").sortWithinPartitions("conv_id")
    local = written(in_order.mapInPandas(_walk, LOCAL), "prefix-nodes")

    node = Window.partitionBy("node")
    known = local.select(
        "shard", "place", "parent", "node", "depth", "last_bytes", "first_id",
        F.min("first_id").over(node).alias("conv_id"),
        F.sum("n_convs").over(node).alias("n_convs"),
        (F.max("n_children").over(node) == 0).alias("leaf"),
    ).withColumn("own", F.col("first_id") == F.col("conv_id"))
    schema = (
        "node binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long"
    )
    parts = known.groupBy("shard").applyInPandas(_subtrees, schema)
    sums = [F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    nodes = parts.groupBy("node", "conv_id", "depth", "parent_conv_id", "n_convs").agg(*sums)

    ends = local.where("ends != ''").select("node", "shard", "ends")
    ends = ends.repartition("node").sortWithinPartitions("node", "shard")
    ends = ends.mapInPandas(_end_digests, "node binary, ends_sha256 string")
    no_ends = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", no_ends).alias("ends_sha256"),
    )
