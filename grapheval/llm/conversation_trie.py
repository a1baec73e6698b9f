"""Find the beginnings that conversations share, as a trie of their turns.

A node of the trie is a distinct sequence of first turns; its members are the
conversations that start with it.  How often beginnings repeat tells how many
tokens a prefix cache saves.

Equal conversations become one sequence.  The sequences are sorted over the
cluster and cut into batches of neighbours, so that a beginning shared by many
conversations is spread over many tasks.  A task builds a z-fast trie of its
batch (Belazzougui, Boldi, Pagh and Vigna, 2009): it keeps only nodes where
sequences part or end, finds them by the hash of one prefix each, and locates
the place where a new sequence leaves the trie in a logarithmic number of steps.
The edges are then expanded into one row a node.  A batch knows the sequences
next to it, so it counts each distinct node once and the rows of all batches add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grapheval.operators.ranking import positions
from grapheval.session import ScratchSpace

BATCH = 10_000  # sequences inserted by one task at a time
NODE_SCHEMA = (
    "key string, above string, depth long, conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved long, ends_sha256 string"
)


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class _Node:
    """A place where sequences part or end: everything between ``above`` and ``depth`` is one edge."""

    __slots__ = (
        "above", "depth", "path", "lengths", "parent", "childless",  # the trie
        "members", "conv_id", "ends", "children", "leaves", "saved",  # what the sequences below add up to
    )

    def __init__(self, above: int, depth: int, path: list[str], lengths: list[int], parent: _Node | None):
        self.above, self.depth, self.path, self.lengths, self.parent = above, depth, path, lengths, parent
        self.childless = True
        self.members = self.children = self.leaves = self.saved = 0
        self.conv_id = self.ends = None


class ZFastTrie:
    """A compacted trie over paths of prefix hashes; ``path[d]`` stands for the first d turns."""

    def __init__(self):
        self.root = _Node(0, 0, [""], [0], None)
        self.nodes = [self.root]
        self.handles: dict[str, _Node] = {}  # the prefix of a node whose length is two-fattest on its edge
        self.first: dict[str, _Node] = {}  # the prefix one turn below a node's parent

    def _handle(self, node: _Node) -> str:
        return node.path[two_fattest(node.above, node.depth)]

    def locate(self, path: list[str]) -> _Node:
        """The deepest node that is a beginning of ``path``, by fat binary search."""
        low, high, at = 0, len(path) - 1, self.root
        while low < high:
            middle = two_fattest(low, high)
            node = self.handles.get(path[middle])
            if node is None:
                high = middle - 1
            elif node.depth < len(path) and node.path[node.depth] == path[node.depth]:
                low, at = node.depth, node
            else:  # the path leaves the trie on the way down to this node
                return node.parent
        return at

    def insert(self, path: list[str], lengths: list[int]) -> _Node:
        """Add a sequence, splitting the edge on which it leaves the trie, and return its node."""
        at, last = self.locate(path), len(path) - 1
        below = self.first.get(path[at.depth + 1]) if at.depth < last else None
        if below is not None:
            low, high = at.depth + 1, min(below.depth, last)
            while low < high:  # how far the path follows the edge
                middle = (low + high + 1) // 2
                low, high = (middle, high) if below.path[middle] == path[middle] else (low, middle - 1)
            at = self._split(below, low) if low < below.depth else below
        return at if at.depth == last else self._add(_Node(at.depth, last, path, lengths, at))

    def _add(self, node: _Node) -> _Node:
        self.nodes.append(node)
        self.handles[self._handle(node)] = self.first[node.path[node.above + 1]] = node
        node.parent.childless = False
        return node

    def _split(self, below: _Node, depth: int) -> _Node:
        del self.handles[self._handle(below)]
        upper = self._add(_Node(below.above, depth, below.path, below.lengths, below.parent))
        below.above, below.parent, upper.childless = depth, upper, False
        self.handles[self._handle(below)] = self.first[below.path[depth + 1]] = below
        return upper


def _path(turns: Iterable[str]) -> list[str]:
    path = [""]
    for turn in turns:
        path.append(hashlib.blake2b((path[-1] + turn).encode(), digest_size=16).hexdigest())
    return path


def _expanded(batch: pd.DataFrame) -> Iterator[tuple]:
    """Rows of ``NODE_SCHEMA`` for every node that the batch's own sequences pass.

    Rows with n = 0 are the sequences next to the batch.  The one before it
    (place -1) shows which nodes an earlier batch counts already; the one after
    it only shows that a node has children.
    """
    trie, before = ZFastTrie(), [""]
    for turns, lengths, conv_id, n, ends, place in zip(*(batch[c] for c in ["turns", "lengths", "conv_id", "n", "ends", "place"])):
        path = _path(turns)
        node = trie.insert(path, [0, *lengths])
        if n:
            node.members, node.conv_id, node.ends = n, conv_id, ends
        elif place < 0:
            before = path

    def is_new(node: _Node, depth: int) -> bool:
        return depth >= len(before) or before[depth] != node.path[depth]

    for node in sorted(trie.nodes, key=lambda node: -node.depth):
        if not node.members:
            continue
        node.leaves += node.childless
        children = node.children
        for d in range(node.depth, node.above, -1):
            node.saved += (node.members - is_new(node, d)) * int(node.lengths[d])
            ends = node.ends if d == node.depth else None
            yield node.path[d], node.path[d - 1], d, node.conv_id, node.members, children, node.leaves, node.saved, ends
            children = int(is_new(node, d))
        up = node.parent
        if up is None:
            yield "", None, 0, node.conv_id, node.members, children, node.leaves, node.saved, node.ends
            continue
        up.children += children
        up.leaves += node.leaves
        up.saved += node.saved
        up.members += node.members
        up.conv_id = node.conv_id if up.conv_id is None else min(up.conv_id, node.conv_id)


def _digests_of_ids(ids: DataFrame) -> DataFrame:
    """``whole, ends``: SHA-256 of each group's comma-joined ``conv_id`` in ascending order.

    The digest needs a group's ids one after another, so they stream through
    one task in sorted order; only the current batch is in memory.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            found = []
            table = pd.DataFrame({"whole": batch.column("whole").to_pylist(), "conv_id": batch.column("conv_id").to_pylist()})
            for whole, group in table.groupby("whole", sort=False)["conv_id"]:
                text = ",".join(map(str, group))
                if whole == current:
                    sha.update(f",{text}".encode())
                    continue
                if current is not None:
                    found.append((current, sha.hexdigest()))
                current, sha = whole, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], ["whole", "ends"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([sha.hexdigest()])], ["whole", "ends"])

    return ids.repartition("whole").sortWithinPartitions("whole", "conv_id").mapInArrow(digest, "whole string, ends string")


def turn_lists(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns`` with ``turns`` an array of (id, n_chars), one for each turn in order.

    ``id`` is a digest of role and text.  A null role or text is empty.  A null
    turn comes first; rows of the same turn follow each other by role, then by
    digest, so repeated rows stay.  Rows without a conv_id are left out.  A
    conversation's digests, not its texts, meet in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), role.alias("role"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
        F.length(text).cast("long").alias("n_chars"),
    )
    lists = conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return lists.select("conv_id", F.expr("transform(turns, t -> struct(t.id as id, t.n_chars as n_chars))").alias("turns"))


def prefix_trie(lists: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """Every node of the trie over ``conv_id, turns`` (see :func:`turn_lists`).

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null
    for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless
    nodes below, itself included), ``saved_tokens`` (over the nodes below, itself
    included, members but one times the characters of the last turn) and
    ``ends_sha256`` (over the ascending ids of members that end here).
    Conversations without turns are members of the root.  No conversation, no node.
    """
    scratch = scratch or ScratchSpace(lists.sparkSession, "conversation-trie")
    ids = F.col("turns.id")
    whole = scratch.write(lists.select("conv_id", ids.alias("turns"), F.col("turns.n_chars").alias("lengths"), F.md5(F.array_join(ids, "")).alias("whole")), "conversations")
    groups = whole.groupBy("whole").agg(F.min(F.struct("conv_id", "turns", "lengths")).alias("first"), F.count(F.lit(1)).alias("n"))
    groups = scratch.write(groups.select("whole", "n", "first.*"), "sequences")
    copied = whole.select("whole", "conv_id").join(groups.where("n > 1").select("whole"), "whole", "left_semi")
    sequences = groups.join(_digests_of_ids(copied), "whole", "left").withColumn(
        "ends", F.coalesce("ends", F.sha2(F.col("conv_id").cast("string"), 256))
    )
    placed = positions(sequences.drop("whole"), [], [F.col("turns")], "place", scratch).withColumn("place", F.col("place") - 1)
    # The last sequence of a batch also goes to the next one, and the first to the one before.
    at, part = F.col("place") % BATCH, F.floor(F.col("place") / BATCH)
    side = F.array_compact(F.array(F.lit(0), F.when(at == BATCH - 1, 1), F.when((at == 0) & (part > 0), -1)))
    dealt = placed.withColumn("side", F.explode(side)).select(
        (part + F.col("side")).alias("part"), "turns", "lengths", "conv_id", "ends",
        F.when(F.col("side") == 0, F.col("n")).otherwise(0).alias("n"),
        F.when(F.col("side") == 1, -1).otherwise(F.col("place")).alias("place"),
    )

    def build(batch: pd.DataFrame) -> pd.DataFrame:
        names = [c.split()[0] for c in NODE_SCHEMA.split(", ")]
        return pd.DataFrame(_expanded(batch) if batch["n"].any() else [], columns=names)

    partial = dealt.groupBy("part").applyInPandas(build, NODE_SCHEMA)
    sums = {"n_convs": "n_convs", "n_children": "n_children", "n_leaves": "n_leaves", "saved": "saved_tokens"}
    nodes = scratch.write(
        partial.groupBy("key", "above", "depth").agg(
            F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(name) for c, name in sums.items()], F.max("ends_sha256").alias("ends_sha256")
        ),
        "nodes",
    )
    parents = nodes.where("n_children > 0").select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "above", "left").select(
        "conv_id", "depth", "parent_conv_id", *sums.values(), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )


def with_shared_openings(lists: DataFrame, group: int, most: int) -> DataFrame:
    """Let conversations begin with turns of the first conversation of their group of ids.

    Conversation c takes its first h turns from the one whose id is c less its
    remainder by ``group`` (all if it has fewer, none if it is missing), and goes
    on with its own turns after the first h.  h is a hash of the id, below ``most``.
    """
    shared = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).cast("int")
    openings = lists.where(F.col("conv_id") % group == 0).select(
        F.col("conv_id").alias("opening_id"), F.slice("turns", 1, most).alias("opening")
    )
    asked = lists.withColumn("h", shared).withColumn("opening_id", F.col("conv_id") - F.col("conv_id") % group)
    opening = F.expr("coalesce(slice(opening, 1, h), slice(turns, 1, 0))")
    own = F.expr("slice(turns, h + 1, greatest(size(turns) - h, 0))")
    return asked.join(openings, "opening_id", "left").select("conv_id", F.concat(opening, own).alias("turns"))
