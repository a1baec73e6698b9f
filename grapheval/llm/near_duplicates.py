"""Find documents that are nearly the same, and keep one of each group.

A document is the set of its word shingles, and two documents are linked when
their sets have a Jaccard similarity of at least ``SIMILARITY``.  One hash
function gives every set a sketch, its ``SKETCH`` smallest shingle hashes:

1. documents with equal sets become one class with one representative;
2. inverted lists of the retained values bring representatives together.  A
   linked pair shares most of its retained values, so a representative only
   joins the lists of its rarest ones, just enough of them to be sure to meet;
3. the sketch of the union of two sets estimates their similarity and drops
   pairs that are far apart;
4. the full sets confirm what is left.

No long list is expanded into all its pairs.  Its members are compared with one
of them, the leader, which links most of a group of copies.  Two others can then
only be linked if they differ from the leader in the same shingles, so the ones
still apart meet on the rarest of those differences.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grapheval.llm.words import text_slices
from grapheval.operators.components import connected_components
from grapheval.session import ScratchSpace

SKETCH = 64
SIMILARITY = 0.8
SHORT = 8  # members up to which a list is compared pair by pair
APART = (1 - SIMILARITY) / (1 + SIMILARITY)  # linked sets differ in at most this share of their summed sizes
MAPS = 4  # 64-bit maps of a member's differences from its leader
SLACK = 4.0  # standard deviations that a sketch may stray from the true similarity


def _shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Of each text, the sorted distinct hashes of its ``width``-word shingles."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = lists.flatten()
    solid = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    n = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(solid)])[np.concatenate([[0], np.cumsum(n)])]
    coded = flat.filter(pa.array(solid)).dictionary_encode()
    known = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), object), categorize=False)
    words = known[coded.indices.to_numpy(zero_copy_only=False)] if len(known) else np.zeros(0, np.uint64)
    step, mixer = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)

    def mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(30))) * mixer
        return (x ^ (x >> np.uint64(31))).view(np.int64)

    runs = words[: max(0, len(words) - width + 1)].copy()
    for k in range(1, width):
        runs = runs * step + words[k : len(words) - width + 1 + k]
    runs = mixed(runs)
    for a, b in zip(ends[:-1], ends[1:]):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:  # too few words: all of them are the only shingle
            whole = np.array([b - a], np.uint64)
            for w in words[a:b]:
                whole = whole * step + w
            yield mixed(whole)
        else:
            yield np.zeros(0, np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, same, sketch``: set size, a 128-bit digest of the set (null: no words), bottom values."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            sets = list(_shingles(texts, width))
            same = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes, pa.array(same, pa.binary()), _lists([s[:SKETCH] for s in sets])],
                ["doc_id", "n_shingles", "same", "sketch"],
            )
        pa.default_memory_pool().release_unused()  # the joins that follow need the memory

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, same binary, sketch array<long>"
    )


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, shingles``: the full sets."""

    def full(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(list(_shingles(texts, width)))], ["doc_id", "shingles"])
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(full, "doc_id long, shingles array<long>")


def _needed(size: str) -> str:
    """How many retained values a set of this size shares with any linked one, less the slack."""
    small = int(SKETCH * SIMILARITY)  # sets up to here, and all that they can be linked with, are retained whole
    least = math.floor(SIMILARITY * SKETCH - SLACK * math.sqrt(SIMILARITY * (1 - SIMILARITY) * SKETCH))
    return f"if({size} <= {small}, cast(ceil({SIMILARITY} * {size} - 1e-9) as int), {least})"


def inverted_lists(classes: DataFrame) -> DataFrame:
    """``value, id, n, weight``: which representatives retain a value, for their rarest values only.

    ``weight`` tells how often others retain a representative's values.
    """
    values = classes.select("id", "n", F.explode("sketch").alias("value"))
    held = values.groupBy("value").count().where("count > 1")
    shared = values.join(held, "value").groupBy("id", "n").agg(
        F.array_sort(F.collect_list(F.struct("count", "value"))).alias("held"), F.sum("count").alias("weight")
    )
    first = F.expr(f"slice(held, 1, greatest(size(held) - {_needed('n')} + 1, 0))")
    return shared.select("id", "n", "weight", F.explode(first).alias("h")).select("h.value", "id", "n", "weight")


def _leaders(lists: DataFrame, by: list[str]) -> DataFrame:
    """Of each list, the member whose values the most others retain.

    In a group of copies it is the one with the fewest changes, so it is linked
    with most of the group.
    """
    best = lists.groupBy(*by).agg(F.max(F.struct("weight", "id", "n")).alias("l"))
    return best.select(*by, "l.id", "l.n")


def _near_in_size(a: str, b: str) -> str:
    return f"least({a}, {b}) >= {SIMILARITY} * greatest({a}, {b}) - 1e-6"


def _pairs(left: DataFrame, right: DataFrame, on: list[str], where: str) -> DataFrame:
    joined = left.alias("l").join(right.alias("r"), on).where(f"l.id != r.id and {_near_in_size('l.n', 'r.n')} and {where}")
    return joined.select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")).distinct()


def _differences(docs: DataFrame, members: DataFrame, width: int, scratch: ScratchSpace) -> DataFrame:
    """``leader, id, n, part, leader_n, differs``: the shingles that only one of a member and its leader has."""
    wanted = members.select(F.explode(F.array("id", "leader")).alias("doc_id")).distinct()
    sets = scratch.write(shingle_sets(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), width), "leader-sets")
    own = sets.select(F.col("doc_id").alias("id"), F.col("shingles").alias("own"))
    led = sets.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("led"))
    differs = F.concat(F.array_except("own", "led"), F.array_except("led", "own")).alias("differs")
    return members.join(own, "id").join(led, "leader").select("leader", "id", "n", "part", F.size("led").alias("leader_n"), differs)


def _pairs_by_difference(differing: DataFrame) -> DataFrame:
    """``a, b``: pairs of members, not both linked with their leader, that may be linked with each other.

    Sets x and y differ in |dx| + |dy| - 2 |dx & dy| shingles, where dx and dy
    are their differences from the leader.  A link allows ``APART`` of their
    summed sizes, so dx and dy must have ``need`` shingles in common.  With one
    of the two not linked to the leader that is never less than one, and
    ``least`` bounds it from what is known of one member alone.  Members meet on
    their rarest shared differences, so many that they cannot miss each other.
    Where they meet first, ``left`` differences can still be common, and bit
    maps of their differences bound how many are.
    """
    over = f"size(differs) - {APART} * (n + leader_n)"
    least = f"greatest(1, ceil(if(far, 0.9 * over, (over + {0.8 * 2 / 9} * leader_n) / 2) - 1e-6))"
    each = differing.withColumn("over", F.expr(over)).withColumn("far", F.expr("over > 1e-6")).withColumn("least", F.expr(least))
    each = each.where("size(differs) >= least").select("leader", "id", "n", "part", "far", "least", F.size("differs").alias("d"), F.explode("differs").alias("shingle"))
    held = each.groupBy("leader", "shingle").agg(F.count(F.lit(1)).alias("count"), F.max("far").alias("any_far")).where("count > 1 and any_far")
    shared = each.join(held.select("leader", "shingle", "count"), ["leader", "shingle"]).groupBy("leader", "id", "n", "part", "far", "least", "d").agg(
        F.array_sort(F.collect_list(F.struct("count", "shingle"))).alias("held"),
        *[F.expr(f"bit_xor(if(shingle & {MAPS - 1} = {m}, shiftleft(1L, cast(shiftright(shingle, 8) & 63 as int)), 0L))").alias(f"m{m}") for m in range(MAPS)],
    )
    maps = [f"m{m}" for m in range(MAPS)]
    first = F.expr("slice(held, 1, greatest(cast(size(held) - least + 1 as int), 0))")
    keys = shared.select("leader", "id", "n", "part", "far", "d", *maps, F.size("held").alias("held"), F.posexplode(first).alias("at", "h"))
    keys = keys.select("leader", "h.shingle", "id", "n", "part", "far", "d", "held", *maps, (F.col("held") - F.col("at")).alias("left"))
    need = f"(l.d + r.d - {APART} * (l.n + r.n)) / 2 - 1e-6"
    unlike = " + ".join(f"bit_count(l.{m} ^ r.{m})" for m in maps)
    enough = f"least(l.left, r.left) >= {need} and (l.held + r.held - ({unlike})) / 2 >= {need}"
    return _pairs(keys.where("far"), keys, ["leader", "shingle"], f"l.part != r.part and {enough}")


def _components(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """``id, part`` of every linked representative."""
    edges = links.select(F.lit("").alias("graph"), F.col("a").alias("src"), F.col("b").alias("dst"))
    return connected_components(edges, scratch).select(F.col("vertexId").alias("id"), F.col("componentId").alias("part"))


class _Confirmer:
    """Turns candidate pairs of representatives into links, by estimate and then by full sets."""

    def __init__(self, docs: DataFrame, classes: DataFrame, width: int, scratch: ScratchSpace):
        self.docs, self.classes, self.width, self.scratch = docs, classes, width, scratch

    def __call__(self, pairs: DataFrame, name: str) -> DataFrame:
        side = lambda x: self.classes.select(F.col("id").alias(x), F.col("sketch").alias(f"s{x}"))
        union = F.expr(f"transform(array(slice(array_sort(array_union(sa, sb)), 1, {SKETCH})), u -> size(array_intersect(array_intersect(sa, sb), u)) / size(u) + {SLACK} * sqrt({SIMILARITY * (1 - SIMILARITY)} / size(u)))[0]")
        close = self.scratch.write(pairs.join(side("a"), "a").join(side("b"), "b").where(union >= SIMILARITY).select("a", "b"), f"{name}-close")
        wanted = close.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        sets = self.scratch.write(shingle_sets(self.docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), self.width), f"{name}-sets")
        full = lambda x: sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"s{x}"))
        both = close.join(full("a"), "a").join(full("b"), "b").withColumn("common", F.size(F.array_intersect("sa", "sb")))
        links = both.where(f"100 * common >= {round(100 * SIMILARITY)} * (size(sa) + size(sb) - common)").select("a", "b")
        links = self.scratch.write(links, name)
        self.scratch.drop(f"{name}-sets")
        self.scratch.drop(f"{name}-close")
        return links


def near_duplicates(docs: DataFrame, width: int = 5, scratch: ScratchSpace | None = None) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Words stand between ASCII white space, A-Z lower-cased; a shingle has
    ``width`` of them, and a shorter text is one shingle.  ``component_id`` is
    the smallest doc_id reachable over links, and that document is the one
    ``kept``.  Null texts and those without words are linked with nothing.
    Rows that share a doc_id are taken for one document, each with its row.
    """
    scratch = scratch or ScratchSpace(docs.sparkSession, "near-duplicates")
    sketched = scratch.write(sketches(docs, width), "sketches")
    first = scratch.write(sketched.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("id")), "classes")
    classes = scratch.write(
        sketched.join(first.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch"),
        "representatives",
    )
    # What is read after the sketches are gone, which take much more room.
    sizes = scratch.write(sketched.select("doc_id", "n_shingles", "same"), "sizes")
    scratch.drop("sketches")
    lists = scratch.write(inverted_lists(classes), "lists")
    confirm = _Confirmer(docs, classes, width, scratch)

    banded = lists.withColumn("band", F.floor(F.log("n") / math.log(1 / SIMILARITY)))
    links = confirm(_pairs(banded, _leaders(banded, ["value", "band"]), ["value", "band"], "true"), "links-to-leaders")
    placed = lists.join(_components(links, scratch), "id", "left").withColumn("part", F.coalesce("part", "id"))
    placed = scratch.write(placed, "placed")
    scratch.drop("lists")
    spread = placed.groupBy("value").agg(F.count(F.lit(1)).alias("members"), F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    apart = scratch.write(placed.join(spread.select("value", "members"), "value"), "apart")
    scratch.drop("placed")
    short, long = apart.where(f"members <= {SHORT}"), apart.where(f"members > {SHORT}")
    led = long.join(_leaders(long, ["value"]).select("value", F.col("id").alias("leader")), "value")
    differing = scratch.write(_differences(docs, led.select("leader", "id", "n", "part").distinct(), width, scratch), "differences")
    scratch.drop("leader-sets")
    with_leader = differing.where(f"id != leader and size(differs) <= {APART} * (n + leader_n) + 1e-6")
    with_leader = with_leader.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
    with_leader = scratch.write(with_leader, "links-by-difference")
    alike = scratch.write(_pairs_by_difference(differing), "pairs-by-difference")
    scratch.drop("differences")
    pairs = _pairs(short, short, ["value"], "l.part < r.part").union(alike).distinct()
    more = confirm(pairs, "links-between-members")
    scratch.drop("apart")
    scratch.drop("representatives")
    labels = _components(links.union(with_leader).union(more), scratch)

    of_class = first.join(labels, "id", "left").select("same", F.coalesce("part", "id").alias("component_id"))
    found = sizes.join(of_class, "same", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, scratch: ScratchSpace | None = None) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, columns unchanged.

    Of rows that repeat both doc_id and text one stays.  Rows without a doc_id
    all stay: nothing tells them apart, so they are compared with no other.
    """
    named = docs.where("doc_id is not null")
    kept = near_duplicates(named, width, scratch).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    once = named.join(kept, named["doc_id"] == kept["_kept_id"], "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(docs.where("doc_id is null"))
