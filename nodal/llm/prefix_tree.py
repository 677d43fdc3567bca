"""The tree of shared conversation beginnings, and what sharing them saves.

Conversations that start with the same turns share a path from the root. They
are sorted by their paths and cut into shards of neighbours. Each shard's tree
is encoded as balanced parentheses: the closing parenthesis of a node delimits
its subtree, leaf pairs in between count its leaves, and cumulative sums give
members and savings. Only the first and the last path of a shard can go on in
other shards; these spines, with what hangs from them, make up a much smaller
tree that is treated the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodal.llm.parentheses import BalancedParentheses
from nodal.llm.storage import stored

#: Bytes that name a node: a digest of all turns from the root to it. The root's name is empty.
NAME = 16
SHARD_NODES = 1 << 16
#: A shard that does not end with its task holds at least so many paths, however long they are, so spines are few.
SHARD_PATHS = 64
_NONE = np.iinfo(np.int64).max
#: What a path knows of each of its nodes: bytes of the last text, conversations that end there or in finished
#: subtrees below, the smallest of those, and children, leaves and savings of finished subtrees.
SIZE, CONVERSATIONS, SMALLEST, CHILDREN, LEAVES, SAVED = range(6)


def gather_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (array of role and text) of a table with one row per turn.

    Turns are ordered by ``turn``, null first, then by role and text. A null
    role or text becomes empty. Rows without a ``conv_id`` are left out.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    ordered = F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text"))))
    plain = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    known = turns.filter("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role", "text")
    return known.groupBy("conv_id").agg(plain.alias("turns"))


def _named_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, its ``path`` (the names of its nodes, joined) and ``sizes`` (bytes of its texts, as 64-bit numbers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, sizes = [], []
            for turns in batch.column("turns"):
                names, lengths = [b""], []
                for turn in turns:
                    role, text = (turn[k].as_py() or b"" for k in ("role", "text"))
                    names.append(hashlib.blake2b(names[-1] + len(role).to_bytes(8) + role + text, digest_size=NAME).digest())
                    lengths.append(len(text))
                paths.append(b"".join(names))
                sizes.append(np.array(lengths, np.int64).tobytes())
            columns = [batch.column("conv_id"), pa.array(paths, pa.binary()), pa.array(sizes, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "path", "sizes"])

    as_bytes = lambda t: F.struct(t["role"].cast("binary").alias("role"), t["text"].cast("binary").alias("text"))
    turns = F.transform(F.coalesce("turns", F.array()), as_bytes).alias("turns")
    return conversations.select("conv_id", turns).mapInArrow(run, "conv_id bigint, path binary, sizes binary")


class Shard(NamedTuple):
    """Nodes of the tree of some neighbouring paths, in preorder, with one row of ``known`` values each."""

    signs: np.ndarray
    names: list[bytes]
    parents: np.ndarray
    depths: np.ndarray
    known: np.ndarray
    first: list[int]
    last: list[int]


def build_shard(paths: list[tuple[bytes, np.ndarray]]) -> Shard:
    """Encode sorted, different paths, each with the values known along it."""
    signs, names, parents, depths = [1], [b""], [-1], [0]
    along, routes, previous = [0], [], b""
    for path, _ in paths:
        shared, most = 0, min(len(previous), len(path))
        while shared < most and previous[shared : shared + NAME] == path[shared : shared + NAME]:
            shared += NAME
        signs += [-1] * (len(along) - 1 - shared // NAME)
        del along[shared // NAME + 1 :]
        for at in range(shared, len(path), NAME):
            signs.append(1)
            parents.append(along[-1])
            depths.append(len(along))
            along.append(len(names))
            names.append(path[at : at + NAME])
        routes.append(np.array(along))
        previous = path
    signs += [-1] * len(along)
    nodes, values = np.concatenate(routes), np.concatenate([v for _, v in paths])
    known = np.zeros((len(names), 6), np.int64)
    known[:, SMALLEST] = _NONE
    known[nodes, SIZE] = values[:, SIZE]
    np.minimum.at(known[:, SMALLEST], nodes, values[:, SMALLEST])
    for k in (CONVERSATIONS, CHILDREN, LEAVES, SAVED):
        np.add.at(known[:, k], nodes, values[:, k])
    return Shard(np.array(signs, np.int8), names, np.array(parents), np.array(depths), known, routes[0].tolist(), routes[-1].tolist())


def _under(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over the subtree of each node; subtrees are ranges of the preorder."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[ends] - total[: len(ends)]


def measure(shard: Shard, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """The six values of every node over its subtree, and which nodes are final.

    Unless the shard is the ``whole`` tree, the nodes of its first and last
    path are not final: their values leave out each other.
    """
    tree = BalancedParentheses(shard.signs)
    ends = np.arange(len(tree.opens)) + (tree.closings() - tree.opens + 1) // 2
    final = np.ones(len(ends), bool)
    if not whole:
        final[shard.first + shard.last] = False
    known, inner = shard.known, shard.parents[1:]
    out = known.copy()
    out[:, CHILDREN] += np.bincount(inner[final[1:]], minlength=len(ends))
    leaf = final & (shard.signs[tree.opens + 1] < 0) & (known[:, CHILDREN] == 0)
    out[:, CONVERSATIONS] = _under(known[:, CONVERSATIONS], ends)
    out[:, LEAVES] = _under(known[:, LEAVES] + leaf, ends)
    out[:, SAVED] = _under(known[:, SAVED] + np.where(final, (out[:, CONVERSATIONS] - 1) * known[:, SIZE], 0), ends)
    smallest = known[:, SMALLEST].tolist()
    for node in range(len(ends) - 1, 0, -1):
        if final[node]:
            parent = shard.parents[node]
            smallest[parent] = min(smallest[parent], smallest[node])
    out[:, SMALLEST] = smallest
    # Subtrees of open nodes go to their own account, not to that of the open node above.
    below = np.flatnonzero(~final)[1:]
    totals = out[below][:, [CONVERSATIONS, LEAVES, SAVED]]
    np.subtract.at(out, (shard.parents[below][:, None], [CONVERSATIONS, LEAVES, SAVED]), totals)
    return out, final


_NODE = "node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
_SHARDS = f"shard binary, {_NODE}, path binary, known binary"


def _shard_rows(level: int, paths: list[tuple[bytes, np.ndarray]], whole: bool) -> pa.RecordBatch:
    """Final nodes of a shard, and its first and last path with what they know; a parent's id is null if it is not final."""
    shard = build_shard(paths)
    values, final = measure(shard, whole)
    nodes = np.flatnonzero(final)
    above = shard.parents[nodes]
    top = above < 0
    hidden = top | ~final[above]
    known = [values[shard.first], values[shard.last]] if not whole else []
    if known:
        twice = np.isin(shard.last, shard.first)
        known[1][twice, CONVERSATIONS:] = 0
        known[1][twice, SMALLEST] = _NONE
    spines = [(paths[k][0], v.tobytes()) for k, v in zip((0, -1), known)][: len(paths)]
    names = np.array(shard.names, object)
    more = len(spines)
    number = lambda column: pa.array([*column.tolist(), *[None] * more], pa.int64())
    columns = [
        pa.array([bytes([level]) + paths[0][0][-NAME:]] * (len(nodes) + more), pa.binary()),
        pa.array([*names[nodes], *[None] * more], pa.binary()),
        pa.array([*(None if t else n for t, n in zip(top, names[above])), *[None] * more], pa.binary()),
        number(shard.depths[nodes]),
        number(values[nodes, SMALLEST]),
        pa.array([None if h else int(c) for h, c in zip(hidden, values[above, SMALLEST])] + [None] * more, pa.int64()),
        *(number(values[nodes, k]) for k in (CONVERSATIONS, CHILDREN, LEAVES, SAVED)),
        pa.array([None] * len(nodes) + [p for p, _ in spines], pa.binary()),
        pa.array([None] * len(nodes) + [v for _, v in spines], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in _SHARDS.split(", ")])


def _measured(paths: DataFrame, level: int, whole: bool, shard_nodes: int, shard_paths: int) -> DataFrame:
    """Cut sorted ``paths`` into shards, or take them as the ``whole`` tree, and measure each shard."""

    def shards(rows: Iterable[tuple[bytes, bytes]]) -> Iterator[list[tuple[bytes, np.ndarray]]]:
        held, nodes = [], 0
        for path, known in rows:
            held.append((path, np.frombuffer(known, np.int64).reshape(-1, 6)))
            nodes += len(path) // NAME + 1
            if nodes >= shard_nodes and len(held) >= shard_paths and not whole:
                yield held
                held, nodes = [], 0
        if held:
            yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (pair for b in batches for pair in zip(b.column("path").to_pylist(), b.column("known").to_pylist()))
        for held in shards(rows):
            yield _shard_rows(level, held, whole)

    return paths.sortWithinPartitions("path").mapInArrow(run, _SHARDS)


def _start(paths: DataFrame) -> DataFrame:
    """Different paths of all conversations; only their last nodes know anything yet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = []
            for sizes, n, smallest in zip(*(batch.column(c).to_pylist() for c in ("sizes", "n", "smallest"))):
                values = np.zeros((len(sizes) // 8 + 1, 6), np.int64)
                values[1:, SIZE] = np.frombuffer(sizes, np.int64)
                values[:, SMALLEST] = _NONE
                values[-1, CONVERSATIONS], values[-1, SMALLEST] = n, smallest
                known.append(values.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(known, pa.binary())], ["path", "known"])

    different = paths.groupBy("path").agg(F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("smallest"))
    return different.mapInArrow(run, "path binary, known binary")


def _end() -> Column:
    """Name of the last node of a path."""
    return F.when(F.length("path") > 0, F.substring("path", -NAME, NAME)).otherwise(F.lit(b""))


def conversations_ending(paths: DataFrame, piece: int = 1 << 16) -> DataFrame:
    """``node`` and ``ends_sha256``, the digest of the ids of the conversations that end there, ascending and comma-joined.

    Ids of one node may be many. They are sorted over all tasks and joined into
    long pieces there; only the pieces of a node meet in one task, one by one.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, held = None, []

        def out() -> pa.RecordBatch:
            text = ",".join(map(str, held)).encode()
            return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array(held[:1], pa.int64()), pa.array([text], pa.binary())], ["node", "first", "ids"])

        for batch in batches:
            pieces = []
            for name, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if held and (name != node or len(held) == piece):
                    pieces.append(out())
                    held = []
                node = name
                held.append(conv_id)
            if pieces:
                yield pa.Table.from_batches(pieces).combine_chunks().to_batches()[0]
        if held:
            yield out()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            nodes, digests = [], []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if name != node:
                    if node is not None:
                        nodes.append(node)
                        digests.append(state.hexdigest())
                    node, state = name, hashlib.sha256(ids)
                else:
                    state.update(b"," + ids)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    ends = paths.select(_end().alias("node"), "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ends.mapInArrow(join, "node binary, first bigint, ids binary")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_tree(conversations: DataFrame, shard_nodes: int = SHARD_NODES, shard_paths: int = SHARD_PATHS) -> DataFrame:
    """One row per different beginning of the conversations, the empty one included.

    ``conversations`` has one row per ``conv_id`` (not null) with its
    ``turns``; see ``gather_turns``. Null or empty turns make a conversation
    end at the root. A node is named by ``conv_id``, its smallest member, and
    ``depth``, its number of turns. ``n_convs`` counts its members,
    ``n_children`` the nodes right below, ``n_leaves`` the childless nodes of
    its subtree. ``saved_tokens`` sums (members - 1) times the bytes of the
    last text over its subtree: what is saved by processing each beginning
    once. ``ends_sha256`` digests the members that end there. No conversations
    give no rows.
    """
    paths = stored(_named_paths(conversations), "conversation_paths")
    rows, levels = _start(paths).repartitionByRange("path"), []
    whole = False
    while True:
        levels.append(stored(_measured(rows, len(levels), whole, shard_nodes, shard_paths), "prefix_shards"))
        if whole:
            break
        rows = levels[-1].filter("path is not null").select("path", "known")
        n, nodes = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("path") / NAME + 1), F.lit(0))).first()
        # Spines of many shards are cut into shards again, with far more paths in each task than it hands on.
        whole = nodes <= 4 * shard_nodes or n <= 8 * shard_paths
        rows = rows.coalesce(1) if whole else rows.repartitionByRange(int(n // (4 * shard_paths)), "path")
    found = levels[0]
    for further in levels[1:]:
        found = found.unionByName(further)
    nodes = found.filter("node is not null").drop("path", "known")
    # Parents on a spine were finished later: look them up by shard, so that no parent's children all meet in one task.
    name = F.when(F.col("depth") > 0, F.expr(f"substring(path, {NAME} * (depth - 1) + 1, {NAME})")).otherwise(F.lit(b""))
    spines = found.filter("path is not null").select("shard", "path", F.explode(F.sequence(F.lit(0), (F.length("path") / NAME).cast("int"))).alias("depth"))
    spines = spines.select("shard", name.alias("parent")).distinct()
    above = spines.join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("found_id")), "parent")
    linked = nodes.join(above, ["shard", "parent"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "found_id"))
    ends = conversations_ending(paths)
    none = F.lit(hashlib.sha256().hexdigest())
    return linked.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")
    )
