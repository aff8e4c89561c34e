"""Prefix trie of conversations from sorted sequences and their longest common prefixes.

Conversations are sorted by the hashes of their turns, so those that share a prefix stand
side by side. A sparse table holds minima of the common prefix lengths of neighbours; in it
every prefix finds the first and the last conversation that start with it by two binary
searches of its own. All counts of a node are then differences of running sums.

The sorted table is cut into blocks. Nodes that reach over the end of a block are few: only
prefixes shared by the two conversations at that end. Their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsim.session import checkpoint_root

_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODE = ("key string, parent_key string, place long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, ends string")
_NONE = -1  # common prefix with a neighbour that does not exist


def common_prefixes(path: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Turns that each conversation shares with the one before it; ``path`` has two hashes for each turn."""
    shared = np.zeros(len(sizes), np.int64)
    alive, depth = np.arange(1, len(sizes)), 0
    while len(alive):
        alive = alive[np.minimum(sizes[alive], sizes[alive - 1]) > depth]
        alive = alive[(path[starts[alive] + depth] == path[starts[alive - 1] + depth]).all(axis=1)]
        depth += 1
        shared[alive] = depth
    return shared


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Minima of all runs of 1, 2, 4, ... values."""
    levels, width = [values], 1
    while 2 * width <= len(values):
        levels.append(np.minimum(levels[-1][:-width], levels[-1][width:]))
        width *= 2
    return levels


def last_members(shared: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """The last row that has the first ``depths`` turns in common with each of ``rows``."""
    at = rows.copy()
    for k in range(len(shared) - 1, -1, -1):
        inside = at + (1 << k) < len(shared[0])
        at[inside] += (shared[k][at[inside] + 1] >= depths[inside]) << k
    return at


def first_members(shared: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """The first row that has the first ``depths`` turns in common with each of ``rows``."""
    at = rows.copy()
    for k in range(len(shared) - 1, -1, -1):
        inside = at >= 1 << k
        at[inside] -= (shared[k][at[inside] - (1 << k) + 1] >= depths[inside]) << k
    return at


def block_nodes(ids: np.ndarray, sizes: np.ndarray, path: np.ndarray, chars: np.ndarray, before: int, after: int) -> dict[str, list]:
    """The nodes of one block of sorted conversations.

    ``before`` and ``after`` are the turns that the first and last one share with their
    neighbours outside the block. Nodes that also have members there get a key.
    """
    n, starts = len(ids), np.cumsum(sizes) - sizes
    shared = common_prefixes(path, starts, sizes)
    minima, least = sparse_table(shared), sparse_table(ids)
    sums = np.append(0, np.cumsum(chars))
    until = lambda rows, depths: sums[starts[rows] + np.maximum(depths, 0)] - sums[starts[rows]]  # characters of the first turns

    # A node is named by its first row and depth; the first row of a block has all of its prefixes.
    lowest = np.append(0, shared[1:] + 1)
    own = sizes - lowest + 1
    base = np.cumsum(own) - own
    row = np.repeat(np.arange(n), own)
    depth = np.arange(own.sum()) - np.repeat(base - lowest, own)
    last = last_members(minima, row, depth)
    members = last - row + 1
    level = np.frexp(members)[1] - 1
    smallest = np.empty(len(row), np.int64)
    for k in np.unique(level):
        at = level == k
        smallest[at] = np.minimum(least[k][row[at]], least[k][last[at] - (1 << k) + 1])

    known = (row == 0) & (depth <= before)  # begun in an earlier block
    parent = np.arange(len(row)) - 1
    opens = np.flatnonzero((own > 0) & (np.arange(n) > 0))  # their first new node hangs on an earlier row's
    above = first_members(minima, opens, shared[opens])
    parent[base[opens]] = base[above] + shared[opens] - lowest[above]
    children = np.bincount(parent[~known & (depth > 0)], minlength=len(row))

    leaf = np.append(shared[1:], after) < sizes
    leaves = np.append(0, np.cumsum(leaf))
    total = until(np.arange(n), sizes)
    totals, new = np.append(0, np.cumsum(total)), np.append(0, np.cumsum(total - until(np.arange(n), shared)))
    texts = totals[last + 1] - totals[row] - members * until(row, depth - 1)
    distinct = new[last + 1] - new[row + 1] + total[row] - until(row, np.where(known, before, depth - 1))

    # Conversations that end at a node are the first ones of its rows.
    same = np.append(False, (shared[1:] == sizes[1:]) & (sizes[1:] == sizes[:-1]))
    groups = np.append(np.flatnonzero(~same), n)
    open_ends = known | ((last == n - 1) & (depth <= after))
    hashes, ends, keys = np.full(len(row), _NO_ENDS, object), np.full(len(row), None, object), np.full(len(row), None, object)
    for first, stop in zip(groups[:-1].tolist(), groups[1:].tolist()):
        node, text = base[first] + sizes[first] - lowest[first], ",".join(map(str, ids[first:stop].tolist()))
        if open_ends[node]:
            ends[node] = text
        else:
            hashes[node] = hashlib.sha256(text.encode()).hexdigest()
    for node in np.flatnonzero(open_ends).tolist():
        keys[node] = xxhash.xxh128_hexdigest(path[starts[row[node]]:starts[row[node]] + depth[node]].tobytes())
    top = depth == 0
    parent_keys = np.where(top, None, keys[parent])
    inner = ~top & ~open_ends[parent]
    return {"key": keys, "parent_key": parent_keys, "conv_id": smallest, "depth": depth, "parent_conv_id": pa.array(smallest[parent], mask=~inner),
            "n_convs": members, "n_children": children, "n_leaves": leaves[last + 1] - leaves[row], "saved_tokens": texts - distinct, "ends_sha256": hashes, "ends": ends}


def _shared_turns(a: list[int] | None, b: list[int] | None) -> int:
    """Turns in common at the start of two flat lists of hashes."""
    if a is None or b is None:
        return _NONE
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) // 2


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A conversation is the sequence of its turns' (role, text) by ``turn``, null first; a null
    role or text is an empty one, and rows of one turn number are ordered by a hash.
    ``conversations`` (conv_id) may name more of them, which have no turns. Rows with a null
    conv_id take no part. An empty table has no node, any other one a root of depth 0.

    Returns conv_id (the smallest that starts so), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens and ends_sha256: the SHA-256 of the ascending ids,
    comma-joined, of the conversations that end here. saved_tokens adds up, for the node and
    all below it, the characters of the last text times the conversations but one. Turns are
    told apart by 128 bits of hash. Other columns are not read.
    """
    checkpoint_root(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    step = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.length(text).cast("long").alias("chars"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), step.alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    steps = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    paths = (steps.select("conv_id", F.flatten(F.transform("steps", lambda s: F.array(s["a"], s["b"]))).alias("path"), F.col("steps.chars").alias("chars"))
             .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint())
    # Two conversations for each task.
    edges = (paths.groupBy(F.spark_partition_id().alias("task")).agg(F.min(F.struct("path", "conv_id"))["path"].alias("first"), F.max(F.struct("path", "conv_id"))["path"].alias("last"))
             .orderBy("task").collect())
    before = {b["task"]: a["last"] for a, b in zip(edges, edges[1:])}
    after = {a["task"]: b["first"] for a, b in zip(edges, edges[1:])}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if len(b))
        batch, number, left = next(batches, None), 0, None
        while batch is not None:
            following, task = next(batches, None), batch.column("task")[0].as_py()
            left = before.get(task) if number == 0 else left
            right = after.get(task) if following is None else following.column("path")[0].as_py()
            path, last = batch.column("path"), batch.column("path")[-1].as_py()
            found = block_nodes(batch.column("conv_id").to_numpy(), path.value_lengths().to_numpy().astype(np.int64) // 2, path.flatten().to_numpy().reshape(-1, 2),
                                batch.column("chars").flatten().to_numpy(), _shared_turns(left, path[0].as_py()), _shared_turns(last, right))
            found["place"] = np.full(len(found["depth"]), task << 32 | number)
            yield pa.RecordBatch.from_pydict({c: found[c] for c in _COLUMNS}, schema=_SCHEMA)
            batch, number, left = following, number + 1, last

    nodes = paths.select(F.spark_partition_id().alias("task"), "conv_id", "path", "chars").mapInArrow(run, _NODE).checkpoint()

    def join_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for k, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
                if k != key:
                    done += [(key, state.hexdigest())] if state else []
                    key, state = k, hashlib.sha256(ends.encode())
                else:
                    state.update(f",{ends}".encode())
            yield pa.RecordBatch.from_pylist([{"end_key": k, "sha256": h} for k, h in done], schema=_ENDS)
        if state:
            yield pa.RecordBatch.from_pylist([{"end_key": key, "sha256": state.hexdigest()}], schema=_ENDS)

    parts = nodes.where("key is not null")
    ends = (parts.where("ends is not null").select("key", "place", "ends").repartition("key").sortWithinPartitions("key", "place")
            .select("key", "ends").mapInArrow(join_ends, "end_key string, sha256 string"))
    whole = (parts.groupBy("key").agg(F.min("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
                                      *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
             .join(ends, F.col("key") == F.col("end_key"), "left").withColumn("ends_sha256", F.coalesce("sha256", F.lit(_NO_ENDS))).checkpoint())
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("key is null")
    hanging = inner.select("parent_key", *result).where("parent_key is not null").unionByName(
        whole.withColumn("parent_conv_id", F.lit(None).cast("long")).select("parent_key", *result))
    names = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("name"))
    return (inner.where("parent_key is null").select(result)
            .union(hanging.join(names, "parent_key", "left").withColumn("parent_conv_id", F.col("name")).select(result)))


_SCHEMA = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in _NODE.split(", "))])
_COLUMNS = _SCHEMA.names
_ENDS = pa.schema([("end_key", pa.string()), ("sha256", pa.string())])
