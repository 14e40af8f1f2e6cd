"""A trie over the turns of conversations, built as a burst trie.

Every turn becomes a fixed-length key, so a conversation is a string of keys and each of its prefixes a node. Containers
hold the suffixes of all conversations below one trie head. A container that holds too many turns is burst: its suffixes
move to new containers by their next turn. The others are dealt to tasks, sorted, and swept into nodes in one pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import checkpoint_dir

KEY = 32  # hex digits of a turn's key, 128 bits of a SHA-256 digest
CONTAINER_TURNS = 20_000
HEADS_PER_LEVEL = 10_000
NOBODY = hashlib.sha256(b"").hexdigest()
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``path`` (its keys in order) and ``sizes`` (code points by turn)."""
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    key = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, KEY)
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), key.alias("key"), F.length(text).alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    listed = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select("conv_id", F.array_join("turns.key", "").alias("path"), F.col("turns.size").alias("sizes"))


def _merge_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path of sorted pieces; its list of members is only ever hashed, never held whole."""
    names = ["path", "sizes", "n_convs", "low", "ends"]
    now, digest = None, None
    for batch in batches:
        done = []
        for path, sizes, count, low, members in zip(*(x.to_pylist() for x in batch.columns)):
            if now is None or now[0] != path:
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = [path, sizes, 0, low], hashlib.sha256()
            else:
                digest.update(b",")
            now[2] += count
            digest.update(members.encode())
        if done:
            yield _batch(done, names)
    if now:
        yield _batch([(*now, digest.hexdigest())], names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"path": pa.string(), "sizes": pa.list_(pa.int32()), "ends": pa.string(), "ends_sha256": pa.string(), "under": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(x, kinds.get(name, pa.int64())) for x, name in zip(zip(*rows), names)], names)


def _distinct_paths(sequences: DataFrame) -> DataFrame:
    """``path, sizes, n_convs, low, ends``: equal conversations as one row, with the digest of their ids.

    Ids are listed for at most 65,536 neighbouring ones at a time, so no row or group grows with the number of copies.
    """
    ids = F.sort_array(F.collect_list("conv_id"))
    pieces = sequences.groupBy("path", F.shiftright("conv_id", 16).alias("piece")).agg(
        F.any_value("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("low"), F.array_join(ids.cast("array<string>"), ",").alias("members")
    )
    ordered = pieces.repartition("path").sortWithinPartitions("path", "piece").select("path", "sizes", "n", "low", "members")
    return ordered.mapInArrow(_merge_members, "path string, sizes array<int>, n_convs long, low long, ends string")


def _burst(paths: DataFrame, container_turns: int) -> tuple[DataFrame, DataFrame | None]:
    """Deal paths to containers; returns them with their container, and the heads that were burst.

    A head is burst if it holds several paths and over ``container_turns`` turns, or over the share of all turns at which
    a level can have ``HEADS_PER_LEVEL`` heads; so few heads are broadcast at every level, whatever the input.
    """
    turns = paths.agg(F.sum(F.size("sizes"))).first()[0] or 0
    limit = max(container_turns, turns // HEADS_PER_LEVEL)
    still, dealt, heads, depth = paths.withColumn("above", F.lit(None).cast("long")), [], [], 0
    while True:
        head, left = F.substring("path", 1, depth * KEY), F.size("sizes") - depth
        sums = [F.count("*").alias("paths"), F.sum(left).alias("turns"), F.sum("n_convs").alias("n_convs"), F.min("low").alias("low")]
        top = [F.max(F.get("sizes", F.lit(depth - 1))).alias("size"), F.max(F.when(left == 0, F.col("ends"))).alias("ends"), F.max("above").alias("above")]
        grouped = still.groupBy(head.alias("head")).agg(*sums, *top)
        heavy = grouped.where((F.col("paths") > 1) & (F.col("turns") > limit)).withColumn("depth", F.lit(depth)).checkpoint()
        parts = still.withColumn("head", head).withColumn("depth", F.lit(depth))
        if heavy.isEmpty():
            break
        split = parts.join(F.broadcast(heavy.select("head", F.col("low").alias("top"))), "head", "left")
        dealt.append(split.where("top is null").drop("top"))
        heads.append(heavy)
        still = split.where((F.col("top").isNotNull()) & (left > 0)).withColumn("above", F.col("top")).drop("top", "head", "depth").checkpoint()
        depth += 1
    for rows in dealt:
        parts = parts.unionByName(rows)
    for rows in heads[1:]:
        heads[0] = heads[0].unionByName(rows)
    return parts, heads[0] if heads else None


def _container_nodes(depth: int, head: str, above: int | None, rows: list[tuple]) -> list[tuple]:
    """All nodes of one container from its sorted ``(path, sizes, n_convs, low, ends)``, the head's first."""
    first = rows[0][1]
    parent, size, count, low, ends = [-1], [first[depth - 1] if depth else 0], [0], [None], [NOBODY]
    stack, before = [0], ""
    for path, sizes, n_convs, smallest, digest in rows:
        shared = depth
        while shared < min(len(stack) - 1 + depth, len(sizes)) and path[shared * KEY : (shared + 1) * KEY] == before[shared * KEY : (shared + 1) * KEY]:
            shared += 1
        del stack[shared - depth + 1 :]
        for points in sizes[shared:]:
            parent.append(stack[-1])
            stack.append(len(size))
            size.append(points)
            count.append(0)
            low.append(None)
            ends.append(NOBODY)
        count[stack[-1]], low[stack[-1]], ends[stack[-1]], before = n_convs, smallest, digest, path

    children, leaves, saved, level = ([0] * len(size) for _ in range(4))
    for k in reversed(range(len(size))):
        saved[k] += (count[k] - 1) * size[k]
        leaves[k] = leaves[k] or 1
        if (up := parent[k]) >= 0:
            count[up] += count[k]
            low[up] = low[k] if low[up] is None else min(low[up], low[k])
            children[up] += 1
            leaves[up] += leaves[k]
            saved[up] += saved[k]
    for k, up in enumerate(parent):
        level[k] = level[up] + 1 if k else depth
    above_low = [above, *(low[up] for up in parent[1:])]
    under = [head[: (depth - 1) * KEY] if depth else None] + [None] * (len(size) - 1)
    return list(zip(low, level, above_low, count, children, leaves, saved, ends, under))


def _sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted containers; ``under`` names the burst head that a container's own head hangs from."""
    names = [x.split()[0] for x in NODE.split(", ")] + ["under"]
    now, rows = None, []
    for batch in batches:
        for head, depth, above, *row in zip(*(x.to_pylist() for x in batch.columns)):
            if now is not None and now[:2] != (depth, head):
                yield _batch(_container_nodes(*now, rows), names)
                rows = []
            now = (depth, head, above)
            rows.append(row)
    if rows:
        yield _batch(_container_nodes(*now, rows), names)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns in ``turns(conv_id, turn, role, text)``.

    Turns are taken in the order of ``turn``, null first, and those that tie by role and then by a digest of the text; a
    null role or text counts as empty, and repeated rows are turns of their own. ``conversations(conv_id)`` may name more
    conversations, which have no turns. Rows without a ``conv_id`` are ignored; without any row there is no node.

    Returns ``conv_id`` (the smallest of the conversations that start so), ``depth`` (number of turns, 0 for the root),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from here down), ``saved_tokens`` (code
    points that sharing saves from here down: all but one copy of each node's last text) and ``ends_sha256`` (of the
    ascending, comma-joined ids of the conversations that end here). A task holds the turn keys of one conversation and
    those of one container.
    """
    checkpoint_dir(turns.sparkSession)
    paths = _distinct_paths(_sequences(turns, conversations)).checkpoint()
    dealt, heads = _burst(paths, container_turns)
    ordered = dealt.repartition("head").sortWithinPartitions("depth", "head", "path")
    swept = ordered.select("head", "depth", "above", "path", "sizes", "n_convs", "low", "ends").mapInArrow(_sweep, f"{NODE}, under string")
    nodes = [x.split()[0] for x in NODE.split(", ")]
    if heads is None:
        return swept.select(nodes)

    swept = swept.checkpoint()
    below = swept.where("under is not null").groupBy("under").agg(F.count("*").alias("held"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    own = (F.col("n_convs") - 1) * F.coalesce("size", F.lit(0))
    direct = heads.join(below, F.col("head") == F.col("under"), "left").na.fill(0, ["held", "leaves", "saved"]).withColumn("saved", F.col("saved") + own)
    upward = direct.select("depth", "leaves", "saved", F.explode(F.sequence(F.lit(0), "depth")).alias("level"), "head")
    totals = upward.groupBy(F.substring("head", F.lit(1), F.col("level") * KEY).alias("head")).agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"), F.count_if(F.col("depth") == F.col("level") + 1).alias("burst")
    )
    tops = direct.join(totals, "head").select(
        F.col("low").alias("conv_id"), F.col("depth").cast("long"), F.col("above").alias("parent_conv_id"), "n_convs",
        (F.col("held") + F.col("burst")).alias("n_children"), "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(NOBODY)).alias("ends_sha256"),
    )
    return swept.select(nodes).unionByName(tops)
