"""Prefix tree of conversations: which turns do conversations share from their start on?

A node is a distinct sequence of first turns. Conversations are sorted by their turns and cut
into ranges, so that most nodes lie within one range. Each range numbers its distinct turns and
inserts its conversations, the median first, into a ternary search tree: a turn's followers form
a balanced search tree, and its middle link leads one turn deeper. Only the nodes on the first
and last path of a range can continue in its neighbours; they are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerframe.session import written

CODE = 16  # bytes of a turn's code
SPREAD = 64  # turns that decide a conversation's range
IDS = 4096  # ids in one piece of a hashed list


def turn_code(role: Column, text: Column) -> Column:
    """A struct for one turn: ``code`` (32 hex digits that stand for role and text) and ``size`` (bytes of the text).

    A null role or text counts as empty.
    """
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.struct(
        F.substring(F.sha2(whole, 256), 1, 2 * CODE).alias("code"), F.octet_length(text).cast("long").alias("size")
    )


def coded_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, the :func:`turn_code` of its turns in the order of ``turn`` (nulls first).

    Turns that share their number are ordered by code; repeated rows are turns of their own. Rows
    without a ``conv_id`` belong to no conversation. No text is shuffled, only codes.
    """
    coded = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", turn_code(F.col("role"), F.col("text")).alias("t"))
    rows = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "t"))).alias("turns"))
    return rows.select("conv_id", F.col("turns.t").alias("turns"))


def end_lists(paths: DataFrame) -> DataFrame:
    """For each ``path_key``: how many conversations end there, the smallest, and the hash of their ids.

    The hashed text is the sorted ids, comma-joined. Ids are first joined in pieces of bounded
    size, then every list is hashed piece by piece, so no list is ever held as a whole.
    """
    pieces = paths.groupBy("path_key", F.floor(F.col("conv_id") / IDS).alias("piece")).agg(
        F.sort_array(F.collect_set("conv_id")).alias("ids")
    )
    pieces = pieces.select(
        "path_key", "piece", F.col("ids")[0].alias("conv_id"), F.size("ids").cast("long").alias("n"),
        F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"),
    )

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, first, n, state = None, 0, 0, hashlib.sha256()
        for batch in batches:
            out = []
            for key, conv, size, ids in zip(batch.path_key, batch.conv_id, batch.n, batch.ids, strict=True):
                if key == held:
                    state.update(b",")
                else:
                    if held is not None:
                        out.append((held, first, n, state.hexdigest()))
                    held, first, n, state = key, conv, 0, hashlib.sha256()
                state.update(ids.encode())
                n += size
            yield pd.DataFrame(out, columns=["path_key", "conv_id", "n_ends", "ends"])
        if held is not None:
            yield pd.DataFrame([(held, first, n, state.hexdigest())], columns=["path_key", "conv_id", "n_ends", "ends"])

    sorted_pieces = pieces.repartition("path_key").sortWithinPartitions("path_key", "piece")
    return sorted_pieces.select("path_key", "conv_id", "n", "ids").mapInPandas(
        digests, "path_key string, conv_id long, n_ends long, ends string"
    )


class TernaryTree:
    """Nodes as parallel lists. ``low`` and ``high`` link siblings, ``down`` leads to the followers."""

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.down = [-1], [0], [0], [0]
        self.parent, self.row, self.end = [0], [0], [-1]

    def insert(self, turns: list[int], row: int) -> None:
        """Adds a sequence of turn numbers; ``row`` says whose it is."""
        turn, low, high, down, parent = self.turn, self.low, self.high, self.down, self.parent
        node = 0
        for t in turns:
            links, at, spot = down, node, down[node]
            while spot and turn[spot] != t:
                links, at = (low, spot) if t < turn[spot] else (high, spot)
                spot = links[at]
            if not spot:
                spot = links[at] = len(turn)
                for column, value in zip((turn, low, high, down, parent, self.row, self.end), (t, 0, 0, 0, node, row, -1), strict=True):
                    column.append(value)
            node = spot
        self.end[node] = row


def median_order(n: int) -> Iterator[int]:
    """0 to ``n`` - 1 with the middle first, then the middles of both halves, and so on."""
    waiting = [(0, n)]
    for first, end in waiting:
        if first < end:
            middle = (first + end) // 2
            yield middle
            waiting += [(first, middle), (middle + 1, end)]


NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _range_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All nodes of one range. ``path`` is set for those that other ranges may share, ``above`` for their children."""
    held = [b for b in batches if len(b)]
    if not held:
        return
    rows = pd.concat(held).sort_values("path", ignore_index=True)
    _, numbers = np.unique(np.frombuffer(b"".join(rows.path), dtype=f"S{CODE}"), return_inverse=True)
    ends = np.cumsum([len(p) // CODE for p in rows.path])
    tree = TernaryTree()
    for i in median_order(len(rows)):
        tree.insert(numbers[ends[i] - len(rows.path[i]) // CODE : ends[i]].tolist(), i)

    n = len(tree.turn)
    parent, end = tree.parent, tree.end
    depth, edge = [0] * n, [False] * n
    first, last = rows.place.iloc[0], rows.place.iloc[-1]
    for i in range(n):  # parents come before their children
        depth[i] = depth[parent[i]] + 1 if i else 0
        if depth[i] <= SPREAD and (i == 0 or edge[parent[i]]):
            head = rows.place[tree.row[i]][: depth[i] * CODE]
            edge[i] = first.startswith(head) or last.startswith(head)
    members, least = [0] * n, [np.iinfo(np.int64).max] * n
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    sizes = rows["sizes"].tolist()
    conv, n_ends = rows.conv_id.tolist(), rows.n_ends.tolist()
    for i in range(n - 1, -1, -1):  # and all children before their parents
        if end[i] >= 0:
            members[i] += n_ends[end[i]]
            least[i] = min(least[i], conv[end[i]])
        if not edge[i]:
            leaves[i] += children[i] == 0
            saved[i] += (members[i] - 1) * int(sizes[tree.row[i]][depth[i] - 1])
        if i:
            up = parent[i]
            members[up] += members[i]
            least[up] = min(least[up], least[i])
            if not edge[i]:  # the merge counts the others
                children[up] += 1
                leaves[up] += leaves[i]
                saved[up] += saved[i]
    path = [rows.path[tree.row[i]][: depth[i] * CODE] if edge[i] else None for i in range(n)]
    hashes = rows.ends.tolist()
    yield pd.DataFrame({
        "conv_id": least, "depth": depth, "parent_conv_id": [None if edge[i] or edge[parent[i]] else least[parent[i]] for i in range(n)],
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": [hashes[e] if e >= 0 else None for e in end],
        "path": path, "above": [path[parent[i]] if i and not edge[i] else None for i in range(n)],
        "size": [int(sizes[tree.row[i]][depth[i] - 1]) if i else 0 for i in range(n)],
    }).astype({"parent_conv_id": "Int64"})


def _merged(edges: DataFrame) -> DataFrame:
    """The nodes that ranges share, one row each. Their paths are short, and there are few in each range."""
    nodes = edges.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("inner_children"), F.sum("n_leaves").alias("inner_leaves"),
        F.sum("saved_tokens").alias("inner_saved"), F.max("ends_sha256").alias("ends_sha256"), F.first("size").alias("size"),
    )
    up = F.when(F.col("depth") > 0, F.expr(f"substring(path, 1, CAST((depth - 1) * {CODE} AS INT))"))
    nodes = written(nodes.withColumn("above", up), "tree-shared-nodes")
    below = nodes.where("depth > 0").groupBy(F.col("above").alias("path")).agg(F.count(F.lit(1)).alias("shared_children"))
    nodes = nodes.join(below, "path", "left").withColumn(
        "n_children", F.col("inner_children") + F.coalesce("shared_children", F.lit(0))
    )
    leaves = F.col("inner_leaves") + (F.col("n_children") == 0).cast("long")
    saved = F.col("inner_saved") + (F.col("n_convs") - 1) * F.col("size")
    ancestors = F.expr(f"transform(sequence(0, CAST(depth AS INT)), d -> substring(path, 1, d * {CODE}))")
    sums = nodes.select(F.explode(ancestors).alias("path"), leaves.alias("leaves"), saved.alias("saved")).groupBy("path").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")
    )
    parents = nodes.select(F.col("path").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "path").join(parents, "above", "left")


def prefix_tree(conversations: DataFrame, turns_per_range: int = 200_000) -> DataFrame:
    """Every distinct sequence of first turns with what the conversations that share it have in common.

    ``conversations`` has a distinct ``conv_id`` in each row and ``turns``, an array of
    :func:`turn_code`; other columns are ignored, and a null array is empty. A node is named by
    its smallest member and its ``depth``; ``parent_conv_id`` names the node one turn shorter (null
    for the root). ``n_convs`` counts its members, ``n_children`` the nodes one turn longer,
    ``n_leaves`` the childless nodes from it on. ``saved_tokens`` sums, from it on, the bytes of
    each node's last turn once for every member but one. ``ends_sha256`` is the hash of the ids of
    the members that end there. Without conversations there are no nodes.

    Equal conversations are one sequence of the tree, however many there are. A task holds the
    turn codes of one range (about ``turns_per_range``) and at least one whole conversation.
    """
    turns = F.coalesce(F.col("turns"), F.array().cast(conversations.schema["turns"].dataType))
    hexes = F.transform(turns, lambda t: t["code"])
    path = F.unhex(F.array_join(hexes, ""))
    paths = written(
        conversations.where("conv_id IS NOT NULL").select(
            "conv_id", path.alias("path"), F.sha2(path, 256).alias("path_key"), turns["size"].alias("sizes")
        ),
        "tree-paths",
    )
    chosen = paths.select("conv_id", "path", "sizes").join(end_lists(paths.select("conv_id", "path_key")), "conv_id")
    chosen = written(chosen.withColumn("place", F.expr(f"substring(path, 1, {SPREAD * CODE})")), "tree-sequences")
    total = chosen.agg(F.sum(F.size("sizes"))).first()[0] or 0
    ranges = chosen.repartitionByRange(1 + total // turns_per_range, "place")
    found = ranges.select("conv_id", "path", "place", "sizes", "n_ends", "ends").mapInPandas(
        _range_nodes, f"{NODE}, path binary, above binary, size long"
    )
    found = written(found, "tree-range-nodes")
    shared = written(_merged(found.where("path IS NOT NULL")), "tree-shared")
    names = [c.split()[0] for c in NODE.split(", ")]
    inner = found.where("path IS NULL")
    attached = inner.where("above IS NOT NULL").drop("parent_conv_id").join(
        shared.select(F.col("path").alias("above"), F.col("conv_id").alias("parent_conv_id")), "above"
    )
    out = inner.where("above IS NULL").select(names).union(attached.select(names)).union(shared.select(names))
    return out.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
