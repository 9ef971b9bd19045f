"""A prefix trie over conversations: which beginnings they share, and what sharing them saves.

Branches, retries and common system prompts make many conversations begin alike. Each shared beginning is a
node; a model that keeps its state there reads the shared turns once. The trie is built as a burst trie:

1. a conversation becomes its path, 24 bytes a turn: a digest of role and text, and the text's size. Equal
   conversations are one path from here on, however many there are,
2. all paths start in one container under the root. A container that holds too much bursts: its head becomes
   a node of its own, and its paths go to new containers by their next turn. Only oversized containers are
   read again, so there are as many rounds as turns that a container's worth of different paths share,
3. the remaining containers are dealt to tasks, sorted and swept: neighbours share their common beginning,
   so a stack as deep as a conversation is long yields every node with its totals,
4. the heads get their totals from the containers and heads below them.

Defined results: null roles and texts count as empty; turns without a number come first; turns of the same
number are ordered by their digests; conversations without turns end at the root; an empty table has no nodes.
A conversation's path has to fit into one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.session import cut_lineage, prepare

TURN_BYTES = 24                 # 16 of the digest, 8 of the text's size
CONTAINER_BYTES = 1 << 20       # of different paths that one container holds at most
IDS_IN_A_CHUNK = 10_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, path) of every conv_id in ``conversations``, from ``turns`` (conv_id, turn, role, text)."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(32))
    code = F.concat(digest, F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0"))
    coded = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", code.alias("code")).alias("step"))
    paths = coded.groupBy("conv_id").agg(F.unhex(F.array_join(F.array_sort(F.collect_list("step"))["code"], "")).alias("path"))
    return conversations.select("conv_id").distinct().join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """(path, n, conv_id, ends): how many conversations a path has, the smallest, and a digest of all their ids.

    The ids of a path are written in order, in chunks made where sorting puts them, so one task has to see only
    the chunks of a path that very many conversations share.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path, ids = batch["path"].to_pylist(), batch["conv_id"].to_pylist()
            cuts = [i for i in range(len(ids)) if i == 0 or path[i] != path[i - 1]]
            cuts = [j for a, b in zip(cuts, [*cuts[1:], len(ids)]) for j in range(a, b, IDS_IN_A_CHUNK)]
            spans = list(zip(cuts, [*cuts[1:], len(ids)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([path[a] for a, _ in spans], pa.binary()), pa.array([ids[a] for a, _ in spans], pa.int64()),
                 pa.array([b - a for a, b in spans], pa.int64()), pa.array([",".join(map(str, ids[a:b])) for a, b in spans], pa.string())],
                ["path", "conv_id", "n", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None

        def finished() -> pa.RecordBatch:
            path, first, n, sha = current
            return pa.RecordBatch.from_pylist([{"path": path, "n": n, "conv_id": first, "ends": sha.hexdigest()}], schema)

        schema = pa.schema([("path", pa.binary()), ("n", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.string())])
        for batch in batches:
            done = []
            for path, first, n, ids in zip(*(batch[name].to_pylist() for name in ("path", "conv_id", "n", "ids"))):
                if current and current[0] == path:
                    current[2] += n
                    current[3].update(b"," + ids.encode())
                else:
                    if current:
                        done.append(finished())
                    current = [path, first, n, hashlib.sha256(ids.encode())]
            yield from pa.Table.from_batches(done, schema).combine_chunks().to_batches()
        if current:
            yield finished()

    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    written = ordered.select("path", "conv_id").mapInArrow(chunks, "path binary, conv_id long, n long, ids string")
    return written.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(digest, "path binary, n long, conv_id long, ends string")


def _beginning(path: str, turns: Column | int) -> Column:
    length = F.lit(turns) if isinstance(turns, int) else turns
    return F.substring(F.col(path), F.lit(1), (length * TURN_BYTES).cast("int"))


def burst(paths: DataFrame, container_bytes: int = CONTAINER_BYTES) -> tuple[DataFrame | None, list[DataFrame]]:
    """(heads, containers): the heads of burst containers, and tables of paths with the ``depth`` at which their
    container stands and the ``parent_conv_id`` of its head's node."""
    depth, heads, containers = 0, None, []
    rows = paths.withColumn("parent_conv_id", F.lit(None).cast("long"))
    while True:
        here = F.octet_length("path") == depth * TURN_BYTES
        sizes = rows.groupBy(_beginning("path", depth).alias("head")).agg(
            F.count(F.lit(1)).alias("n_paths"), F.sum(F.octet_length("path").cast("long")).alias("bytes"), F.min("conv_id").alias("head_conv_id"),
            F.max("parent_conv_id").alias("parent_conv_id"), F.sum("n").alias("n_convs"), F.max(F.when(here, F.col("ends"))).alias("ends"))
        full = cut_lineage(sizes.where((F.col("bytes") > container_bytes) & (F.col("n_paths") > 1)), "heads")
        if full.isEmpty():
            return heads, [*containers, rows.withColumn("depth", F.lit(depth))]
        level = full.withColumn("depth", F.lit(depth).cast("long"))
        heads = level if heads is None else heads.unionByName(level)
        marked = rows.join(full.select("head", "head_conv_id"), _beginning("path", depth) == F.col("head"), "left").drop("head")
        marked = cut_lineage(marked, "containers")
        containers.append(marked.where("head_conv_id is null").drop("head_conv_id").withColumn("depth", F.lit(depth)))
        rows = marked.where(F.col("head_conv_id").isNotNull() & ~here).select("path", "n", "conv_id", "ends", F.col("head_conv_id").alias("parent_conv_id"))
        depth += 1


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes from sorted paths; the top node of each container has its path in ``top``.

    A node waits in its parent until that is finished, because only then is the parent's smallest conversation known.
    """
    schema = pa.schema([(name, pa.string() if name == "ends_sha256" else pa.int64()) for name in NODE_COLUMNS] + [("top", pa.binary())])
    stack: list[dict] = []              # open nodes, from the container's top down
    done: list[dict] = []
    last, parent = b"", None

    def close(turns: int) -> None:
        """Finish the open nodes deeper than ``turns``."""
        while stack and stack[-1]["depth"] > turns:
            node = stack.pop()
            children = node.pop("children")
            for child in children:
                child["parent_conv_id"] = node["conv_id"]
            done.extend(children)
            node["n_children"], node["n_leaves"] = len(children), node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node.pop("size")
            if not stack:
                done.append(node | {"parent_conv_id": parent, "top": last[:node["depth"] * TURN_BYTES]})
                continue
            above = stack[-1]
            above["children"].append(node)
            above["conv_id"] = node["conv_id"] if above["conv_id"] is None else min(above["conv_id"], node["conv_id"])
            for total in ("n_convs", "n_leaves", "saved_tokens"):
                above[total] += node[total]

    for batch in batches:
        for path, n, conv_id, ends, above, depth in zip(*(batch[name].to_pylist() for name in ("path", "n", "conv_id", "ends", "parent_conv_id", "depth"))):
            top = depth * TURN_BYTES
            if stack and stack[0]["depth"] == depth and last[:top] == path[:top]:
                same = top
                while same < len(last) and path[same:same + TURN_BYTES] == last[same:same + TURN_BYTES]:
                    same += TURN_BYTES
                close(same // TURN_BYTES)
            else:
                close(-1)
            last, parent = path, above
            for turns in range(stack[-1]["depth"] + 1 if stack else depth, len(path) // TURN_BYTES + 1):
                size = int.from_bytes(path[turns * TURN_BYTES - 8:turns * TURN_BYTES]) if turns else 0
                stack.append({"conv_id": None, "depth": turns, "n_convs": 0, "n_leaves": 0, "saved_tokens": 0, "ends_sha256": NO_ENDS, "size": size, "children": []})
            stack[-1] |= {"conv_id": conv_id, "n_convs": n, "ends_sha256": ends}
        yield from pa.Table.from_pylist(done, schema).combine_chunks().to_batches()
        done.clear()
    close(-1)
    yield from pa.Table.from_pylist(done, schema).combine_chunks().to_batches()


def conversation_trie(turns: DataFrame, conversations: DataFrame, container_bytes: int = CONTAINER_BYTES) -> DataFrame:
    """One row per node: conv_id (its smallest member), depth in turns, parent_conv_id, n_convs (conversations that
    begin with it), n_children, n_leaves, saved_tokens and ends_sha256.

    saved_tokens adds up, over the node and all below it, the bytes of its last text once for each member but the
    first: what need not be read again. ends_sha256 is a digest of the ids that end here, in order, with commas.
    ``turns`` has conv_id, turn, role and text; ``conversations`` has every conv_id, also those without turns.
    """
    prepare(turns.sparkSession)
    paths = cut_lineage(distinct_paths(cut_lineage(conversation_paths(turns, conversations), "paths")), "paths")
    heads, containers = burst(paths, container_bytes)
    rows = containers[0]
    for more in containers[1:]:
        rows = rows.unionByName(more)
    rows = rows.repartition("depth", F.substring("path", F.lit(1), F.col("depth") * TURN_BYTES)).sortWithinPartitions("depth", "path")
    nodes = rows.select("path", "n", "conv_id", "ends", "parent_conv_id", F.col("depth").cast("long").alias("depth")).mapInArrow(
        _sweep, ", ".join(f"{name} {'string' if name == 'ends_sha256' else 'long'}" for name in NODE_COLUMNS) + ", top binary")
    if heads is None:
        return nodes.select(*NODE_COLUMNS)

    nodes = cut_lineage(nodes, "nodes")
    size = F.coalesce(F.conv(F.hex(F.substring("head", -8, 8)), 16, 10).cast("long"), F.lit(0))
    below = nodes.where("top is not null").select("top", "depth", "n_leaves", "saved_tokens", (F.col("depth") - 1).alias("from")).unionByName(
        heads.select(F.col("head").alias("top"), "depth", F.lit(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * size).alias("saved_tokens"), F.col("depth").alias("from")))
    totals = below.withColumn("up", F.explode(F.sequence(F.lit(0).cast("long"), F.col("from")))).groupBy(_beginning("top", F.col("up")).alias("head")).agg(
        F.count_if(F.col("depth") == F.col("up") + 1).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    burst_nodes = heads.join(totals, "head").withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_ENDS))).withColumn("conv_id", F.col("head_conv_id"))
    return nodes.select(*NODE_COLUMNS).unionByName(burst_nodes.select(*NODE_COLUMNS))
