"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Nodes with more than one in so many of all edges are joined by broadcast; there are at most twice as many.
HUBS = 1000
#: One task draws together about so many edges at a time.
TASK_EDGES = 1 << 20


def smallest_ends(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The edges (u, v) drawn together: every node but the smallest of its component, and that smallest node."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = ends[: len(u)], ends[len(u) :]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    leaves = root != np.arange(len(nodes))
    return nodes[leaves], nodes[root[leaves]]


def drawn_together(pairs: DataFrame, task_edges: int) -> DataFrame:
    """``pairs`` (u, v) with the edges that one task holds drawn together: the components stay the same."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                rows += batch.num_rows
            if rows and (batch is None or rows >= task_edges):
                ends = smallest_ends(*(np.concatenate([h[c].to_numpy() for h in held]) for c in "uv"))
                yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["u", "v"])
                held, rows = [], 0

    return pairs.mapInArrow(run, "u long, v long")


def connected_components(
    spark: SparkSession, edges: DataFrame, folder: str, task_edges: int = TASK_EDGES
) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every end of the ``edges`` (columns a, b).

    Edges are drawn together into stars around the smallest node of each component: each round links
    the larger neighbours of a node, then the smaller ones, to its smallest neighbour. Before each
    round, tasks draw together ``task_edges`` edges each, which finishes a graph that has fewer. The
    rounds grow with the logarithm of the graph's size. Each writes its edges under ``folder`` in shared storage,
    so a lost executor never sends the job back to an earlier round. The edges of a node with very many
    stay where they are read: only its smallest neighbour is sent to them."""

    def step(pairs: DataFrame, larger: bool, often: int) -> DataFrame:
        """Of ``pairs`` (u, v) link v, or u itself, to the smallest neighbour of u."""
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count("*").alias("edges"))
        hubs = F.broadcast(least.where(F.col("edges") > often).select("u", F.col("m").alias("hub_m")))
        least = least.select("u", "m")
        met = pairs.join(hubs, "u", "left")
        linked = met.where("hub_m is null").drop("hub_m").join(least, "u").union(met.where("hub_m is not null"))
        if larger:
            return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return linked.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)

    def finished(pairs: DataFrame) -> bool:
        """Whether no node has two smaller neighbours, or both smaller and larger ones."""
        upper = F.struct(F.col("u").alias("node"), F.lit(1).alias("up"))
        ends = F.explode(F.array(upper, F.struct(F.col("v").alias("node"), F.lit(0).alias("up"))))
        nodes = pairs.select(ends.alias("end")).groupBy("end.node")
        nodes = nodes.agg(F.sum("end.up").alias("up"), F.count("*").alias("n"))
        return nodes.where("up > 0 and n > 1").isEmpty()

    def written(pairs: DataFrame, name: str) -> DataFrame:
        pairs.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    larger_first = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    current, rounds = edges.where("a != b").select(*larger_first).distinct(), 0
    while True:
        current = written(current, f"edges={rounds}")
        count = current.count()
        tasks = 1 + count // task_edges
        current = written(drawn_together(current.coalesce(tasks), task_edges), f"round={rounds}")
        if tasks == 1 or finished(current):
            break
        rounds += 1
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        often = max(HUBS, count // HUBS)
        current = step(step(both, True, often).distinct(), False, often).distinct()
    leaves = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return leaves.union(current.select("v", "v")).distinct()
