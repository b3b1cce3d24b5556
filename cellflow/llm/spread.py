"""Group work that holds when one key, bucket or group of copies has a large part of all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.sources.catalog import drop_staged, staged

#: Rows of one key are spread over so many tasks.
SALTS = 64


def attached(rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "left") -> DataFrame:
    """Join ``rows`` with ``table``, which has one row per key, also when one key has most of the rows.

    The rows of a key are spread over salts by the hash of ``spread_by``, and the table's row is repeated
    for each salt that has rows, so no task gathers all rows of a key.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    places = salted.where(F.col(key).isNotNull()).select(key, "_salt").distinct()
    return salted.join(places.join(table, key), [key, "_salt"], how).drop("_salt")


def components(links: DataFrame, label: str) -> DataFrame:
    """Connected components of a graph: one row (id, root) for each end of a link, root the smallest id.

    ``links`` has the columns a and b. In turns every node hands its smallest neighbour to its larger
    and to its smaller neighbours, which at last leaves a star around each component's smallest node.
    Every turn is written to the shared folder, so lost executors cost one turn at most. The links of a node
    are spread over salts whenever they are joined, so the centre of a star is no task's burden.
    """
    spark = links.sparkSession
    edges = staged(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), label)
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = attached(both, least, "a", "b", "inner").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = large.where("a <> b")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = attached(large, least, "a", "b", "inner").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        last, edges = edges, staged(spark, small.select("e.a", "e.b").where("a <> b").distinct(), label)
        drop_staged(last)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


#: A group with more rows is compared in blocks of about so many. If all rows of two blocks are alike, a task
#: holds two million pairs, some 200 MB.
BLOCK_ROWS = 1024


def in_blocks(rows: DataFrame, group: str, spread_by: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Prepare the comparison of all rows of a group with each other, also of groups that fit no task.

    A large group is cut into blocks, and each pair of blocks becomes a run of its own. The column
    ``run`` numbers the runs, ``block`` is the row's block, and ``across`` marks runs of two blocks. These
    compare only rows of different blocks, the others all their rows: ``pairs_once`` keeps those.
    """
    large = rows.groupBy(group).count().where(F.col("count") > block_rows).select(group, F.ceil(F.col("count") / block_rows).cast("int").alias("_blocks"))
    # There are few large groups, so they are repeated for every salt, and the rows of one are joined in many tasks.
    large = large.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    cut = salted.join(large, [group, "_salt"], "left").drop("_salt").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    cut = cut.withColumn("block", F.pmod(F.xxhash64(spread_by), F.col("_blocks")).cast("int"))
    other = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    other = other.withColumn("across", F.col("block") != F.col("_other"))
    return other.withColumn("run", F.xxhash64(group, F.least("block", "_other"), F.greatest("block", "_other"))).drop("_blocks", "_other")


def pairs_once(i: np.ndarray, j: np.ndarray, run: pa.Table) -> np.ndarray:
    """Which pairs of rows belong to this run."""
    if not pc.any(run.column("across")).as_py():
        return np.ones(len(i), dtype=bool)
    block = run.column("block").to_numpy()
    return block[i] != block[j]


def map_runs(rows: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch | None], schema: str, least_rows: int = 2, partitions: int | None = None) -> DataFrame:
    """Apply ``compare`` to the rows of each run that has at least ``least_rows``, one run at a time.

    ``partitions`` is the number of tasks, by default that of the session's shuffles.
    """

    def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            run = batch.column("run").to_numpy()
            if run[0] == run[-1] and held and held[-1].column("run")[-1].as_py() == run[0]:
                held.append(batch)
                continue
            last = int(np.flatnonzero(run != run[-1])[-1]) + 1 if run[0] != run[-1] else 0
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        if held:
            yield pa.Table.from_batches(held)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches):
            run = table.column("run").to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1]))) if len(run) else np.zeros(0, int)
            sizes = np.diff(np.append(starts, len(run)))
            full = sizes >= least_rows
            for start, size in zip(starts[full].tolist(), sizes[full].tolist()):
                found = compare(table.slice(start, size))
                if found is not None and len(found):
                    yield found

    dealt = rows.repartition("run") if partitions is None else rows.repartition(partitions, "run")
    return dealt.sortWithinPartitions("run").mapInArrow(compared, schema)


def local_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For n nodes and links i-j: the smallest node of each node's component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
