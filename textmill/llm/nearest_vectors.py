"""Nearest vectors by cosine, found with multiprobe p-stable hashing and ranked exactly.

Vectors are scaled to length 1 and cut into cells along random directions, in
several tables.  A query visits its own cell and then those next to it in the
order in which they are likeliest to hold its neighbours.  All it meets there is
compared exactly.  With the defaults over 95 % of the true five nearest are met
even where they are hardly nearer than the rest, as among random vectors in 64
dimensions; where neighbours are clearly near, nearly all.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.llm.components import stored
from textmill.llm.spans import HashTable, mix

TABLES, DIRECTIONS, WIDTH, PROBES = 8, 10, 2.8, 80
#: Vectors that one task compares with its queries; a cell with more is shared out.
PART = 50_000


@lru_cache(4)
def probe_order(directions: int, count: int) -> list[tuple[int, ...]]:
    """Which cell borders to cross, likeliest neighbours first.

    Borders are named by their rank among the query's 2 x `directions` distances;
    a set's estimated badness is the sum of its members' expected squared
    distances.  Crossing both borders of one direction is no cell.
    """
    rank = np.arange(1, 2 * directions + 1)
    high = 2 * directions + 1 - rank
    scale = 4 * (directions + 1) * (directions + 2)
    expected = np.where(rank <= directions, rank * (rank + 1) / scale, 1 - high / (directions + 1) + high * (high + 1) / scale)
    found, heap = [()], [(expected[0], (0,))]
    while heap and len(found) < count:
        badness, crossed = heapq.heappop(heap)
        if all(2 * directions - 1 - x not in crossed for x in crossed):
            found.append(crossed)
        last = crossed[-1]
        if last + 1 < 2 * directions:
            heapq.heappush(heap, (badness - expected[last] + expected[last + 1], (*crossed[:-1], last + 1)))
            heapq.heappush(heap, (badness + expected[last + 1], (*crossed, last + 1)))
    return found


def cells(vectors: np.ndarray, probes: int) -> np.ndarray:
    """Keys of the cells that each vector visits in all tables: (vectors, TABLES x probes); the first probe is its own cell."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    random, rows = np.random.default_rng(7), np.arange(len(unit))
    out = []
    for table in range(TABLES):
        at = (unit @ random.normal(size=(unit.shape[1], DIRECTIONS))) / WIDTH + random.uniform(0, 1, DIRECTIONS)
        own = np.floor(at).astype(np.int64)
        nearest = np.argsort(np.concatenate([at - own, 1 - at + own], 1), 1)
        weights = mix(np.arange(1, DIRECTIONS + 1, dtype=np.uint64) + np.uint64(100 * table))
        for crossed in probe_order(DIRECTIONS, probes):
            cell = own.copy()
            for border in nearest[:, list(crossed)].T:
                cell[rows, border % DIRECTIONS] += np.where(border < DIRECTIONS, -1, 1)
            out.append(np.maximum(mix((cell.astype(np.uint64) * weights).sum(1, dtype=np.uint64)), np.uint64(1)))
    return np.stack(out, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Positions of each query's `count` best distinct candidates, each at its best score."""
    order = np.lexsort((-score, vec, query))
    same = np.zeros(len(order), bool)
    same[1:] = (query[order][1:] == query[order][:-1]) & (vec[order][1:] == vec[order][:-1])
    order = order[~same]
    order = order[np.lexsort((vec[order], -score[order], query[order]))]
    starts = np.flatnonzero(np.append(True, query[order][1:] != query[order][:-1])) if len(order) else np.zeros(0, np.int64)
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < count]


def _compare(count: int):
    """Compare the queries and vectors that meet in one part, cell by cell."""

    def compare(points: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not points.num_rows or not queries.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        points, queries = points.combine_chunks(), queries.combine_chunks()
        ids, cell = points["vec_id"].to_numpy(), points["cell"].to_numpy()
        order = np.lexsort((ids, cell))
        ids, cell, vectors = ids[order], cell[order], _matrix(points["embedding"].chunk(0))[order]
        wanted = queries["cells"].chunk(0)
        asking, asked = np.repeat(np.arange(queries.num_rows), wanted.value_lengths().to_numpy()), wanted.flatten().to_numpy()
        by_cell = np.argsort(asked, kind="stable")
        asking, asked = asking[by_cell], asked[by_cell]
        query_ids, query_vectors = queries["asking_id"].to_numpy(), _matrix(queries["asking"].chunk(0)).astype(np.float64)
        query_norms = np.linalg.norm(query_vectors, axis=1)
        kept = [np.zeros((3, 0))]
        found_query, found_vec, found_score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        cuts = np.flatnonzero(np.append(True, asked[1:] != asked[:-1]))
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(asked)], strict=True):
            low, high = np.searchsorted(cell, [asked[a], asked[a] + 1]) if asked[a] < np.iinfo(np.int64).max else (np.searchsorted(cell, asked[a]), len(cell))
            if low == high:
                continue
            block = vectors[low:high].astype(np.float64)
            norms = np.linalg.norm(block, axis=1)
            each = np.flatnonzero(np.append(True, ids[low + 1 : high] != ids[low : high - 1]))  # where each id's rows begin
            for at in range(a, b, 256):
                who = asking[at : min(b, at + 256)]
                near = query_vectors[who] @ block.T / norms / query_norms[who][:, None]
                near[query_ids[who][:, None] == ids[low:high]] = -np.inf
                # Matrix products round by position, so what could be among the best is measured again one by one.
                by_id = near if len(each) == high - low else np.maximum.reduceat(near, each, 1)
                least = np.partition(by_id, -count, 1)[:, -count] if len(each) > count else np.full(len(who), -2.0)
                q, p = np.nonzero(near >= np.maximum(least - 1e-9, -2)[:, None])
                score = np.einsum("ij,ij->i", query_vectors[who[q]], block[p]) / (query_norms[who[q]] * norms[p])
                kept.append(np.stack([who[q], low + p, score]))
            if sum(x.shape[1] for x in kept) > 1_000_000:
                q, p, score = np.concatenate(kept, 1)
                kept = [np.stack([q, p, score])[:, best(q, ids[p.astype(np.int64)], score, count)]]
        q, p, found_score = np.concatenate(kept, 1)
        found_query, found_vec = query_ids[q.astype(np.int64)], ids[p.astype(np.int64)]
        top = best(found_query, found_vec, found_score, count)
        return pa.table([found_query[top], found_vec[top], found_score[top]], names)

    return compare


def _meet(points: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The `count` best candidates that each query meets in each part."""
    queries = queries.toDF("part", "cells", "asking_id", "asking")  # both sides come from one table
    return points.groupBy("part").cogroup(queries.groupBy("part")).applyInArrow(_compare(count), "query_id long, vec_id long, score double")


def nearest_vectors(vectors: DataFrame, is_query: str, count: int = 5) -> DataFrame:
    """For each row of `vectors` (vec_id, embedding) that meets the SQL condition `is_query`, its nearest others.

    Columns query_id, rank (from 1), vec_id, score (cosine); ties go to the
    smaller vec_id, and an id that several rows hold counts once, by its nearest
    row.  Rows without an id, with a null, zero or non-finite vector, or of
    another length than the longest take no part.  A query that meets fewer than
    `count` others is compared with all vectors.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter("vec_id is not null")
    size = rows.agg(F.max(F.size("embedding"))).first()[0]
    rows = rows.filter((F.size("embedding") == F.lit(size)) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
    total = rows.count()
    parts = max(1, -(-total * TABLES // PART))
    kind = rows.schema["embedding"].dataType.simpleString()

    def own_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = cells(_matrix(batch.column(1)), 1)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64))], ["cell"])

    # A cell that holds more than a part's share of vectors: at most one for every PART of them in a table.
    full = rows.mapInArrow(own_cells, "cell long").groupBy("cell").agg(F.count("*").alias("n")).filter(F.col("n") > PART).toArrow()
    shares = spark.sparkContext.broadcast((full["cell"].to_numpy().view(np.uint64), -(-full["n"].to_numpy() // PART)))

    def split(keys: np.ndarray) -> np.ndarray:
        table = HashTable(len(shares.value[0]) + 1, np.int64)
        table.put(*shares.value)
        return table.get(keys, 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = cells(_matrix(batch.column(1)), 1).ravel()
            row = np.repeat(np.arange(batch.num_rows), TABLES)
            ids = mix(batch.column(0).to_numpy()[row].view(np.uint64))
            keys = mix(keys + ids % split(keys).astype(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array((keys % np.uint64(parts)).astype(np.int64)), pa.array((keys >> np.uint64(1)).astype(np.int64)), *(x.take(pa.array(row)) for x in batch.columns)], ["part", "cell", "vec_id", "embedding"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 1000) for at in range(0, whole.num_rows, 1000)):
                keys = cells(_matrix(batch.column(1)), PROBES)
                row = np.repeat(np.arange(len(keys)), keys.shape[1])
                copies = split(keys.ravel())
                share = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                keys, row = mix(np.repeat(keys.ravel(), copies) + share.astype(np.uint64)), np.repeat(row, copies)
                part = (keys % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((part, row))
                keys, row, part = keys[order], row[order], part[order]
                first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (part[1:] != part[:-1])]))
                visited = pa.ListArray.from_arrays(pa.array(np.append(first, len(keys)), pa.int32()), pa.array((keys >> np.uint64(1)).astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(part[first]), visited, *(x.take(pa.array(row[first])) for x in batch.columns)], ["part", "cells", "vec_id", "embedding"])

    asked = rows.filter(is_query)
    columns = f"vec_id long, embedding {kind}"
    met = stored(_meet(rows.mapInArrow(place, f"part long, cell long, {columns}"), asked.mapInArrow(visit, f"part long, cells array<long>, {columns}"), count), "met")

    enough = met.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).filter(F.col("n") >= count).select(F.col("query_id").alias("vec_id"))
    lacking, blocks = asked.join(enough, "vec_id", "left_anti"), max(1, -(-total // PART))
    everywhere = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("part"), F.lit(0).cast("long").alias("cell"), "vec_id", "embedding")
    rest = _meet(everywhere, lacking.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("part"), F.array(F.lit(0).cast("long")).alias("cells"), "vec_id", "embedding"), count)

    found = met.union(rest).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id % 50 = 0")
