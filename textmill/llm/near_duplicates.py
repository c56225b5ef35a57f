"""Join documents whose word shingles overlap by 3/4 or more, and keep one of each group.

The join is exact up to 64-bit hash collisions and runs in three readings of the texts:

1. each text's set size, set hash and parity sketch; equal sets become one class;
2. the rarest quarter of each set, in which similar sets always meet; classes that
   share one of these shingles are compared by sketch, which rules out most pairs
   but never a similar one;
3. the full sets of what is left, compared exactly within candidate clusters.  The
   sets of a large cluster first meet one of them and a few others; only those that
   this leaves unconnected are compared with all.

No pair list grows with the square of a group: each step passes on only as many
links as connect its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from textmill.llm.components import connected_components, stored
from textmill.llm.similar_sets import forest, parity_sketch, possible_links, prefixes, set_hashes, shingle_sets, similar_pairs
from textmill.llm.spans import HashTable, passes

#: Classes with one shingle that are compared by sketch at once; larger groups are joined and compared part by part.
GROUP = 2048
#: Sets that the exact step compares at once (twice as many where two blocks meet); larger clusters are compared block by block.
BLOCK = 512
#: Rows of document ids (below 100 MB) that are broadcast to the texts; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
#: Shingles, of which a quarter moves, per task of the shuffle that brings equal ones together.
TASK_SHINGLES = 3_000_000
#: Common shingles that are ranked last; this bounds what is broadcast, and any ranking finds all links.
COMMON = 1 << 17
#: Shingles counted at once to find common ones: those in at least COMMON_TEXTS texts and a thousandth of them.
COUNTED, COMMON_TEXTS = 1 << 22, 8


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set in short; the last text of a run also holds the shingles that are common in that run."""
    for batch in batches:
        counted, texts = [], 0
        for row, data, at in passes(batch.column(1)):
            sets, bounds = shingle_sets(data, at)
            sketches = [parity_sketch(sets[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            counted.append(sets)
            texts += len(at) - 1
            found, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            if row + len(at) - 1 == len(batch) or sum(map(len, counted)) > COUNTED:
                found, times = np.unique(np.concatenate(counted), return_counts=True)
                often = times >= max(COMMON_TEXTS, texts / 1000)
                found, times = found[often], times[often]
                counted, texts = [], 0
            ends = pa.array(np.append(np.zeros(len(at) - 1), len(found)), pa.int32())
            common = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["shingle", "n"]))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(at) - 1), pa.array(np.diff(bounds)), pa.array(set_hashes(sets, bounds).view(np.int64)), pa.array(sketches, pa.binary()), common], ["doc_id", "n_shingles", "class", "sketch", "common"])


def _first_shingles(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """The first quarter of each text's set, with `common` shingles (most common first) ranked last: columns class, shingle."""
    ranked = texts.sparkSession.sparkContext.broadcast(common)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = HashTable(len(ranked.value) + 1)
        ranks.put(ranked.value, np.arange(len(ranked.value), 0, -1))
        seen = HashTable(1 << 17, np.int8)  # equal sets of one task sign once
        for batch in batches:
            for _, data, at in passes(batch.column(0)):
                sets, bounds = shingle_sets(data, at)
                hashes, first = np.unique(set_hashes(sets, bounds), return_index=True)
                new = (hashes != 0) & (seen.get(np.maximum(hashes, np.uint64(1)), 0) == 0)
                if seen.size + new.sum() > seen.capacity:
                    seen.clear()
                if new.sum() <= seen.capacity:
                    seen.put(hashes[new], np.ones(new.sum(), np.int8))
                chosen = first[new]
                counts = np.diff(bounds)[chosen]
                where = np.arange(counts.sum()) + np.repeat(bounds[chosen] - (np.cumsum(counts) - counts), counts)
                found, owner = prefixes(sets[where], np.concatenate([[0], np.cumsum(counts)]), ranks)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[new][owner].view(np.int64)), pa.array(found.view(np.int64))], ["class", "shingle"])

    return texts.select("text").mapInArrow(sign, "class long, shingle long")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of shingle and class, the distinct texts (by class) of each shingle that several have: columns docs, whole."""
    kept_keys, kept_docs = np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = False  # whether earlier texts of the first kept shingle are already passed on

    def groups(keys: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, np.int64)
        sizes = np.diff(cuts)
        several, whole = sizes > 1, sizes <= GROUP
        whole[:1] &= not cut
        inside = np.repeat(several, sizes)
        members = docs[inside]
        bounds = np.concatenate([[0], np.cumsum(sizes[several])])
        order = np.lexsort((members, np.repeat(np.arange(several.sum()), sizes[several])))
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(members[order])), pa.array(whole[several])], ["docs", "whole"])

    for batch in batches:
        keys = np.concatenate([kept_keys, batch.column(0).to_numpy()])
        docs = np.concatenate([kept_docs, batch.column(1).to_numpy()])
        new = np.append(True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1]))[: len(keys)]  # copies in several tasks
        keys, docs = keys[new], docs[new]
        last = int(np.searchsorted(keys, keys[-1]))
        if len(keys) - last > GROUP:  # a very common shingle: chain its texts in parts that overlap by one
            yield groups(keys[:last], docs[:last])
            yield pa.RecordBatch.from_arrays([pa.array([docs[last:].tolist()], pa.list_(pa.int64())), pa.array([False])], ["docs", "whole"])
            kept_keys, kept_docs, cut = keys[-1:], docs[-1:], True
        else:
            yield groups(keys[:last], docs[:last])
            kept_keys, kept_docs, cut = keys[last:], docs[last:], cut and last == 0
    yield groups(kept_keys, kept_docs)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of group, links that connect all sets of each group which may be similar."""
    kept: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
        groups = table["group"].to_numpy()
        last = int(np.flatnonzero(groups != groups[-1])[-1]) + 1 if groups[0] != groups[-1] else 0
        kept = table.slice(last)
        yield _candidate_links(table.slice(0, last))
    if kept is not None:
        yield _candidate_links(kept)


def _candidate_links(table: pa.Table) -> pa.RecordBatch:
    groups, classes, sizes = (table[x].to_numpy() for x in ("group", "class", "n_shingles"))
    sketches = table["sketch"].to_pylist()
    cuts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]])) if len(groups) else np.zeros(1, np.int64)
    links = [np.zeros((0, 2), np.int64)]
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        own, first = np.unique(classes[a:b], return_index=True)
        if len(own) > 1:
            links.append(own[forest(len(own), possible_links(sizes[a + first], [sketches[a + k] for k in first.tolist()]))])
    return pa.RecordBatch.from_arrays([*map(pa.array, np.concatenate(links).T)], ["a", "b"])


def _meetings(members: DataFrame, size: int) -> DataFrame:
    """`members` (with columns class, cluster, settled) and the cells that each takes part in: column cells.

    Any two members of a cluster share a cell, unless both are settled.  A cell
    has about 2 * `size` members at most.  Clusters of settled members only are left out.
    """
    blocks = lambda which: F.ceil(F.count_if(which) / size).cast("int")
    sizes = members.groupBy("cluster").agg(blocks(~F.col("settled")).alias("open"), blocks(F.col("settled")).alias("rest")).filter("open > 0")
    place = lambda count: F.pmod(F.xxhash64("class"), F.greatest(count, F.lit(1))).cast("int")
    own = F.when(F.col("settled"), F.col("open") + place(F.col("rest"))).otherwise(place(F.col("open")))
    met = F.sequence(F.lit(0), F.col("open") - 1 + F.when(F.col("settled"), 0).otherwise(F.col("rest")))
    cells = F.transform(met, lambda other: F.xxhash64("cluster", F.least("own", other), F.greatest("own", other)))
    return members.join(sizes, "cluster").withColumn("own", own).select(*members.columns, cells.alias("cells"))


def _large_groups(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """Groups (columns group, class) in which the classes of large groups meet all those of similar size.

    Large groups mostly overlap, so those with common classes are taken together.
    """
    chained = connected_components(groups.select(F.col("docs")[0].alias("a"), F.explode("docs").alias("b"))).withColumnRenamed("node", "class")
    # Similar sets have at most 4/3 of each other's elements, so they are in one step of 1.4 or in adjacent ones.
    step = F.floor(F.log("n_shingles") / F.log(F.lit(1.4)))
    sized = chained.join(classes.select("class", "n_shingles"), "class").withColumn("step", F.explode(F.array(step, step + 1)))
    members = sized.select("class", F.xxhash64("component", "step").alias("cluster"), F.lit(False).alias("settled"))
    return _meetings(members, GROUP // 2).select(F.explode("cells").alias("group"), "class")


def _exact_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the similar sets of one cell."""
    classes = rows["class"].to_numpy()
    pairs = forest(len(rows), similar_pairs([np.frombuffer(x, np.uint64) for x in rows["elements"]]))
    return pd.DataFrame({"a": classes[pairs[:, 0]], "b": classes[pairs[:, 1]]})


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole set of each text that stands for its class."""
    for batch in batches:
        for row, data, at in passes(batch.column("text")):
            sets, bounds = shingle_sets(data, at)
            rows = batch.slice(row, len(at) - 1)
            right = np.flatnonzero(set_hashes(sets, bounds).view(np.int64) == rows.column("class").to_numpy())
            blobs = pa.array([sets[bounds[k] : bounds[k + 1]].tobytes() for k in right.tolist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(rows.column(x).take(pa.array(right)) for x in ("class", "cells")), blobs], ["class", "cells", "elements"])


def _similar_links(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Links that connect the similar sets of each cell, given the text (doc_id) that stands for each class and the class's cells."""
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    elements = texts.join(members, "doc_id").select("class", "cells", "text").mapInArrow(_elements, "class long, cells array<long>, elements binary")
    met = elements.dropDuplicates(["class"]).select("class", F.explode("cells").alias("cell"), "elements")
    return met.groupBy("cell").applyInPandas(_exact_links, "a long, b long")


def _similar_classes(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Connected components (columns node, component) of the similar sets within clusters (columns doc_id, class, cluster).

    A cluster is named by its smallest class.
    """
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # Each set meets those of its block, and the class that names the cluster meets all.
    own = F.array(F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    met = F.when(F.col("class") == F.col("cluster"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own)
    cells = F.transform(met, lambda block: F.xxhash64("cluster", block))
    members = stored(clusters.join(sizes, "cluster").select("doc_id", "class", "cluster", "blocks", cells.alias("cells")), "clusters")
    components = connected_components(_similar_links(texts, members.select("doc_id", "class", "cells")))
    large = members.filter("blocks > 1").select("doc_id", "class", "cluster")
    if large.isEmpty():
        return components
    # What is connected with that class need not meet again; all others meet the whole cluster.
    settled = F.coalesce(F.col("component") == F.col("cluster"), F.col("class") == F.col("cluster"))
    left = stored(_meetings(large.join(components.withColumnRenamed("node", "class"), "class", "left").select("doc_id", "class", "cluster", settled.alias("settled")), BLOCK), "clusters")
    if left.isEmpty():
        return components
    return connected_components(components.select("node", "component").union(_similar_links(texts, left.select("doc_id", "class", "cells"))).toDF("a", "b"))


def _grouped(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles, class, component_id, chosen.

    Of each component one class is chosen, among those that hold its smallest id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(texts.mapInArrow(_describe, "doc_id long, n_shingles long, class long, sketch binary, common array<struct<shingle: long, n: long>>"), "sets")
    known = described.filter("n_shingles > 0 and doc_id is not null")
    classes = stored(known.groupBy("class").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "classes")
    total = known.agg(F.sum("n_shingles")).first()[0] or 0

    common = described.select(F.inline("common")).groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(COMMON).toArrow()
    signed = _first_shingles(texts.filter("doc_id is not null"), common["shingle"].to_numpy().view(np.uint64))
    tasks = max(1, -(-total // TASK_SHINGLES))
    shared = signed.select("shingle", "class").repartition(tasks, "shingle").sortWithinPartitions("shingle", "class").mapInArrow(_shared, "docs array<long>, whole boolean")
    groups = stored(shared.distinct(), "groups")

    members = groups.filter("whole").select(F.xxhash64("docs").alias("group"), F.explode("docs").alias("class"))
    large = groups.filter("not whole")
    if not large.isEmpty():
        members = members.union(_large_groups(large, classes))
    ordered = members.join(classes.select("class", "n_shingles", "sketch"), "class").select("group", "class", "n_shingles", "sketch").repartition("group").sortWithinPartitions("group")
    clusters = connected_components(ordered.mapInArrow(_candidates, "a long, b long")).withColumnsRenamed({"node": "class", "component": "cluster"})
    components = _similar_classes(texts, clusters.join(classes.select(F.col("first").alias("doc_id"), "class"), "class")).withColumnRenamed("node", "class")

    first = classes.select("class", "first").join(components, "class", "left").withColumn("component", F.coalesce("component", "class"))
    lowest = first.groupBy("component").agg(F.min(F.struct("first", "class")).alias("lowest"))
    named = first.join(lowest, "component").select("class", F.col("lowest.first").alias("component_id"), (F.col("class") == F.col("lowest.class")).alias("chosen"))
    joined = described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class")).alias("class")).join(named, "class", "left")
    return joined.select("doc_id", "n_shingles", "class", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"), "chosen")


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles, component_id (the smallest id that links lead to).

    A null or blank text has no shingles and no links.  Rows that repeat an id
    are each judged by their own text.  A row without an id links to nothing and
    has no component.
    """
    return _grouped(docs).select("doc_id", "n_shingles", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate group, named by its smallest doc_id."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _with_class(docs: DataFrame) -> DataFrame:
    """Columns row (all of `docs`), doc_id, class (0 for a text without words)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in passes(batch.column(2)):
                classes = set_hashes(*shingle_sets(data, at)).view(np.int64)
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(row, len(at) - 1) for k in (0, 1)), pa.array(classes)], ["row", "doc_id", "class"])

    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(add, StructType([*rows.schema.fields[:2], StructField("class", LongType())]))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: one with the group's smallest id.

    Rows that repeat an id are each judged by their own text.  Rows without an
    id or words all stay.
    """
    grouped = _grouped(docs).filter("doc_id is not null")
    worded = F.col("n_shingles") > 0
    stays = ~worded | (F.col("chosen") & (F.col("doc_id") == F.col("component_id")))
    ids = grouped.groupBy("doc_id").agg(F.count("*").alias("n"), F.max(worded).alias("worded"), F.max(stays).alias("stays"))
    judged = stored(ids.filter("not stays or (n > 1 and worded)").select("doc_id", "stays"), "duplicates")
    sizes = judged.agg(F.count("*"), F.count_if("stays")).first()
    if sizes[0] <= BROADCAST_ROWS:
        judged = F.broadcast(judged)
    kept = docs.join(judged, "doc_id", "left_anti")
    if not sizes[1]:
        return kept
    # Ids of several rows of which some stay: only their texts tell which.
    several = _with_class(docs.join(judged.filter("stays"), "doc_id", "left_semi"))
    chosen = grouped.filter(worded & stays).select("doc_id", "class").distinct()
    one = several.join(chosen, ["doc_id", "class"], "left_semi").dropDuplicates(["doc_id", "class"])
    return kept.select(docs.columns).union(several.filter("class = 0").select("row.*")).union(one.select("row.*"))
