"""Connected components of a link table, as joins and groupings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtrail.llm.tables import stored


#: So many links (8 MB) fit into any task.
FEW_LINKS = 1 << 19


def components(links: DataFrame, finish_in_python: bool = True) -> DataFrame:
    """(id, component) for every id in links(a, b) but the smallest of its component, which
    names the component.

    Each pass hangs all neighbours of an id below its smallest neighbour, first the
    larger ones, then the smaller ones, until every id hangs below its component's
    smallest. Passes grow with the logarithm of the longest chain. One task ends the work
    when few links are left, since passes cost the same time however few there are; without
    `finish_in_python`, passes of DataFrame operations do all of it. Links of an id to itself
    and repeated links change nothing.
    """
    edges = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component")).where("id != component").distinct()
    edges, before = stored(edges, "links"), None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()) != before:
        if finish_in_python and now[0] <= FEW_LINKS:
            return stored(edges.coalesce(1).mapInArrow(_together, "id long, component long"), "links")
        before = now
        both = edges.unionByName(edges.select(F.col("component").alias("id"), F.col("id").alias("component")))
        least = both.groupBy("id").agg(F.least(F.min("component"), "id").alias("least"))
        larger = both.join(least, "id").where("component > id").select(F.col("component").alias("id"), F.col("least").alias("component"))
        least = larger.groupBy("id").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "id").where("component != least").select(F.col("component").alias("id"), F.col("least").alias("component"))
        edges = stored(least.withColumnRenamed("least", "component").unionByName(smaller).distinct(), "links")
    return edges


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components of all links of the task."""
    pairs = [np.stack([batch.column(c).to_numpy() for c in ("id", "component")]) for batch in batches]
    if not pairs:
        return
    ids, places = np.unique(np.concatenate(pairs, 1), return_inverse=True)
    group = groups(len(ids), *places.reshape(2, -1))
    hung = np.flatnonzero(group != np.arange(len(ids)))
    yield pa.RecordBatch.from_arrays([pa.array(ids[hung]), pa.array(ids[group[hung]])], ["id", "component"])


def groups(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each of n places, the smallest one that links between places x and y lead to."""
    group = np.arange(n)
    while (group[x] != group[y]).any():
        least = np.minimum(group[x], group[y])
        for end in (x, y):
            np.minimum.at(group, group[end], least)
        while (group != group[group]).any():
            group = group[group]
    return group
