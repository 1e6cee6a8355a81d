"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are sorted by their grid cells on the leading principal axes and cut into blocks.
Two vectors with a cosine above the threshold lie within a known distance of each other, so
pairs of blocks, and within them pairs of intervals, that are further apart are skipped.
Equal vectors are one from the start.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtrail.llm.components import components, groups
from dimtrail.llm.tables import stored

LEAST_COSINE = 0.98
#: Distance of unit vectors with that cosine, and a little for rounding.
EPSILON = float(np.sqrt(2 - 2 * LEAST_COSINE)) + 1e-6
#: Vectors in a block, and in the smallest interval.
BLOCK_ROWS, LEAF_ROWS = 1024, 128
#: Leading axes for the order, fitted on at most this many vectors; any axes give right results.
AXES, SAMPLE_ROWS = 6, 10_000
#: Axes whose grid cells bring blocks together; the other axes are compared after that.
GRID_AXES = 3

_BLOCKS = "block long, label int, dims int, low array<double>, high array<double>, ids array<long>, copies array<long>, vectors binary, places binary"


def _unit(vectors: pa.Array, dims: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    rows /= np.abs(rows).max(1, keepdims=True)  # squares of tiny or huge numbers would vanish or overflow
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def principal_axes(classes: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the leading axes of a sample of the vectors."""
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("dims", "embedding").toArrow()
    found = {}
    for dims in set(sample.column("dims").to_pylist()):
        rows = _unit(pa.chunked_array(sample.filter(pc.field("dims") == dims).column("embedding")).combine_chunks(), dims)
        found[dims] = np.linalg.eigh(np.cov(rows.T).reshape(dims, dims) if len(rows) > 1 else np.eye(dims))[1][:, ::-1][:, :AXES]
    return found


def _in_cells(boxes: DataFrame, beyond: int) -> DataFrame:
    """A row for each grid cell on the first axes that a box reaches into, or up to `beyond`
    cells further. Unit vectors leave each axis only about ten cells."""
    for axis in range(GRID_AXES):
        low, high = (f"cast(floor(coalesce(try_element_at({end}, {axis + 1}), 0D) / {EPSILON}) as int)" for end in ("low", "high"))
        boxes = boxes.withColumn(f"cell_{axis}", F.explode(F.expr(f"sequence({low} - {beyond}, {high} + {beyond})")))
    return boxes


def _links(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, same: bool) -> Iterator[tuple[int, int, np.ndarray]]:
    """Join two sequences of unit vectors: halve the intervals and skip those too far apart."""
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        if same and m <= i:
            continue  # the mirror image is done
        gap = np.maximum(0, np.maximum(at_a[i:j].min(0) - at_b[k:m].max(0), at_b[k:m].min(0) - at_a[i:j].max(0)))
        if (gap**2).sum() > EPSILON**2:
            continue
        if j - i <= LEAF_ROWS and m - k <= LEAF_ROWS:
            hits = a[i:j] @ b[k:m].T >= LEAST_COSINE
            if same:
                hits &= np.arange(i, j)[:, None] < np.arange(k, m)
            yield i, k, hits
            continue
        left = [(i, j)] if j - i <= LEAF_ROWS else [(i, (i + j) // 2), ((i + j) // 2, j)]
        right = [(k, m)] if m - k <= LEAF_ROWS else [(k, (k + m) // 2), ((k + m) // 2, m)]
        todo += [(*x, *y) for x in left for y in right]


def near_duplicates(embeddings: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of embeddings(vec_id, embedding, label).

    Vectors of one label are linked from a cosine of 0.98. n_links counts the vectors linked
    to this one, component_id is the smallest vec_id reachable, and that vector is kept.
    Without a label, without a length, or with a component that is NULL or not finite, a
    vector is linked with nothing, as are vectors of different lengths with each other. Each
    row counts as a vector; other columns are ignored.
    """
    usable = "label is not null and exists(embedding, x -> x != 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = embeddings.select("vec_id", "embedding", F.col("label").cast("int").alias("label"))
    valid = rows.where(usable)
    classes = stored(valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn("dims", F.size("embedding")), "vector_classes")
    axes = principal_axes(classes)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for dims in set(whole.column("dims").to_pylist()):
                batch = whole.filter(pc.field("dims") == dims)
                axis = axes.get(dims, np.eye(dims)[:, :AXES])
                place = _unit(batch.column("embedding"), dims) @ axis
                cells = np.floor(place / EPSILON).astype(np.int32)
                listed = lambda x: pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.reshape(-1))
                yield pa.RecordBatch.from_arrays([*batch.columns, listed(place), listed(cells)], [*batch.schema.names, "place", "cell"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = np.stack([batch.column("label").to_numpy(), batch.column("dims").to_numpy()], 1)
            heads = np.flatnonzero(np.append(True, (group[1:] != group[:-1]).any(1))) if len(group) else []
            for start, stop in zip(heads, [*heads[1:], len(group)], strict=True):
                for at in range(start, stop, BLOCK_ROWS):
                    part = batch.slice(at, min(BLOCK_ROWS, stop - at))
                    dims = int(group[at, 1])
                    places = part.column("place").flatten().to_numpy().reshape(part.num_rows, -1)
                    yield pa.RecordBatch.from_pylist([{
                        "block": secrets.randbits(63), "label": int(group[at, 0]), "dims": dims, "low": places.min(0).tolist(), "high": places.max(0).tolist(),
                        "ids": part.column("id").to_pylist(), "copies": part.column("copies").to_pylist(),
                        "vectors": _unit(part.column("embedding"), dims).tobytes(), "places": places.tobytes(),
                    }], schema=block_schema)

    listed = pa.list_(pa.float64())
    block_schema = pa.schema([("block", pa.int64()), ("label", pa.int32()), ("dims", pa.int32()), ("low", listed), ("high", listed), ("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("vectors", pa.binary()), ("places", pa.binary())])
    placed = classes.mapInArrow(place, "label int, embedding array<float>, id long, copies long, dims int, place array<double>, cell array<int>")
    ordered = placed.repartitionByRange("label", "dims", "cell", "id").sortWithinPartitions("label", "dims", "cell", "id")
    blocks = stored(ordered.mapInArrow(cut, _BLOCKS), "vector_blocks")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _join_blocks(batch.slice(row, 1).to_pylist()[0])

    # Blocks meet in the grid cells that one touches and the other touches or borders on.
    boxes = blocks.select("block", "label", "dims", "low", "high")
    cells = [f"cell_{axis}" for axis in range(GRID_AXES)]
    one, two = _in_cells(boxes, 0).toDF("block_a", "label", "dims", "low_a", "high_a", *cells), _in_cells(boxes, 1).toDF("block_b", "label", "dims", "low_b", "high_b", *cells)
    gap = "aggregate(arrays_zip(low_a, high_a, low_b, high_b), 0D, (s, x) -> s + power(greatest(0D, x.low_a - x.high_b, x.low_b - x.high_a), 2))"
    near = one.join(two, ["label", "dims", *cells]).where(f"block_a <= block_b and {gap} <= {EPSILON**2}").select("dims", "block_a", "block_b").distinct()
    for x in "ab":
        near = near.join(blocks.select(F.col("block").alias(f"block_{x}"), *(F.col(c).alias(f"{c}_{x}") for c in ("ids", "copies", "vectors", "places"))), f"block_{x}")
    found = stored(near.repartition("block_a", "block_b").mapInArrow(join, "id long, n long, root long"), "vector_links")

    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    linked_ids = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = classes.join(counts, "id", "left").join(linked_ids, "id", "left")
    classes = classes.select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = valid.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(f"not coalesce({usable}, false)").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _join_blocks(pair: dict) -> pa.RecordBatch:
    """Per vector with links: how many vectors it is linked to, and one that stands for its group."""
    same = pair["block_a"] == pair["block_b"]
    (a, b), (at_a, at_b) = ([np.frombuffer(pair[f"{c}_{x}"]).reshape(len(pair[f"ids_{x}"]), -1) for x in "ab"] for c in ("vectors", "places"))
    copies = [np.array(pair[f"copies_{x}"]) for x in "ab"]
    ids = np.array(pair["ids_a"] if same else pair["ids_a"] + pair["ids_b"])
    shift = 0 if same else len(a)
    n, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for i, k, hits in _links(a, b, at_a, at_b, same):
        if not hits.any():
            continue
        left, right = np.arange(i, i + hits.shape[0]), np.arange(k, k + hits.shape[1])
        n[left] += hits @ copies[1][right]
        n[right + shift] += hits.T @ copies[0][left]
        x, y = np.nonzero(hits)
        x, y = left[x], right[y] + shift
        group = groups(len(ids), np.concatenate([group, x]), np.concatenate([np.arange(len(ids)), y]))
    linked = np.flatnonzero(n)
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(n[linked]), pa.array(ids[group[linked]])], ["id", "n", "root"])


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near-duplicate embeddings of each label and keep the first of each group."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
