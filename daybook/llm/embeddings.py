"""Near-duplicate embeddings by cosine, compared tile by tile in PCA order.

Vectors are scaled to length one and turned so that their principal components
come first. Dot products grow component by component; the norms of what is left
of two vectors bound the rest of their product. Most pairs can't reach the
threshold after a few components, and those that may are settled by the cosine of
the vectors as given, in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.groups import connected_components, link_groups, merge_labels, spread_pairs
from daybook.sources.workspace import stage

#: Vectors compared in one task; larger labels are cut into tiles.
TILE_ROWS = 4000

_ROWS_AT_A_TIME = 256

#: Components added before pairs are ruled out again.
_STEP = 8

#: Rounding of the rotated products never rules a pair out.
_MARGIN = 1e-6


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the axes of ``vectors`` (``size, embedding``) by falling share of their products."""

    def moments(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                unit = _unit(_matrix(batch.column("embedding").filter(pa.array(sizes == size))))
                sums[size] = sums.get(size, 0) + unit.T @ unit
        for size, total in sums.items():
            cells = np.arange(size * size)
            yield pa.record_batch([pa.array(np.full(len(cells), size, np.int32)), pa.array(cells), pa.array(total.ravel())], names=["size", "cell", "value"])

    # The square of the vectors' length in rows, whatever their number.
    cells = vectors.select("size", "embedding").mapInArrow(moments, "size int, cell long, value double")
    table = cells.groupBy("size", "cell").agg(F.sum("value").alias("value")).toPandas().sort_values(["size", "cell"])
    squares = {int(size): part["value"].to_numpy().reshape(size, size) for size, part in table.groupby("size")}
    return {size: np.linalg.eigh(square)[1][:, ::-1] for size, square in squares.items()}


def similar_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of rows whose cosine reaches ``threshold``."""
    a, b = _unit(left) @ axes, _unit(right) @ axes
    tails = [np.sqrt(np.maximum(np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1], 0)) for x in (a, b)]
    products = np.zeros((len(a), len(b)))
    size = a.shape[1]
    done = 0
    while done < size:
        to = min(done + _STEP, size)
        products += a[:, done:to] @ b[:, done:to].T
        done = to
        if done == size:
            open_pairs = products >= threshold - _MARGIN
        else:
            open_pairs = products + np.outer(tails[0][:, done], tails[1][:, done]) >= threshold - _MARGIN
        if np.count_nonzero(open_pairs) * size < 4 * open_pairs.size:
            break
    i, j = np.nonzero(open_pairs)
    near = np.zeros(len(i), bool)
    norms = [np.sqrt((x * x).sum(axis=1)) for x in (left, right)]
    for first in range(0, len(i), 100_000):
        some = slice(first, first + 100_000)
        dots = (left[i[some]] * right[j[some]]).sum(axis=1)
        near[some] = dots / (norms[0][i[some]] * norms[1][j[some]]) >= threshold
    return i[near], j[near]


def near_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links vectors (``vec_id, embedding, label``) of equal label whose cosine reaches ``threshold``.

    Returns ``vec_id, n_links, component_id, kept`` for every row; the smallest
    ``vec_id`` that links lead to stays. Without a label or ``vec_id``, or with a
    vector that is null, empty, zero or has null or non-finite components, a row
    links with nothing. Vectors of different length don't link. Rows with one
    ``vec_id`` count as one vector, the first in the order of label and components.
    An empty table gives an empty result.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(finite & F.exists("embedding", lambda x: x != 0) & F.expr("label is not null and vec_id is not null"))
    first = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*")
    usable = stage(first.withColumn("size", F.size("embedding")), "vectors")
    axes = usable.sparkSession.sparkContext.broadcast(principal_axes(usable))

    def compare(group: pa.RecordBatch) -> pa.RecordBatch:
        ids, tiles = group.column("vec_id").to_numpy(), group.column("tile").to_numpy()
        matrix = _matrix(group.column("embedding"))
        one_side = tiles.min() == tiles.max()
        left = np.arange(len(ids)) if one_side else np.flatnonzero(tiles == tiles.min())
        right = left if one_side else np.flatnonzero(tiles != tiles.min())
        links = np.zeros(len(ids), np.int64)
        labels = np.arange(len(ids))
        turned = axes.value[matrix.shape[1]]
        for at in range(0, len(left), _ROWS_AT_A_TIME):
            rows = left[at : at + _ROWS_AT_A_TIME]
            others = right[at:] if one_side else right
            i, j = similar_pairs(matrix[rows], matrix[others], turned, threshold)
            i, j = rows[i], others[j]
            if one_side:
                i, j = i[i < j], j[i < j]
            links += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
            cuts = np.flatnonzero(np.r_[True, i[1:] != i[:-1]]) if len(i) else []
            merge_labels(labels, ((i[a], j[a:b]) for a, b in zip(cuts, [*cuts[1:], len(i)])))
        linked = np.flatnonzero(links)
        return pa.record_batch([pa.array(ids[linked]), pa.array(ids[labels[linked]]), pa.array(links[linked])], names=["a", "b", "n"])

    group = ["label", "size"]
    dealt = spread_pairs(usable, group, "vec_id", usable.groupBy(*group).agg(F.count("*").alias("n")), TILE_ROWS)
    found = stage(link_groups(dealt, compare, "a long, b long, n long"), "links")
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    components = connected_components(found).withColumnRenamed("node", "vec_id")
    result = vectors.select("vec_id").join(counts, "vec_id", "left").join(components, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
