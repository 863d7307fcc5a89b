"""Approximate nearest neighbour search over unit vectors with an inverted file (IVF) index (Sivic and Zisserman, 2003).

Items are clustered into cells, and each query is compared only with the items in its nearest cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallgrove.operators.learning.training import estimate_num_partitions
from tallgrove.operators.retrieval.neighbours import knn_join
from tallgrove.operators.retrieval.probing import PackedCells
from tallgrove.operators.sampling import sample_n, seeded_hash
from tallgrove.operators.vectors import to_matrix
from tallgrove.sources.sinks import write_table
from tallgrove.workspace import checkpoint, create_scratch_folder

# Centroids are shipped to every task (16 MB at 64 dimensions), and cell IDs must fit in a smallint.
MAX_CELLS = 32_768

_TRAINING_SAMPLES_PER_CELL = 64
_CLUSTERING_ITERATIONS = 6
_NUM_TUNING_QUERIES = 400
_VECTOR_BATCH_SIZE = 256


class InvertedFileIndex:
    """An IVF index over materialized items with an ``embedding``. Clustering runs once, lazily, on first search."""

    def __init__(self, items: DataFrame, key: Sequence[str], seed: int = 42):
        self._items = items.select(*key, "embedding")
        self._key = key
        self._seed = seed
        self._item_count = items.count()
        self._cell_count = min(max(math.isqrt(self._item_count), 2), MAX_CELLS)

    def search(
        self, queries: DataFrame, query_key: Sequence[str], k: int, recall: float = 0.97
    ) -> DataFrame:
        """Approximate ``knn_join`` over all items, finding roughly a ``recall`` fraction of the true neighbours.

        The number of cells to probe depends on the data, so it is tuned by running an exact search for a
        fixed-size sample of queries. Every query gets ``k`` hits if there are that many items, and their
        distances are exact.
        """
        queries = queries.select(*query_key, "embedding").filter(
            F.col("embedding").isNotNull()
        )
        if self._item_count == 0:
            return knn_join(queries, self._items, query_key, self._key, k)

        tuning_queries = checkpoint(
            sample_n(queries, query_key, _NUM_TUNING_QUERIES, self._seed).select(
                "draw_no", "embedding"
            )
        )
        exact_hits = knn_join(
            tuning_queries, self._filed, ["draw_no"], [*self._key, "_cell"], k
        ).join(tuning_queries, "draw_no")
        num_probes = _estimate_num_probes(
            exact_hits.select("embedding", "_cell").toArrow(), self._centres, recall
        )

        cells = _find_nearest_cells(
            self._centres, num_probes, self._cell_sizes, k
        ).cast("array<smallint>")
        return self._packed.search(queries.withColumn("_cells", cells), query_key, k)

    @cached_property
    def _centres(self) -> np.ndarray:
        """Cell centroids, fitted with spherical k-means on a seeded sample of the items."""
        sample_size = min(
            self._cell_count * _TRAINING_SAMPLES_PER_CELL, self._item_count
        )
        sample = self._items.filter(
            seeded_hash(self._key, self._seed) / 2.0**64 + 0.5
            <= sample_size / self._item_count
        )
        partitioned = sample.repartition(
            estimate_num_partitions(sample_size), *self._key
        ).sortWithinPartitions(*self._key)
        kmeans = KMeans(
            k=self._cell_count,
            initMode="random",
            distanceMeasure="cosine",
            maxIter=_CLUSTERING_ITERATIONS,
            seed=self._seed,
        )
        model = kmeans.fit(
            checkpoint(
                partitioned.select(
                    array_to_vector(F.col("embedding")).alias("features")
                )
            )
        )
        return np.array(model.clusterCenters())

    @cached_property
    def _filed(self) -> DataFrame:
        assigned = self._items.withColumn(
            "_cell", _find_nearest_cells(self._centres, 1)[0]
        )
        return write_table(
            assigned, f"{create_scratch_folder(assigned.sparkSession)}/cells"
        )

    @cached_property
    def _packed(self) -> PackedCells:
        return PackedCells(self._filed, self._key)

    @cached_property
    def _cell_sizes(self) -> np.ndarray:
        cells, sizes = zip(*self._filed.groupBy("_cell").count().collect())
        return np.bincount(cells, sizes, minlength=len(self._centres))


def _find_nearest_cells(
    centroids: np.ndarray,
    num_probes: int,
    cell_sizes: np.ndarray | None = None,
    min_items: int = 0,
) -> Column:
    """Return each vector's ``num_probes`` nearest cells, or more if those hold fewer than ``min_items`` items."""

    def select_cells(distances: np.ndarray) -> pa.Array:
        cells = np.argpartition(distances, num_probes - 1, axis=1)[:, :num_probes]
        counts = np.full(len(cells), num_probes)
        if min_items and cell_sizes[cells].sum(axis=1).min() < min_items:
            cells = np.argsort(distances, axis=1, kind="stable")
            counts = np.clip(
                (np.cumsum(cell_sizes[cells], axis=1) < min_items).sum(axis=1) + 1,
                num_probes,
                len(centroids),
            )
        selected = cells[np.arange(cells.shape[1]) < counts[:, None]]
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)).astype(np.int32), selected.astype(np.int32)
        )

    @F.arrow_udf("array<int>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        blocks = np.array_split(
            to_matrix(vectors), math.ceil(len(vectors) / _VECTOR_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [select_cells(-block @ centroids.T) for block in blocks]
        )

    return nearest_cells("embedding")


def _estimate_num_probes(
    exact_hits: pa.Table, centroids: np.ndarray, recall: float
) -> int:
    """Return the number of cells to probe per query to reach the target ``recall`` on the exact hits."""
    if exact_hits.num_rows == 0:
        return 1
    required_probes = []
    for query, cell in zip(
        to_matrix(exact_hits["embedding"]), exact_hits["_cell"].to_pylist()
    ):
        similarities = centroids @ query
        required_probes.append(np.count_nonzero(similarities >= similarities[cell]))
    return int(np.quantile(required_probes, recall, method="higher"))
