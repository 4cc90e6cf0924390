"""Exact top-k inner product search of a query set against all vectors, using cover trees.

The top level of the tree is distributed across the cluster: each vector is assigned to the cell of its nearest
centroid (see ``cells``), and large cells are split into blocks. Each query first probes one block of its most
promising cell. The k-th score found there is a lower bound (the ``floor`` column), and the query is then shuffled only
to cells that could reach that bound given their covering radius. Within a block, queries are matched against vectors
by a dual-tree traversal (see ``cover_tree``).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from mailsieve.errors import InputError
from mailsieve.llm.cells import (
    MAX_CELLS,
    VoronoiCells,
    to_padded_matrix,
    choose_centroids,
    find_nearest_centroids,
)
from mailsieve.llm.cover_tree import NO_LOWER_BOUND, DualTreeSearch
from mailsieve.operators.balance import get_shuffle_parallelism
from mailsieve.operators.lookup import Lookup
from mailsieve.runtime import create_small_dataframe
from mailsieve.storage import materialize

_RESULT_SCHEMA = "query_id long, id long, score long"
_CELLS_PER_BLOCK = 2


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component."""
    components = vector.cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 8192,
    sample_rows: int = 8192,
) -> DataFrame:
    """Find the ``k`` other ids with the highest integer inner product for each query, breaking ties by smaller id.

    Returns ``query_id``, ``rank`` (1-based), ``id_col`` and ``score``. A task holds at most about ``block_rows`` rows
    from each side, even when many rows have the same vector. Centroids are chosen from a sample of at most
    ``sample_rows`` candidates. Every row is indexed, and neither setting affects the result.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the smallest vector.
    Shorter vectors are zero-padded, and scores are clamped to the 64-bit range. A query with fewer than ``k``
    candidates returns all of them, and the result is empty if either input is empty. Other columns are ignored,
    regardless of their names.
    """
    if min(k, block_rows, sample_rows) < 1:
        raise InputError("k, block_rows and sample_rows must be at least 1")
    valid_queries, valid_candidates = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    index = CellIndex.build(valid_candidates, block_rows, sample_rows)
    matches = (
        index.search(_deduplicate_by_id(valid_queries), k)
        if index
        else create_small_dataframe(queries.sparkSession, [], _RESULT_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    ).filter(col("rank") <= k)


@dataclass(frozen=True)
class CellIndex:
    """Materialized ``rows`` (``id``, ``vector``, ``cell``) and broadcast ``VoronoiCells``, at most ``MAX_CELLS``."""

    rows: DataFrame
    cells: Broadcast
    block_rows: int

    @staticmethod
    def build(
        vectors: DataFrame, block_rows: int, sample_rows: int
    ) -> "CellIndex | None":
        """Build an index from rows of ``id`` and ``vector``, or return ``None`` if the input is empty."""
        n_rows, min_id = vectors.agg(count("*"), F.min("id")).first()
        if not n_rows:
            return None
        is_sampled = (pmod(xxhash64("id"), lit(n_rows)) < sample_rows) | (
            col("id") == min_id
        )
        sample = to_padded_matrix(
            vectors.filter(is_sampled)
            .limit(sample_rows)
            .toArrow()["vector"]
            .combine_chunks()
        )
        sc = vectors.sparkSession.sparkContext
        centroids = sc.broadcast(
            choose_centroids(
                sample, min(1 + _CELLS_PER_BLOCK * n_rows // block_rows, MAX_CELLS)
            )
        )

        @arrow_udf("cell long, distance double")
        def assign_cell(vector_batch: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                find_nearest_centroids(to_padded_matrix(vector_batch), centroids.value),
                ["cell", "distance"],
            )

        rows = materialize(
            _deduplicate_by_id(vectors)
            .withColumn("place", assign_cell("vector"))
            .select("id", "vector", "place.*")
        )
        radii = np.zeros(len(centroids.value))
        sizes = np.zeros(len(centroids.value), np.int64)
        for cell, radius, size in (
            rows.groupBy("cell").agg(F.max("distance"), count("*")).collect()
        ):
            radii[cell], sizes[cell] = radius, size
        return CellIndex(
            rows.drop("distance"),
            sc.broadcast(VoronoiCells(centroids.value, radii, sizes)),
            block_rows,
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id``, ``id`` and ``score`` for a superset of each query's top ``k``, without duplicate pairs."""
        initial_matches, probes = self.plan(queries, k)
        return initial_matches.union(self._visit_blocks(probes, k))

    def plan(self, queries: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
        """Return the matches from each query's initial block, and one row per additional block it must probe."""
        cells = self.cells

        @arrow_udf("long")
        def choose_initial_cell(vector_batch: pa.Array) -> pa.Array:
            return pa.array(
                cells.value.most_promising(to_padded_matrix(vector_batch), k)
            )

        @arrow_udf("array<long>")
        def find_candidate_cells(
            vector_batch: pa.Array, lower_bounds: pa.Array
        ) -> pa.Array:
            cell_mask = cells.value.within_reach(
                to_padded_matrix(vector_batch), lower_bounds.to_numpy()
            )
            return pa.ListArray.from_arrays(
                np.append(0, cell_mask.sum(axis=1).cumsum()), cell_mask.nonzero()[1]
            )

        initial_probes = materialize(
            self._with_block(queries.withColumn("cell", choose_initial_cell("vector")))
        )
        initial_matches = materialize(
            self._visit_blocks(
                initial_probes.withColumn("floor", lit(NO_LOWER_BOUND)), k
            )
        )
        kth_score = when(count("*") == k, F.min("score")).alias("floor")
        lower_bounds = initial_matches.groupBy(col("query_id").alias("id")).agg(
            kth_score
        )
        probes = (
            initial_probes.join(lower_bounds, "id", "left")
            .select(
                "id",
                "vector",
                col("block").alias("home"),
                coalesce("floor", lit(NO_LOWER_BOUND)).alias("floor"),
            )
            .withColumn("cell", explode(find_candidate_cells("vector", "floor")))
            .join(self._blocks_by_cell(), "cell")
            .withColumn(
                "block",
                explode(expr("sequence(first_block, first_block + n_blocks - 1)")),
            )
        )
        return initial_matches, probes.filter("block != home").select(
            "id", "vector", "block", "floor"
        )

    def _blocks_by_cell(self) -> DataFrame:
        n_blocks = -(-self.cells.value.sizes // self.block_rows)
        columns = {
            "cell": np.arange(len(n_blocks)),
            "first_block": n_blocks.cumsum() - n_blocks,
            "n_blocks": n_blocks,
        }
        return broadcast(self.rows.sparkSession.createDataFrame(pa.table(columns)))

    def _with_block(self, df: DataFrame) -> DataFrame:
        """Replace ``cell`` with one of its blocks, chosen by hashing the id so duplicate vectors do not cause skew."""
        block = col("first_block") + pmod(F.hash("id"), "n_blocks")
        return df.join(self._blocks_by_cell(), "cell").select(
            "id", "vector", block.alias("block")
        )

    def _visit_blocks(self, probes: DataFrame, k: int) -> DataFrame:
        """Search each block with its queries, salted into bounded buckets. Blocks without queries are not shuffled."""

        def search_bucket(table: pa.Table) -> pa.Table:
            return _search_block(table, k)

        n_buckets = ceil(count("*") / self.block_rows).alias("n_lots")
        bucket_counts = Lookup(
            materialize(probes.groupBy("block").agg(n_buckets)), "block"
        )
        salted_queries = bucket_counts.join(probes).withColumn(
            "lot", pmod(xxhash64("id"), "n_lots")
        )
        replicated_candidates = bucket_counts.join(
            self._with_block(self.rows)
        ).withColumn("lot", explode(expr("sequence(0, n_lots - 1)")))
        combined = salted_queries.unionByName(
            replicated_candidates, allowMissingColumns=True
        ).drop("n_lots")
        partitioned = combined.repartition(
            get_shuffle_parallelism(combined), "block", "lot"
        )
        return partitioned.groupBy("block", "lot").applyInArrow(
            search_bucket, _RESULT_SCHEMA
        )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<long>").alias("vector"),
    )
    return typed.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.min("vector").alias("vector"))


def _search_block(table: pa.Table, k: int) -> pa.Table:
    """Search one block on an executor. Rows with a non-null ``floor`` are queries, and the rest are candidates."""
    column_names = ["query_id", "id", "score"]
    is_query = table["floor"].is_valid().to_numpy()
    if is_query.all() or not is_query.any():
        return pa.table([np.empty(0, np.int64)] * 3, column_names)
    ids = table["id"].to_numpy()
    vectors = to_padded_matrix(table["vector"].combine_chunks())
    lower_bounds = table["floor"].drop_null().to_numpy()
    search = DualTreeSearch(
        ids[is_query],
        vectors[is_query],
        ids[~is_query],
        vectors[~is_query],
        k,
        lower_bounds,
    )
    query_ids = ids[is_query].repeat(search.is_found.sum(axis=1))
    return pa.table(
        [
            query_ids,
            search.best_ids[search.is_found],
            search.best_scores[search.is_found],
        ],
        column_names,
    )
