"""Recurrent network model, its table representation, and distributed embedding lookup and scoring of sequences.

A network is stored with one table row per matrix row: ``tensor``, ``row_no`` and ``weights``. Gate ``g`` has the
tensors ``wx_g``, ``wh_g``, ``bx_g`` and ``bh_g``; the other tensors are ``embedding``, ``w_out`` and ``b_out``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from mailsieve.errors import ModelError
from mailsieve.models.batches import pack_rows, unpack_lists
from mailsieve.models.recurrent.cells import GATES
from mailsieve.models.recurrent.stored_embedding import StoredEmbedding
from mailsieve.models.recurrent.unrolling import (
    LayerWeights,
    Sequences,
    NetworkConfig,
    compute_final_states,
    sigmoid,
)
from mailsieve.operators.balance import repartition_evenly
from mailsieve.operators.lookup import Lookup, get_broadcast_limit
from mailsieve.storage import materialize

EMBEDDING = "embedding"
MAX_CELL_BYTES = 256 * 2**20

_ROWS_PER_CHUNK = 1024
_OUTPUT_SCHEMA = (
    StructType().add("hidden", ArrayType(DoubleType())).add("score", DoubleType())
)


@dataclass(frozen=True)
class Network:
    """A recurrent network. Unknown token ids map to embedding row 0, which is also the padding and is not masked."""

    shape: NetworkConfig
    dense: np.ndarray
    # An in-memory matrix if it fits within the broadcast limit; otherwise backed by tables.
    embedding: np.ndarray | StoredEmbedding

    @classmethod
    def from_table(cls, df: DataFrame, n_steps: int | None = None) -> "Network":
        """Load a single network from its table rows, inferring the cell type from the gate names."""
        df = df.select("tensor", "row_no", "weights")
        is_embedding = col("tensor") == EMBEDDING
        n_bytes = dict(
            df.groupBy(is_embedding).agg(F.sum(8 * size("weights"))).collect()
        )
        if len(n_bytes) < 2:
            raise ModelError(
                "the network is missing, or lacks its embedding or its cell"
            )
        if n_bytes[False] > MAX_CELL_BYTES:
            raise ModelError(
                f"the network's cell takes more than {MAX_CELL_BYTES} bytes"
            )
        is_small = n_bytes[True] <= get_broadcast_limit(df.sparkSession)
        table = (
            (df if is_small else df.filter(~is_embedding)).toArrow().sort_by("row_no")
        )
        tensors = {
            name: _table_to_tensor(name, table)
            for name in pc.unique(table["tensor"]).to_pylist()
        }

        gates = {name.removeprefix("wx_") for name in tensors if name.startswith("wx_")}
        cell_type = next(
            (cell for cell, gate_names in GATES.items() if set(gate_names) == gates),
            None,
        )
        if cell_type is None:
            raise ModelError(f"no known cell has the gates {sorted(gates)}")
        hidden_size, embedding_dim = tensors["wx_c"].shape
        config = NetworkConfig(cell_type, embedding_dim, hidden_size, n_steps)
        embedding = (
            tensors[EMBEDDING]
            if is_small
            else StoredEmbedding.over(df.filter(is_embedding))
        )
        network = cls(config, np.zeros(config.n_dense), embedding)
        for name, view in network.dense_tensors().items():
            if name not in tensors or tensors[name].shape != view.shape:
                raise ModelError(
                    f"the network lacks a tensor {name} of shape {view.shape}"
                )
            view[:] = tensors[name]
        return network

    def dense_tensors(self) -> dict[str, np.ndarray]:
        """Return views of all tensors except the embedding, keyed by their stored tensor names."""
        layers = self.shape.layers(self.dense)._asdict()
        gates = list(enumerate(GATES[self.shape.cell]))
        per_gate = {
            f"{name}_{gate}": layers[name][i]
            for name in ("wx", "wh", "bx", "bh")
            for i, gate in gates
        }
        return per_gate | {"w_out": layers["w_out"], "b_out": layers["b_out"]}

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the network to a DataFrame with columns ``tensor``, ``row_no`` and ``weights``."""
        local_tensors = self.dense_tensors() | (
            {EMBEDDING: self.embedding} if self.is_small else {}
        )
        tables = [
            _tensor_to_table(name, matrix) for name, matrix in local_tensors.items()
        ]
        df = spark.createDataFrame(pa.concat_tables(tables).combine_chunks()).coalesce(
            1
        )
        return (
            df
            if self.is_small
            else df.unionByName(
                self.embedding.rows.withColumn("tensor", lit(EMBEDDING))
            )
        )

    @property
    def is_small(self) -> bool:
        """Whether the embedding is an in-memory matrix."""
        return isinstance(self.embedding, np.ndarray)

    @cached_property
    def shared_rows(self) -> np.ndarray:
        """The embedding rows broadcast to every task: all rows of a small embedding, or row 0 of a large one."""
        return (
            self.embedding
            if self.is_small
            else np.array([self.embedding.rows.filter("row_no = 0").first().weights])
        )

    def embed(self, sequences_df: DataFrame) -> DataFrame:
        """Replace ``token_ids`` with their embedding ``vectors`` and the out-of-vocabulary count ``n_unknown``.

        The columns of ``sequences_df`` must uniquely identify a row.
        """
        if not self.is_small:
            return self.supply(sequences_df).drop("token_ids", "row_nos")
        embedding_bc = sequences_df.sparkSession.sparkContext.broadcast(self.embedding)
        known_ids = F.filter(
            "token_ids", lambda token_id: token_id.between(0, len(self.embedding) - 1)
        )
        df = sequences_df.withColumn("n_unknown", size("token_ids") - size(known_ids))

        def look_up_embeddings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _ROWS_PER_CHUNK):
                    chunk = batch.slice(start, _ROWS_PER_CHUNK)
                    _, vectors, seqs = gather_embedding_rows(
                        embedding_bc.value, chunk["token_ids"]
                    )
                    vector_lists = pa.ListArray.from_arrays(
                        seqs.offsets.astype("i4"), pack_rows(vectors[seqs.rows])
                    )
                    yield chunk.drop_columns("token_ids").append_column(
                        "vectors", vector_lists
                    )

        return df.mapInArrow(
            look_up_embeddings,
            f"{df.drop('token_ids').schema.toDDL()}, vectors array<array<double>>",
        )

    def supply(self, sequences_df: DataFrame) -> DataFrame:
        """Join a table-backed embedding to the sequences, adding ``row_nos``, ``vectors`` and ``n_unknown``."""
        steps = posexplode_outer("token_ids").alias("_step", "row_no")
        is_known = col("weights").isNotNull()
        row_no = when(is_known, col("row_no")).otherwise(0)
        vector = coalesce("weights", lit(self.shared_rows[0].tolist()))
        entry = struct("_step", row_no.alias("row_no"), vector.alias("vector"))
        entries = sort_array(collect_list(when(col("_step").isNotNull(), entry)))
        return (
            Lookup(self.embedding.rows, "row_no")
            .join_expanded(sequences_df, lambda df: df.select("*", steps), "left")
            .groupBy(*sequences_df.columns)
            .agg(
                (count("_step") - count_if(is_known)).cast("int").alias("n_unknown"),
                entries.alias("_entries"),
            )
            .withColumns(
                {"row_nos": col("_entries.row_no"), "vectors": col("_entries.vector")}
            )
            .drop("_entries")
        )

    def score(self, sequences_df: DataFrame) -> DataFrame:
        """Run the network on ``token_ids``, adding the final ``hidden`` state and the spam probability ``score``.

        The columns of ``sequences_df`` must uniquely identify a row.
        """
        config = self.shape
        params_bc = sequences_df.sparkSession.sparkContext.broadcast(
            (self.dense, self.shared_rows)
        )

        @arrow_udf(_OUTPUT_SCHEMA)
        def score_batch(*columns: pa.Array) -> pa.Array:
            layers = config.layers(params_bc.value[0])
            hidden = compute_final_hidden_states(
                config, layers, params_bc.value[1], *columns
            )
            scores = sigmoid((hidden * layers.w_out).sum(axis=1) + layers.b_out[0])
            return pa.StructArray.from_arrays(
                [pack_rows(hidden), scores], _OUTPUT_SCHEMA.names
            )

        if self.is_small:
            scored_df = sequences_df.withColumn("_outcome", score_batch("token_ids"))
        else:
            scored_df = self.supply(sequences_df).withColumn(
                "_outcome", score_batch("row_nos", "vectors")
            )
        return scored_df.select(*sequences_df.columns, "_outcome.*")

    def score_with_ties(self, sequences_df: DataFrame) -> DataFrame:
        """Add a ``score`` suitable for ranking to materialized sequences.

        A score's floating-point rounding depends on the other rows in its batch. Each distinct sequence is therefore
        scored once, so that identical sequences tie exactly.
        """
        scores_df = self.score(
            repartition_evenly(sequences_df.select("token_ids").distinct())
        ).drop("hidden")
        return (
            Lookup(materialize(scores_df), "token_ids")
            .join(sequences_df)
            .select(*sequences_df.columns, "score")
        )


def compute_final_hidden_states(
    config: NetworkConfig,
    layers: LayerWeights,
    broadcast_rows: np.ndarray,
    *columns: pa.Array,
) -> np.ndarray:
    """Return the final hidden states of a batch, given the columns that ``gather_embedding_rows`` accepts.

    The batch is unpacked in chunks of bounded size. A chunk takes as many steps as its longest sequence, so sequences
    are bucketed by length.
    """
    length_order = np.argsort(np.diff(columns[0].offsets.to_numpy()), kind="stable")
    hidden = np.zeros((len(length_order), config.hidden))
    for indices in np.array_split(length_order, len(hidden) // _ROWS_PER_CHUNK + 1):
        _, vectors, sequences = gather_embedding_rows(
            broadcast_rows, *(column.take(indices) for column in columns)
        )
        hidden[indices] = compute_final_states(config, layers, vectors, sequences)
    return hidden


def gather_embedding_rows(
    broadcast_rows: np.ndarray,
    token_ids: pa.Array,
    joined_vectors: pa.Array | None = None,
) -> tuple[np.ndarray, np.ndarray, Sequences]:
    """Return the distinct row numbers used (0 first), their vectors, and the sequences as indices into those vectors.

    Vectors come from ``broadcast_rows``, or from the ``joined_vectors`` added by ``Network.supply`` if given.
    """
    ids, offsets = unpack_lists(token_ids)
    if joined_vectors is None:
        ids = np.where((ids >= 0) & (ids < len(broadcast_rows)), ids, 0).astype(
            np.int64
        )
    row_nos, first_indices, inverse_indices = np.unique(
        np.append(0, ids), return_index=True, return_inverse=True
    )
    if joined_vectors is None:
        vectors = broadcast_rows[row_nos]
    else:
        token_vectors = unpack_lists(joined_vectors.flatten())[0].reshape(
            -1, broadcast_rows.shape[1]
        )
        vectors = np.concatenate([broadcast_rows, token_vectors[first_indices[1:] - 1]])
    return row_nos, vectors, Sequences(inverse_indices[1:], offsets)


def _tensor_to_table(name: str, matrix: np.ndarray) -> pa.Table:
    row_nos = np.arange(len(matrix), dtype=np.int32)
    return pa.table(
        {
            "tensor": [name] * len(matrix),
            "row_no": row_nos,
            "weights": pack_rows(matrix),
        }
    )


def _table_to_tensor(name: str, table: pa.Table) -> np.ndarray:
    tensor_rows = table.filter(pc.equal(table["tensor"], name))
    values, offsets = unpack_lists(tensor_rows["weights"])
    if not np.array_equal(
        tensor_rows["row_no"], np.arange(tensor_rows.num_rows)
    ) or np.ptp(np.diff(offsets)):
        raise ModelError(f"the tensor {name} has missing, repeated or uneven rows")
    return values.reshape(tensor_rows.num_rows, -1)
