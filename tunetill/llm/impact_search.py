"""Exact top-k inner product search over an impact-ordered index.

Each dimension is a term, and each vector component is a posting. Postings are quantised and stored
in segments of equal impact. A search accumulates whole segments in descending order of impact
(score-at-a-time; Anh and Moffat, 2006). The unread residual gives an upper bound on every score,
and a query terminates early once that bound leaves only a few top-k candidates. These are rescored
exactly, so quantisation never changes a result.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetill.operators.ranking import top_n_per_group
from tunetill.session import get_shuffle_partitions
from tunetill.sources.scratch import materialize

IMPACT_LEVELS = 16
# A query terminates early when at most this many candidates per result remain to be rescored.
RESCORED_PER_RESULT = 40
_QUERY_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-9
_SHARD_SCHEMA = (
    "shard long, ids array<long>, width int, components array<long>, "
    "segments array<struct<impact: long, postings: array<long>>>"
)


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return (vec_id, vector), quantising each component x of ``embedding`` to floor(scale * x).

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Ids are
    deduplicated by keeping the lexicographically largest vector. Other columns are ignored.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    valid = embeddings.filter(is_finite & F.col("vec_id").isNotNull())
    return valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def build_impact_index(vectors: DataFrame, shard_postings: int = 500_000) -> DataFrame:
    """Build and materialize an index of (vec_id, vector) rows, with one row per shard.

    Each shard holds about ``shard_postings`` postings. Vectors are hash-partitioned by id, so
    heavily duplicated vectors are spread across all shards.
    """
    num_vectors, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    # Assume a minimum dimension when sizing, since a search also holds a score per vector and query.
    num_shards = max(1, math.ceil(num_vectors * max(dim or 0, 64) / shard_postings))

    def build_shard(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        return Shard.of(table).as_row(key[0].as_py())

    sharded = vectors.select(
        "vec_id", "vector", _hash_bucket(num_shards).alias("shard")
    )
    return materialize(
        sharded.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA),
        "impact_index",
    )


def search_impact_index(
    index: DataFrame, queries: DataFrame, k: int = 5, block_queries: int = 10_000
) -> DataFrame:
    """Return the top ``k`` (query_id, rank, vec_id, score) rows for each (vec_id, vector) query.

    The vector with the query's own id is excluded. If fewer than ``k`` remain, all are returned.
    Ties are broken by lowest id, and shorter vectors are zero-padded. The job fails if scores could
    overflow 64 bits. A task holds one shard and one block of queries in memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    max_shard_id = index.agg(F.max("shard")).first()[0] or 0

    def search_shard(shard_row: pa.Table, query_block: pa.Table) -> pa.Table:
        hits = [np.zeros((0, 3), dtype=np.int64)]
        if len(shard_row):
            shard = Shard.from_row(shard_row)
            for batch in query_block.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
                ids = batch["vec_id"].to_numpy()
                weights = _to_matrix(batch["vector"], shard.width)
                hits += shard.search(ids, weights, k)[0]
        return pa.table(list(np.concatenate(hits).T), ["query_id", "vec_id", "score"])

    def explode_ids(max_id: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max_id)))

    shards = index.withColumn("block", explode_ids(num_blocks - 1))
    query_blocks = queries.select(
        "vec_id",
        "vector",
        _hash_bucket(num_blocks).alias("block"),
        explode_ids(max_shard_id).alias("shard"),
    )
    keys = ["shard", "block"]
    num_partitions = get_shuffle_partitions(index.sparkSession)
    shards, query_blocks = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df in (shards, query_blocks)
    )
    hits = shards.cogroup(query_blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    top_k = top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class Shard:
    """Vectors sorted by id, and their (impact, postings) segments by descending absolute impact.

    A posting is the flat index of a component in ``vectors``. Components that round to zero impact
    have no posting.
    """

    ids: np.ndarray
    vectors: np.ndarray
    segments: list[tuple[int, np.ndarray]]

    @property
    def width(self) -> int:
        """The number of dimensions."""
        return self.vectors.shape[1]

    @classmethod
    def of(cls, table: pa.Table) -> "Shard":
        """Build a shard from (vec_id, vector) rows."""
        table = table.sort_by("vec_id")
        lists = table["vector"].combine_chunks()
        vectors = _to_matrix(lists, int(lists.value_lengths().to_numpy().max()))
        step = max(
            1, math.ceil(np.abs(vectors.astype(float)).max(initial=0) / IMPACT_LEVELS)
        )
        levels = np.rint(vectors.ravel() / step)
        sorted_levels = sorted(np.unique(levels[levels != 0]), key=abs, reverse=True)
        segments = [
            (int(level) * step, np.flatnonzero(levels == level))
            for level in sorted_levels
        ]
        return cls(table["vec_id"].to_numpy(), vectors, segments)

    def as_row(self, shard_id: int) -> pa.Table:
        """Serialise the shard as one row of the index."""
        long_list_type = pa.list_(pa.int64())
        segments_type = pa.list_(
            pa.struct({"impact": pa.int64(), "postings": long_list_type})
        )
        return pa.table(
            {
                "shard": pa.array([shard_id], pa.int64()),
                "ids": pa.array([self.ids], long_list_type),
                "width": pa.array([self.width], pa.int32()),
                "components": pa.array([self.vectors.ravel()], long_list_type),
                "segments": pa.array([self.segments], segments_type),
            }
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> "Shard":
        """Deserialise a shard from a row produced by :meth:`as_row`."""
        ids, components = (
            row[name][0].values.to_numpy() for name in ("ids", "components")
        )
        segments = [
            (segment["impact"].as_py(), segment["postings"].values.to_numpy())
            for segment in row["segments"][0]
        ]
        return cls(ids, components.reshape(len(ids), row["width"][0].as_py()), segments)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[list[np.ndarray], int]:
        """Return each query's top-k (query_id, vec_id, score) rows and the segment read count."""
        weights = queries.astype(float)
        residuals = self.vectors.astype(float)
        query_norms = np.linalg.norm(weights, axis=1)
        max_vector_norm = np.linalg.norm(residuals, axis=1).max()
        if query_norms.max() * max_vector_norm >= 2.0**63:
            raise OverflowError(
                "The inner products do not fit into 64 bits; use a smaller scale"
            )
        active = np.arange(len(queries))
        hits = []
        segments_read = 0
        scores = np.where(query_ids[:, None] == self.ids, -np.inf, 0.0)

        for segment_batch in self._instalments():
            impacts = np.zeros(residuals.shape)
            for impact, postings in segment_batch:
                impacts.flat[postings] = impact
            scores += weights[active] @ impacts.T
            residuals -= impacts
            segments_read += len(segment_batch)

            # By Cauchy-Schwarz, a residual adds at most its norm times the query norm to a score.
            # A vector whose upper bound is below k exact scores cannot be in the top k.
            residual_norms = (
                np.linalg.norm(residuals, axis=1)
                + _ROUNDING_TOLERANCE * max_vector_norm
            )
            upper_bounds = scores + np.outer(query_norms[active], residual_norms)
            is_candidate = (
                upper_bounds
                > self._entry_scores(scores, weights[active], k)[:, None] - 0.5
            )
            can_stop_early = is_candidate.sum(axis=1) <= RESCORED_PER_RESULT * k
            done = can_stop_early | (segments_read == len(self.segments))
            for query_idx, mask in zip(active[done], is_candidate[done]):
                hits.append(
                    self._rescore(query_ids[query_idx], queries[query_idx], mask, k)
                )
            active, scores = active[~done], scores[~done]
            if not len(active):
                break
        return hits, segments_read

    def _instalments(self) -> list[list[tuple[int, np.ndarray]]]:
        """Batch the segments so early termination is checked about every eighth of the postings."""
        end_offsets = np.cumsum([len(postings) for _, postings in self.segments])
        batches = {}
        for segment, end in zip(self.segments, end_offsets):
            batches.setdefault(8 * (end - 1) // end_offsets[-1], []).append(segment)
        return list(batches.values()) or [[]]

    def _entry_scores(
        self, scores: np.ndarray, weights: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each query's pruning threshold: the minimum exact score of its current top k."""
        if len(self.ids) <= k:
            return np.full(len(scores), -np.inf)
        top_k = np.argpartition(scores, -k, axis=1)[:, -k:]
        return np.einsum("qkd,qd->qk", self.vectors[top_k], weights).min(axis=1)

    def _rescore(
        self, query_id: int, query: np.ndarray, mask: np.ndarray, k: int
    ) -> np.ndarray:
        scores = self.vectors[mask] @ query
        top_k = np.argsort(-scores, kind="stable")[:k]
        return np.column_stack(
            [np.full(len(top_k), query_id), self.ids[mask][top_k], scores[top_k]]
        )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))


def _to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert lists to matrix rows, truncated or zero-padded to ``width``."""
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(width, lengths.max())), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]
