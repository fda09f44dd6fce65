"""Exact nearest rows by inner product.

Vectors are read as sparse rows of terms (their non-zero components).  For a
block of queries and a block of candidates, every term's postings are scaled by
the queries' weights and added to a dense array of scores, one term at a time.
The best scores of each pair of blocks are selected by partitioning and merged
per query.

Queries and candidates meet through a grid: each pair of blocks is one row of
an equi-join, so memory per task is bounded and any number of machines can
share the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crudeflow.session import new_workspace


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the rows (block, id, vector) of each block into one row."""
    held: dict[int, list[tuple[np.ndarray, ...]]] = {}
    for batch in batches:
        blocks, ids = np.asarray(batch.column(0)), np.asarray(batch.column(1), dtype="<i8")
        for block in np.unique(blocks):
            chosen = np.flatnonzero(blocks == block)
            vectors = batch.column(2).take(pa.array(chosen))
            widths = np.diff(np.asarray(vectors.offsets)).astype("<i4")
            held.setdefault(int(block), []).append((ids[chosen], widths, np.asarray(vectors.flatten(), dtype="<f8")))
    packed = [[np.concatenate(x).tobytes() for x in zip(*parts)] for parts in held.values()]
    columns = list(zip(*packed)) or [()] * 3
    yield pa.RecordBatch.from_arrays(
        [pa.array(held, pa.int64()), *(pa.array(x, pa.binary()) for x in columns)], ["block", "ids", "widths", "vectors"]
    )


def _dense(widths: bytes, values: bytes, n_terms: int) -> np.ndarray:
    """Rows of one block, padded with zeros to ``n_terms`` columns."""
    lengths, flat = np.frombuffer(widths, "<i4"), np.frombuffer(values, "<f8")
    rows = np.zeros((len(lengths), n_terms))
    rows[np.arange(n_terms) < lengths[:, None]] = flat
    return rows


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of every query and candidate, one term after the other."""
    scores = np.zeros((len(queries), len(candidates)))
    for term in range(queries.shape[1]):
        asked, posted = np.flatnonzero(queries[:, term]), np.flatnonzero(candidates[:, term])
        if len(asked) == len(queries) and len(posted) == len(candidates):
            scores += np.multiply.outer(queries[:, term], candidates[:, term])
        elif len(asked) and len(posted):
            scores[np.ix_(asked, posted)] += np.multiply.outer(queries[asked, term], candidates[posted, term])
    return scores


def _best(k: int, rows_at_once: int = 64) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q_widths, q_values, c_ids, c_widths, c_values in zip(*(c.to_pylist() for c in batch.columns)):
                ids, asked = np.frombuffer(c_ids, "<i8"), np.frombuffer(q_ids, "<i8")
                n_terms = int(max(np.frombuffer(q_widths, "<i4").max(), np.frombuffer(c_widths, "<i4").max()))
                queries, candidates = _dense(q_widths, q_values, n_terms), _dense(c_widths, c_values, n_terms)
                found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
                for start in range(0, len(asked), rows_at_once):
                    scores = accumulate(queries[start : start + rows_at_once], candidates)
                    own = asked[start : start + rows_at_once]
                    scores[own[:, None] == ids] = -np.inf
                    for row, query_id in zip(scores, own):
                        # All that tie with the k-th best stay, for the smaller id to win.
                        least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                        near = np.flatnonzero((row >= least) & (row > -np.inf))
                        near = near[np.lexsort((ids[near], -row[near]))[:k]]
                        found.append((np.full(len(near), query_id), ids[near], row[near]))
                columns = [np.concatenate(x) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                    ["query_id", "vec_id", "score"],
                )

    return select


def finite(vector: Column) -> Column:
    """Whether a vector is there and all of its components are numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def top_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    query_block: int = 1024,
    candidate_block: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product per query.

    ``queries`` has the same two columns.  Rows with the query's own id are no
    candidates.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; equal scores go to the smaller id, and a query with fewer
    candidates gets all of them.  Rows whose id or vector is null, or whose
    vector holds a null or a number that is not finite, take no part.  Shorter
    vectors count as padded with zeros.  Repeated rows count once.  Other
    columns are not read.
    """

    spark, home = vectors.sparkSession, new_workspace(vectors.sparkSession, "top-matches")

    def packed(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        vector = F.col(vector_col).cast("array<double>")
        usable = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
        usable = usable.where(F.col("id").isNotNull() & finite(F.col("vector"))).dropDuplicates(["id", "vector"])
        n_blocks = max(1, -(-usable.count() // size))
        block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block")
        blocks = usable.select(block, "id", "vector").repartition(n_blocks, "block")
        blocks.mapInArrow(_pack, "block long, ids binary, widths binary, vectors binary").write.parquet(f"{home}/{name}")
        return spark.read.parquet(f"{home}/{name}"), n_blocks

    (asked, n_asked), (given, n_given) = packed(queries, query_block, "queries"), packed(vectors, candidate_block, "candidates")
    grid = spark.range(n_asked * n_given).select(F.floor(F.col("id") / n_given).alias("q"), (F.col("id") % n_given).alias("c"))
    pairs = (
        grid.join(asked.toDF("q", "q_ids", "q_widths", "q_vectors"), "q")
        .join(given.toDF("c", "c_ids", "c_widths", "c_vectors"), "c")
        .select("q_ids", "q_widths", "q_vectors", "c_ids", "c_widths", "c_vectors")
        .repartition(n_asked * n_given)
    )
    best = pairs.mapInArrow(_best(k), "query_id long, vec_id long, score double").dropDuplicates(["query_id", "vec_id"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
