"""Exact search for the largest inner products, term at a time.

Vectors become rows of integer weights.  Rows are dealt into cells of bounded
size, every cell of queries meets every cell of candidates once, and there a
query adds, for each of its non-zero components, that component's postings to
one dense array of scores.  The best of each cell are selected by partition
and merged over the cells.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_CELL = 20_000
QUERIES_PER_CELL = 1_000


def _weights(vectors: pa.ChunkedArray, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, component and weight of every non-zero component."""
    v = vectors.combine_chunks()
    values = np.floor(scale * v.flatten().to_numpy().astype(np.float64)).astype(np.int64)
    length = np.diff(v.offsets.to_numpy())
    row = np.repeat(np.arange(len(v)), length)
    component = np.arange(len(values)) - np.repeat(np.cumsum(length) - length, length)
    there = values != 0
    return row[there], component[there], values[there]


def best_of_cell(queries: pa.Table, candidates: pa.Table, k: int, scale: int) -> pa.Table:
    """The ``k`` best candidates of each query; columns ``id``, ``vector``."""
    candidates = candidates.sort_by("id")
    ids, query_ids = candidates.column("id").to_numpy(), queries.column("id").to_numpy()
    doc, component, weight = _weights(candidates.column("vector"), scale)
    order = np.argsort(component, kind="stable")
    doc, component, weight = doc[order], component[order], weight[order]
    q_row, q_component, q_weight = _weights(queries.column("vector"), scale)
    begins, ends = (np.searchsorted(component, q_component, side=s) for s in ("left", "right"))
    bounds = np.searchsorted(q_row, np.arange(len(query_ids) + 1))
    out: list[list[np.ndarray]] = [[], [], []]
    for q, own in enumerate(query_ids):
        scores = np.zeros(len(ids), dtype=np.int64)
        for t in range(bounds[q], bounds[q + 1]):
            postings = slice(begins[t], ends[t])
            scores[doc[postings]] += q_weight[t] * weight[postings]
        others = np.flatnonzero(ids != own)
        if len(others) > k:
            # All that reach the k-th score stay, and ties go by place, that is, by id.
            least = np.partition(scores[others], len(others) - k)[len(others) - k]
            others = others[scores[others] >= least]
            others = others[np.argsort(-scores[others], kind="stable")[:k]]
        out[0].append(np.full(len(others), own))
        out[1].append(ids[others])
        out[2].append(scores[others])
    q, i, s = (np.concatenate(x) if x else np.empty(0, dtype=np.int64) for x in out)
    return pa.table({"query_id": q, "id": i, "score": s})


def top_products(rows: DataFrame, is_query: F.Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row of ``rows`` (``id`` long, ``vector`` array) that is a
    query, the ``k`` other rows with the largest inner products.

    Components are turned into the integers ``floor(scale * x)``; products
    must fit 64 bits.  Returns ``query_id``, ``rank`` from 1, ``id`` and
    ``score``; ties go to the smaller id, and fewer rows come back when there
    are fewer candidates.  Vectors that are null or hold a null, NaN or
    infinite component take no part; missing components count as 0.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select("id", "vector", is_query.alias("is_query")).where(F.coalesce(finite, F.lit(False)))
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    cells, query_cells = math.ceil(n / CANDIDATES_PER_CELL), math.ceil(n_queries / QUERIES_PER_CELL)

    def dealt(df: DataFrame, own: str, own_cells: int, other: str, other_cells: int) -> DataFrame:
        """Each row in its own cell, once for every cell of the other side."""
        return df.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(max(1, own_cells))).alias(own),
                         F.explode(F.expr(f"sequence(0L, {max(1, other_cells) - 1}L)")).alias(other))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return best_of_cell(queries, candidates, k, scale)

    found = (dealt(rows.where("is_query"), "q", query_cells, "c", cells).groupBy("c", "q")
             .cogroup(dealt(rows, "c", cells, "q", query_cells).groupBy("c", "q"))
             .applyInArrow(search, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
