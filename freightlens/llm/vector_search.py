"""Exact top-k inner products over vectors in descending order of length.

Vectors are rotated by the singular vectors of the whole table, so that their
first components hold most of every product. They lie in blocks by descending
length. The block of the longest gives each query a first score to beat; in
every other block the partial product over the first components plus the
Cauchy-Schwarz bound of the rest rules out most vectors, and blocks too short
to beat any query's score are passed over. What is left is scored exactly, in
whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.common import stored

BLOCK_ROWS = 8192
QUERY_ROWS = 512
HEAD = 0.75  # share of the rotated components that the partial product takes
SCALE = 64.0
BLOCK_TYPE = "block long, longest double, ids binary, rows binary, vectors binary"


def whole_numbers(vector: Column) -> Column:
    """floor(64 x) of each component; null for vectors that are null or hold null or non-finite components."""
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long")))


def _blocks(vectors: DataFrame, width: int, size: int) -> DataFrame:
    """``vectors`` (id, row, v) packed in their present order, ``size`` to a row."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32

        def pack(rows: pd.DataFrame) -> pd.DataFrame:
            nonlocal number
            v = np.zeros((len(rows), width), np.int64)
            for i, x in enumerate(rows["v"]):
                v[i, : len(x)] = x
            longest = float(np.sqrt((v.astype(float) ** 2).sum(axis=1).max()))
            number += 1
            ids, places = (rows[c].to_numpy(np.int64).tobytes() for c in ("id", "row"))
            return pd.DataFrame([(number, longest, ids, places, v.tobytes())], columns=["block", "longest", "ids", "rows", "vectors"])

        held = None
        for rows in batches:
            held = rows if held is None else pd.concat([held, rows], ignore_index=True)
            while len(held) >= size:
                yield pack(held[:size])
                held = held[size:]
        if held is not None and len(held):
            yield pack(held)

    return vectors.mapInPandas(packed, BLOCK_TYPE)


def _rotation(blocks: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, strongest first, from the sum of their outer products."""

    def gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for rows in batches:
            for v in rows["vectors"]:
                x = np.frombuffer(v, np.int64).reshape(-1, width).astype(float)
                total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    total = np.zeros(width * width)
    sums = blocks.select("vectors").mapInPandas(gram, "cell int, value double").groupBy("cell").agg(F.sum("value"))
    for cell, value in sums.collect():
        total[cell] = value
    return np.linalg.svd(total.reshape(width, width))[0]


def best_of_block(q: np.ndarray, q_rows: np.ndarray, floor: np.ndarray, x: np.ndarray, x_ids: np.ndarray, x_rows: np.ndarray,
                  rotation: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, places, scores) of up to ``k`` best vectors of a block that reach the query's ``floor``."""
    a, b = q.astype(float) @ rotation, x.astype(float) @ rotation
    head = int(np.ceil(HEAD * q.shape[1]))
    rest = [np.sqrt((m[:, head:] ** 2).sum(axis=1)) for m in (a, b)]
    bound = a[:, :head] @ b[:, :head].T + rest[0][:, None] * rest[1][None, :]
    slack = 1e-9 * np.sqrt((a**2).sum(axis=1) * (b**2).sum(axis=1).max(initial=0)) + 1e-6
    for i in range(len(q)):
        open_ = np.flatnonzero(bound[i] >= floor[i] - slack[i])
        open_ = open_[x_rows[open_] != q_rows[i]]
        # By descending bound, until k scores are known that no later bound reaches.
        open_ = open_[np.argsort(-bound[i][open_], kind="stable")]
        scores, at, step = np.zeros(0, np.int64), 0, 8 * k
        while at < len(open_):
            if len(scores) >= k and bound[i][open_[at]] < np.partition(scores, -k)[-k] - slack[i]:
                break
            scores = np.r_[scores, x[open_[at : at + step]] @ q[i]]
            at += step
        places = open_[: len(scores)]
        best = np.lexsort((x_ids[places], -scores))[:k]
        yield i, places[best], scores[best]


def _arrays(row: tuple, width: int) -> tuple[np.ndarray, ...]:
    """Queries and vectors of a pair of blocks, each with ids and row numbers."""
    ids = [np.frombuffer(v, np.int64) for v in (row.q_ids, row.q_rows, row.ids, row.rows)]
    q, x = (np.frombuffer(v, np.int64).reshape(-1, width) for v in (row.q_vectors, row.vectors))
    return q, ids[0], ids[1], x, ids[2], ids[3]


def _with_floors(pairs: DataFrame, rotation: np.ndarray, k: int) -> DataFrame:
    """Query blocks with each query's k-th score in the block they are joined with, and the least length that can reach one."""
    width = len(rotation)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            floors, shortest = [], []
            for r in batch.itertuples():
                q, _, q_rows, x, x_ids, x_rows = _arrays(r, width)
                floor = np.full(len(q), -np.inf)
                for i, _, scores in best_of_block(q, q_rows, floor.copy(), x, x_ids, x_rows, rotation, k):
                    if len(scores) == k:
                        floor[i] = scores[-1]
                lengths = np.sqrt((q.astype(float) ** 2).sum(axis=1))
                floors.append(floor.tobytes())
                # A query needs vectors of length floor / own length at least; of any length if its floor is not positive.
                needed = np.where(floor > 0, floor / np.maximum(lengths, 1e-9), 0.0)
                shortest.append(float(needed.min()) * (1 - 1e-9))
            yield batch[["q_block", "q_ids", "q_rows", "q_vectors"]].assign(floor=floors, shortest=shortest)

    return pairs.mapInPandas(search, "q_block long, q_ids binary, q_rows binary, q_vectors binary, floor binary, shortest double")


def _best(pairs: DataFrame, rotation: np.ndarray, k: int) -> DataFrame:
    """The best vectors for each query in each pair of blocks.

    Scores found in one block of a task are the least to reach in its next ones.
    """
    width = len(rotation)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floors: dict[int, np.ndarray] = {}
        for batch in batches:
            for r in batch.itertuples():
                q, q_ids, q_rows, x, x_ids, x_rows = _arrays(r, width)
                floor = floors.setdefault(r.q_block, np.frombuffer(r.floor).copy())
                out = []
                for i, places, scores in best_of_block(q, q_rows, floor.copy(), x, x_ids, x_rows, rotation, k):
                    if len(places):
                        out.append(pd.DataFrame({"q_row": q_rows[i], "query_id": q_ids[i], "vec_id": x_ids[places], "score": scores}))
                    if len(places) == k:
                        floor[i] = max(floor[i], scores[-1])
                if out:
                    yield pd.concat(out, ignore_index=True)

    return pairs.mapInPandas(search, "q_row long, query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` highest integer inner products of each query row.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the query rows.
    All other rows are a query's candidates, also those that repeat its id;
    equal scores go by the smaller vec_id. Rows with a null id and unsound
    vectors take no part; a shorter vector counts as padded with zeros.
    """
    v = whole_numbers(F.col("embedding"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), v.alias("v"), is_query.alias("query"))
    rows = stored(rows.where("id IS NOT NULL AND v IS NOT NULL").withColumn("row", F.monotonically_increasing_id()), "vectors")
    width = max(1, rows.agg(F.max(F.size("v"))).first()[0] or 0)
    length = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    blocks = stored(_blocks(rows.orderBy(length.desc(), "row").select("id", "row", "v"), width, BLOCK_ROWS), "vectors")
    numbers = blocks.select("block").withColumn("n", F.row_number().over(Window.orderBy("block")))
    blocks = stored(blocks.join(numbers, "block").drop("block"), "vectors")
    queries = _blocks(rows.where("query").select("id", "row", "v"), width, QUERY_ROWS)
    queries = queries.select(*(F.col(c).alias(f"q_{c}") for c in ("block", "ids", "rows", "vectors")))
    rotation = _rotation(blocks, width)
    queries = stored(_with_floors(queries.withColumn("n", F.lit(1)).join(blocks, "n"), rotation, k), "vectors")
    # Which blocks of vectors are long enough for one of a block's queries is settled by numbers alone.
    every = F.explode(F.sequence(F.lit(1), F.lit(max(1, blocks.count()))))
    pairs = queries.select("q_block", "shortest", every.alias("n")).join(blocks.select("n", "longest"), "n")
    pairs = stored(pairs.where("longest >= shortest").select("q_block", "n"), "vectors")
    found = _best(pairs.join(queries, "q_block").join(blocks, "n"), rotation, k)
    rank = F.row_number().over(Window.partitionBy("q_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
