"""Exact top-k inner products by reading sorted lists, without random access.

Vectors are packed into chunks.  In a chunk, each component is a list of its
vectors in order of that component.  A query reads every list from the end that its
own component favours, all to the same depth.  What has been read gives each vector
a lower and an upper bound of its score: a component not yet read is at best the last
value read and at worst the list's end.  Reading stops when few vectors can still be
among the k best; their scores are then resolved exactly.

Queries, packed in blocks, meet every chunk once, and the chunks' best are ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.sources.tables import read_table

CHUNK_ROWS = 8192
BLOCK_QUERIES = 256
# Parts of the lists read before the bounds are looked at again.
DEPTHS = (0.5, 0.8, 1.0)


def best_of_chunk(queries: np.ndarray, vectors: np.ndarray, k: int, barred: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of all pairs that can be among a query's ``k`` best in this chunk.

    Both arrays hold integers, one row per vector.  Ties at the k-th place are
    all returned.  The ``barred`` pairs (queries, vectors) take no part.
    """
    n = len(vectors)
    values = vectors.astype(float)
    order = np.argsort(values, axis=0, kind="stable")
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
    lists = np.take_along_axis(values, order, axis=0)
    up, down = np.maximum(queries, 0).astype(float).T, np.minimum(queries, 0).astype(float).T
    waiting = np.arange(len(queries))
    found = []
    for depth in DEPTHS:
        read = min(n, max(k, int(np.ceil(depth * n))))
        high, low = place >= n - read, place < read  # read from the top, and from the bottom
        a, b = up[:, waiting], down[:, waiting]
        seen = (values * high) @ a + (values * low) @ b
        unread_high, unread_low = (~high).astype(float), (~low).astype(float)
        upper = seen + unread_high @ (a * lists[n - read][:, None]) + unread_low @ (b * lists[read - 1][:, None])
        lower = seen + unread_high @ (a * lists[0][:, None]) + unread_low @ (b * lists[-1][:, None])
        shut = np.zeros((n, len(queries)), bool)
        shut[barred[1], barred[0]] = True
        upper[shut[:, waiting]] = lower[shut[:, waiting]] = -np.inf
        least = np.partition(lower, n - k, axis=0)[n - k] if n > k else np.full(len(waiting), -np.inf)
        # Sums of large numbers may be rounded; the margin keeps every true candidate.
        margin = np.where(np.isfinite(least), 1e-9 * np.abs(least), 0)
        open_pairs = (upper >= least - margin) & (upper > -np.inf)
        settled = (open_pairs.sum(axis=0) <= max(4 * k, n // 16)) | (read == n)
        vector, query = np.nonzero(open_pairs[:, settled])
        found.append((waiting[settled][query], vector))
        waiting = waiting[~settled]
        if not len(waiting):
            break
    query, vector = (np.concatenate(side) for side in zip(*found))
    return query, vector, np.einsum("ij,ij->i", queries[query], vectors[vector])


def _packed(rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack (id, vector) rows of equal width into chunks of at most ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            vectors = batch.column("vector")
            widths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(widths):
                at = np.nonzero(widths == width)[0]
                for i in range(0, len(at), rows):
                    part = pa.array(at[i : i + rows])
                    body = vectors.take(part).flatten().to_numpy().astype("<i8").tobytes()
                    own = ids[at[i : i + rows]].astype("<i8")
                    yield pa.RecordBatch.from_arrays([pa.array([int(width)], pa.int32()), pa.array([int(own[0])]), pa.array([own.tobytes()]), pa.array([body])], ["width", "first", "ids", "body"])

    return run


def _matrix(body: bytes, rows: int, width: int) -> np.ndarray:
    """Vectors from their packed components; empty ones count as a single zero, as their products are 0."""
    return np.frombuffer(body, "<i8").reshape(rows, width) if width else np.zeros((rows, 1), np.int64)


def _searched(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width, query_ids, query_body, ids, body = (batch.column(c)[row].as_py() for c in ("width", "query_ids", "query_body", "ids", "body"))
                query_ids, ids = np.frombuffer(query_ids, "<i8"), np.frombuffer(ids, "<i8")
                by_id = np.argsort(ids, kind="stable")
                start, end = (np.searchsorted(ids[by_id], query_ids, side) for side in ("left", "right"))
                own = np.repeat(np.arange(len(query_ids)), end - start), by_id[np.concatenate([np.arange(a, b) for a, b in zip(start, end)])]
                query, vector, score = best_of_chunk(_matrix(query_body, len(query_ids), width), _matrix(body, len(ids), width), k, own)
                query, vector = query_ids[query], ids[vector]
                order = np.lexsort((vector, -score, query))
                query, vector, score = query[order], vector[order], score[order]
                firsts = np.concatenate(([True], query[1:] != query[:-1])) if len(query) else np.zeros(0, bool)
                rank = np.arange(len(query)) - np.maximum.accumulate(np.where(firsts, np.arange(len(query)), 0))
                best = rank < k
                yield pa.RecordBatch.from_arrays([pa.array(query[best]), pa.array(vector[best]), pa.array(score[best])], ["query_id", "vec_id", "score"])

    return run


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, rows_per_part: int = 200_000) -> DataFrame:
    """The ``k`` best other vectors of each query, by integer inner product.

    Both frames have ``id`` (long) and ``vector`` (array of long, without nulls);
    only vectors of a query's width are compared with it.  Returns query_id,
    rank (from 1), vec_id and score; equal scores go to the smaller id.  Empty
    vectors score 0 with each other.  A
    vector never matches its own id.  Repeated ids each take a place, but are asked for once.
    """
    parts = max(1, -(-vectors.count() // rows_per_part)) * 8
    chunk = "width int, first long, ids binary, body binary"
    chunks = vectors.select("id", "vector").mapInArrow(_packed(CHUNK_ROWS), chunk).withColumn("part", F.pmod(F.xxhash64("first"), F.lit(parts)))
    blocks = queries.select("id", "vector").dropDuplicates(["id"]).mapInArrow(_packed(BLOCK_QUERIES), chunk)
    blocks = blocks.select("width", F.col("ids").alias("query_ids"), F.col("body").alias("query_body"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    pairs = chunks.join(blocks, ["width", "part"]).select("width", "query_ids", "query_body", "ids", "body")
    found = pairs.mapInArrow(_searched(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one (vec_id divisible by 100).

    Components become floor(1024 x).  Vectors that are null or hold a null or
    non-finite component take no part.  Returns query_id, rank, vec_id, score.
    """
    table = read_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return search(vectors, vectors.where("id % 100 = 0"))
