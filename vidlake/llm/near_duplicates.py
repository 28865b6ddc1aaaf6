"""Near-duplicate documents by SimHash fingerprints and a popcount grid.

A fingerprint's bits are cut into two-bit segments, and each segment's number of
set bits is a coordinate.  The Manhattan distance of two such points is never above
the number of differing bits, so it is a lower bound.  The coordinates are grouped
into blocks: if fingerprints differ in at most k bits, all but k blocks are equal.
Each choice of that many blocks is a grid, and only points that share a cell of some
grid are compared, first by the bound and then exactly.

Cells that hold many points are cut into chunks and compared chunk against chunk in
different tasks.  Each comparison returns one link per point to the smallest it
reaches, never all pairs, and the links are joined into components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.config import ensure_checkpoint_dir
from vidlake.llm.text import documents

SEED = 42
# The 32 two-bit segments form this many blocks besides the k that may differ.  More
# blocks give more grids, with smaller cells in which fewer unrelated points meet.
EQUAL_BLOCKS = 4
# The lower bit of every segment.
LOW = 0x5555555555555555
# Cells with no more points than this are compared pair by pair, all cells at once.
SMALL_CELL = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash: bit b is set if over half of the shingles' XXH64 hashes have it set.

    A-Z are lower-cased and words joined by single spaces.  Under
    ``shingle_words`` words the whole sequence is one shingle; without words
    the fingerprint is 0.
    """
    words = text.lower().split()  # on bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = len(words) - shingle_words + 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:count].tolist(), ends[shingle_words - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for part in range(0, count, 1 << 16):  # bounds the unpacked bits
        octets = hashes[part : part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])

    return run


def _cells(value: Column, max_bits: int) -> Column:
    """The cell of a fingerprint's point in each grid, as an array of hashes.

    The 32 coordinates are written in unary (0, 1, 2 as 00, 01, 11), so the
    Manhattan distance of two points is the number of bits in which they differ.
    """
    half = F.shiftrightunsigned(value, 1)
    any_bit, both_bits = value.bitwiseOR(half).bitwiseAND(F.lit(LOW)), value.bitwiseAND(half).bitwiseAND(F.lit(LOW))
    point = any_bit.bitwiseOR(F.shiftleft(both_bits, 1))
    blocks = EQUAL_BLOCKS + max_bits
    edges = [2 * (32 * b // blocks) for b in range(blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    cells = []
    for number, chosen in enumerate(combinations(masks, EQUAL_BLOCKS)):
        mask = sum(chosen)
        cells.append(F.xxhash64(F.lit(number), point.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    return F.array(*cells)


def _points(prints: np.ndarray) -> np.ndarray:
    """Segment popcounts in unary, as in ``_cells``."""
    half, low = prints >> np.uint64(1), np.uint64(LOW)
    return ((prints | half) & low) | ((prints & half & low) << np.uint64(1))


def _links_of_cell(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each of the distinct ``prints`` to the smallest that it reaches by steps of ``max_bits`` or fewer."""
    n = len(prints)
    points = _points(prints)
    near = np.zeros((n, n), bool)
    for i in range(0, n, 256):
        rows, columns = np.nonzero(np.bitwise_count(points[i : i + 256, None] ^ points[None, :]) <= max_bits)
        exact = np.bitwise_count(prints[i + rows] ^ prints[columns]) <= max_bits
        near[i + rows[exact], columns[exact]] = True
    label = np.arange(n)
    while True:
        smallest = np.array([label[row].min() for row in near])
        smallest = smallest[smallest]  # follow the label's own label
        if (smallest == label).all():
            break
        label = smallest
    moved = np.nonzero(label != np.arange(n))[0]
    return prints[moved], prints[label[moved]]


def _links_of_small_cells(cell: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """All close pairs within cells of at most ``SMALL_CELL`` prints; ``cell`` numbers them in order."""
    points, found = _points(prints), []
    for step in range(1, min(SMALL_CELL, len(prints))):
        first = np.nonzero(cell[step:] == cell[:-step])[0]
        first = first[np.bitwise_count(points[first] ^ points[first + step]) <= max_bits]
        first = first[np.bitwise_count(prints[first] ^ prints[first + step]) <= max_bits]
        found.append((prints[first + step], prints[first]))
    return found


def _links(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within runs of equal (cell, a, b), from rows sorted by them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(keys: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
            cuts = np.nonzero((keys[1:] != keys[:-1]).any(axis=1))[0] + 1
            starts = np.concatenate(([0], cuts))
            sizes = np.diff(np.concatenate((starts, [len(points)])))
            small = np.repeat(sizes <= SMALL_CELL, sizes)
            found = _links_of_small_cells(np.repeat(np.arange(len(sizes)), sizes)[small], points[small], max_bits)
            for start, size in zip(starts[sizes > SMALL_CELL].tolist(), sizes[sizes > SMALL_CELL].tolist()):
                found.append(_links_of_cell(points[start : start + size], max_bits))
            if not found:
                found = [(points[:0], points[:0])]
            ends = [np.concatenate(side).view(np.int64) for side in zip(*found)]
            return pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], ["u", "v"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "a", "b", "print")])
            rows = np.concatenate([*held, rows])
            # The last run may go on in the next batch.
            last = (rows[:, :3] != rows[-1, :3]).any(axis=1).nonzero()[0]
            end = last[-1] + 1 if len(last) else 0
            held = [rows[end:]]
            if end:
                yield links(rows[:end, :3], rows[:end, 3].copy().view(np.uint64))
        if held:
            yield links(held[0][:, :3], held[0][:, 3].copy().view(np.uint64))

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = 4, chunk: int = 2048) -> DataFrame:
    """Links (u, v) that join every two distinct fingerprints differing in at most ``max_bits`` bits.

    ``prints`` has one row per distinct ``print`` (long).  Not every close pair
    has a row, but each is connected by rows.  No comparison holds more than
    about two chunks of points.
    """
    keyed = prints.select("print", F.explode(_cells(F.col("print"), max_bits)).alias("cell"))
    # Stored once, so that the join below can split a cell that holds many points.
    crowded = keyed.groupBy("cell").count().where("count > 1").checkpoint()
    chunks = F.ceil(F.col("count") / chunk).cast("int")
    own = F.pmod(F.xxhash64("print"), chunks).cast("int")
    placed = keyed.join(crowded, "cell").select("cell", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
    compared = placed.select("cell", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "print")
    together = compared.repartition("cell", "a", "b").sortWithinPartitions("cell", "a", "b", "print")
    return together.mapInArrow(_links(max_bits), "u long, v long").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each linked ``node`` reaches.

    Alternates two steps until nothing changes: every node points its larger
    neighbours to its smallest one, then its smaller neighbours.  The number of
    rounds grows with the logarithm of the longest path.
    """
    edges = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().checkpoint()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest.checkpoint(), "u").select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = small.select("e.*").where("u != v").distinct().checkpoint()
        state = _state(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The fingerprint and the group of every row of ``docs`` (doc_id, text).

    Returns doc_id, print (long) and component_id: the smallest doc_id that
    links of at most ``max_bits`` differing bits reach.  Null and empty texts
    have fingerprint 0 and are linked like any other.  Repeated rows are
    returned as often as they occur.  Rows without id join a group but don't
    name it; a group of such rows only has a null component_id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    prints = docs.select("doc_id", "text").mapInArrow(_fingerprints(shingle_words), f"doc_id {id_type}, print long").checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("least_id")).checkpoint()
    roots = components(fingerprint_links(distinct.select("print"), max_bits))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select("print", "least_id", F.coalesce("root", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = rooted.select("print", "root").join(named, "root").select("print", "component_id").checkpoint()
    return prints.join(groups, "print").select("doc_id", "print", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest id stays.

    All columns stay as they are.  Rows that repeat the id that stays are kept,
    and so are rows without id.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone.hint("shuffle_hash"), docs["doc_id"] == gone["gone_id"], "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document.

    Shingles have four words; fingerprints link at four or fewer differing bits.
    """
    groups = near_duplicate_groups(documents(spark, folder))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
