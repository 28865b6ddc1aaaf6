"""How filters of a corpus interact: what each removes, in every order and on average over orders.

Applied filters form a set, whatever their order, so all orders run through the
lattice of subsets.  Each edge of it adds one filter to a set, and removes the
documents that fail this filter and passed the set.  Counting the paths that reach an
edge from the empty set and leave it to the full one gives the number of orders it is
part of: removals weighted by it are the filter's Shapley value, and one order's steps
are read off the edges along its path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.text import documents, slices
from vidlake.sources.tables import read_table

FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, SYMBOLS, REPEATED = (1 << i for i in range(5))
_NO_CAPITALS = bytes(set(range(256)) - set(range(65, 91)))
_AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failures(text: bytes, code_points: int) -> int:
    """Bits of the filters that a UTF-8 text fails by itself: too few words, too few distinct ones, too many capitals, symbols."""
    words = text.split()  # on bytes: at the space and the control characters tab to carriage return
    failed = SHORT * (len(words) < 200)
    failed |= REPETITIVE * (100 * len(set(words)) < 50 * len(words))
    failed |= SHOUTING * (100 * len(text.translate(None, _NO_CAPITALS)) > 2 * code_points)
    return failed | SYMBOLS * (len(text.translate(None, b"#$%&*|")) < len(text))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = pc.fill_null(batch.column("text"), "")
        lengths = pc.utf8_length(texts).to_pylist()
        bodies = texts.cast(pa.binary()).to_pylist()
        failed = [failures(body, n) for body, n in zip(bodies, lengths)]
        same = [hashlib.blake2b(body, digest_size=16).digest() for body in bodies]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(failed, pa.int32()), pa.array(same, pa.binary())], ["doc_id", "part", "failed", "same"])


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part and ``failed``, the bits of the filters that each row of ``docs`` (doc_id, text, part) fails.

    A text fails the last filter if a row with a smaller doc_id has the same
    one.  Only hashes and ids are shuffled for it: the smallest id per text is
    found with partial sums, so that a text with very many copies never meets
    in one task, and rows find it by text and id together.  A null text is
    empty; rows without id repeat none, and none repeats them.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    judged = docs.select("doc_id", "text", "part").mapInArrow(_judge, f"doc_id {id_type}, part string, failed int, same binary")
    firsts = judged.where("doc_id is not null").groupBy(F.col("same").alias("first_same")).agg(F.min("doc_id").alias("first_id"))
    found = judged.join(firsts, (F.col("same") == F.col("first_same")) & (F.col("doc_id") == F.col("first_id")), "left")
    repeated = F.col("first_id").isNull() & F.col("doc_id").isNotNull()
    return found.select("doc_id", "part", F.when(repeated, F.col("failed").bitwiseOR(F.lit(REPEATED))).otherwise(F.col("failed")).alias("failed"))


def paths(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """For every subset of the filters: how many orders reach it from the empty set, and how many lead on to the full one."""
    reaching, leaving = np.zeros(1 << filters, np.int64), np.zeros(1 << filters, np.int64)
    reaching[0] = leaving[-1] = 1
    for state in range(1 << filters):
        for f in range(filters):
            if not state >> f & 1:
                reaching[state | 1 << f] += reaching[state]
    for state in reversed(range(1 << filters)):
        for f in range(filters):
            if not state >> f & 1:
                leaving[state] += leaving[state | 1 << f]
    return reaching, leaving


def audit_rows(counts: np.ndarray, names: str) -> Iterator[tuple]:
    """All steps of all orders from ``counts``: documents, good ones and toxic ones by the set of filters they fail."""
    n, sets = len(names), np.arange(1 << len(names))
    passing = np.array([counts[:, (sets & state) == 0].sum(axis=1) for state in sets])
    edges = passing[:, None, :] - passing[sets[:, None] | 1 << np.arange(n)]  # lost on adding each filter to each set
    reaching, leaving = paths(n)
    weight = reaching[:, None] * leaving[sets[:, None] | 1 << np.arange(n)]
    shapley = [int(sum(weight[s, f] * edges[s, f, 0] for s in sets if not s >> f & 1)) for f in range(n)]
    for order in permutations(range(n)):
        state = 0
        for step, f in enumerate(order, 1):
            lost = edges[state, f]
            redundant = edges[0, f, 0] - lost[0]
            state |= 1 << f
            yield ("".join(names[i] for i in order), step, *map(int, (passing[state, 0], lost[0], redundant, counts[0, 1 << f], lost[1], lost[2])), shapley[f])


def audit(failed: DataFrame, names: str = FILTERS) -> DataFrame:
    """Every step of every order of the filters, per part.

    ``failed`` has part, ``failed`` (bits of the filters, first name lowest), and
    the numbers or truth values ``good`` and ``toxic``; other columns are
    ignored.  Spark counts rows by part and set of failed filters; all else
    follows from these few counts.  An empty table gives no rows.
    """
    marks = [F.count("*").alias("rows"), *[F.sum(F.coalesce(F.col(c).cast("long"), F.lit(0))).alias(c) for c in ("good", "toxic")]]
    sums = failed.groupBy("part", "failed").agg(*marks)
    per_part = sums.groupBy("part").agg(F.collect_list(F.struct("failed", "rows", "good", "toxic")).alias("sets"))  # at most one per subset

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = _AUDIT_SCHEMA.replace(",", "").split()[::2]
        for batch in batches:
            for part, found in zip(batch.column("part").to_pylist(), batch.column("sets").to_pylist()):
                counts = np.zeros((3, 1 << len(names)), np.int64)
                for row in found:
                    counts[:, row["failed"]] = row["rows"], row["good"], row["toxic"]
                columns = list(zip(*[(part, *row) for row in audit_rows(counts, names)]))
                kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], fields)

    return per_part.mapInArrow(run, _AUDIT_SCHEMA)


def with_labels(rows: DataFrame, labels: DataFrame, names: Sequence[str] = ("quality", "toxic")) -> DataFrame:
    """``rows`` with ``good`` and ``toxic``: whether a label of the doc_id is 1; without a label, neither."""
    marked = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(*[F.max((F.col(c) == 1).cast("int")).alias(new) for c, new in zip(names, ("good", "toxic"))])
    return rows.join(marked, F.col("doc_id") == F.col("labelled_id"), "left").drop("labelled_id")


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from all documents, per source, in each of their 120 orders.

    Filters: A under 200 words, B under half of them distinct, C over 2 %
    capitals, D a symbol, E the text of a smaller doc_id.
    """
    docs = documents(spark, folder).select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part"))
    return audit(with_labels(failed_filters(docs), read_table(spark, folder, "labels")))
