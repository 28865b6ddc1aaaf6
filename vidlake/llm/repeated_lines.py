"""Drop lines that many documents share, and keep each in one document.

Lines are compared by their normalised key: white space stripped at both ends,
A-Z lower-cased.  Only key hashes and document ids are shuffled to find the
shared lines; a text moves once, to meet the list of lines it loses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.config import ensure_checkpoint_dir
from vidlake.llm.text import documents

_SPACE_BYTES = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, least_length: int) -> bytes | None:
    """128-bit hash of a UTF-8 line's key, or None if the key has under ``least_length`` code points."""
    key = line.strip(_SPACE_BYTES).lower()  # on bytes this lowers A-Z only
    if len(key) < least_length or (len(key) < 4 * least_length and not key.isascii() and len(key.decode()) < least_length):
        return None
    return xxhash.xxh3_128_digest(key)


def _distinct_keys(least_length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                found = {line_key(line, least_length) for line in (text.as_py() or b"").split(b"\n")} - {None}
                rows += [i] * len(found)
                keys += found
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(keys, pa.binary())], ["doc_id", "line"])

    return run


def _without_lines(least_length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, totals, dropped = [], [], []
            for text, shared in zip(batch.column("text").cast(pa.binary()), batch.column("shared_lines")):
                body = text.as_py() or b""
                if shared.is_valid:
                    gone = set(shared.as_py())
                    lines = body.split(b"\n")
                    left = [line for line in lines if line_key(line, least_length) not in gone]
                    kept.append(b"\n".join(left))
                    totals.append(len(lines))
                    dropped.append(len(lines) - len(left))
                else:
                    kept.append(body)
                    totals.append(body.count(b"\n") + 1)
                    dropped.append(0)
            arrays = [c for name, c in zip(batch.schema.names, batch.columns) if name not in ("text", "shared_lines")]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
                [*(name for name in batch.schema.names if name not in ("text", "shared_lines")), "text", "n_lines", "n_dropped"],
            )

    return run


def drop_shared_lines(docs: DataFrame, least_documents: int = 3, least_length: int = 20) -> DataFrame:
    """Remove lines whose key is found in ``least_documents`` documents or more.

    ``docs`` has doc_id, text and any other columns, all returned, with the
    text shortened and n_lines (before) and n_dropped added.  The document with
    the largest doc_id keeps its lines.  Keys under ``least_length`` code points
    are never dropped.  A null or empty text is one empty line and comes back
    empty.  Every row counts as a document; rows that share the largest id all
    keep the line, and so do rows without id if no row has one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("n_lines", "n_dropped", "shared_lines")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    lines = docs.select("doc_id", "text").mapInArrow(_distinct_keys(least_length), f"doc_id {id_type}, line binary")
    counted = lines.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
    # Stored once, so that the join below sees two plain shuffles and can split a very common line.
    shared = counted.where(F.col("n") >= least_documents).select("line", "keeper").checkpoint()
    losing_id = "losing_" + max(docs.columns, key=len)  # no column of docs has this name
    losing = lines.join(shared, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    per_document = losing.groupBy(F.col("doc_id").alias(losing_id)).agg(F.collect_set("line").alias("shared_lines"))
    joined = docs.join(per_document.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col(f"`{losing_id}`")), "left").drop(losing_id)
    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "text string, n_lines long, n_dropped long"])
    cleaned = joined.select(*[F.col(f"`{f.name}`") for f in kept], "text", "shared_lines").mapInArrow(_without_lines(least_length), schema)
    return cleaned.select(*[F.col(f"`{c}`") for c in docs.columns], "n_lines", "n_dropped")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the SHA-256 of what stays of every document's text.

    Lines of 20 code points or more that three documents share stay only in
    the one with the largest id.  Returns doc_id, n_lines, n_dropped, kept_sha256.
    """
    cleaned = drop_shared_lines(documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
