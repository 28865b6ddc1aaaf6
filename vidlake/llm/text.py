"""Shared text conventions: tables, white space, words and bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.sources.tables import read_table

# White space is the space and the control characters tab to carriage return;
# a word is a run of anything else.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder: doc_id, text, lang, source, n_chars."""
    return read_table(spark, folder, "documents")


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def learning_fold(doc_id: Column, folds: int) -> Column:
    """Fold 0 to ``folds - 1`` of a document, from the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` of text.

    A single text above the bound travels alone, whole.  This keeps the arrays
    that vectorised text code builds small, whatever the lengths of the texts.
    """
    for batch in batches:
        lengths = batch.column(column)
        sizes = pa.compute.fill_null(pa.compute.binary_length(lengths), 0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)
