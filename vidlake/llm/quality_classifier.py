"""Document quality from a conditional random field over lines.

The field labels every line of a text good or bad.  A line's features are its own and
those of the lines around it, and steps between labels are learned, so a doubtful
line follows its neighbours.  The document's score is the mean probability of a good
line, weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.characters import DIGIT, LETTER, PUNCTUATION, SPACE, UPPER, classes_of, code_points, sum_groups
from vidlake.llm.crf import ChainModel, fit, marginals
from vidlake.llm.text import documents, learning_fold, slices
from vidlake.sources.tables import read_table

GOOD = 1
LINE_FEATURES = 12


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, line lengths, and the first line of each text (with the total last)."""
    codes, text_starts = code_points(texts)
    classes = classes_of(codes)
    ends = np.nonzero(codes == 10)[0]  # every text ends in a line feed
    starts = np.concatenate(([0], ends + 1))
    lengths = np.diff(starts)
    first_line = np.searchsorted(starts, text_starts)

    def count(mask: np.ndarray) -> np.ndarray:
        return sum_groups(mask, starts).astype(float)

    space = (classes & SPACE) > 0
    letters, capitals = count((classes & LETTER) > 0), count((classes & UPPER) > 0)
    digits, marks = count((classes & DIGIT) > 0), count((classes & (LETTER | DIGIT | SPACE)) == 0)
    usual_marks = count((classes & PUNCTUATION) > 0)
    begins = np.nonzero(~space & np.concatenate(([True], space[:-1])))[0]
    number = np.searchsorted(starts, begins, side="right") - 1
    words = np.bincount(number, minlength=len(lengths)).astype(float)
    # A word's hash weighs its characters by their place in it.
    hashes = np.zeros(len(begins), np.uint64)
    if len(begins):
        word_start = np.zeros(len(codes), np.int64)
        word_start[begins] = begins
        place = np.arange(len(codes)) - np.maximum.accumulate(word_start)
        mixed = (codes + np.uint64(1)) * ((place.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        hashes = np.add.reduceat(np.where(space, np.uint64(0), mixed), begins)
    text_of_line = np.searchsorted(first_line, np.arange(len(lengths)), side="right") - 1

    def distinct(values: np.ndarray, owner: np.ndarray, groups: int) -> np.ndarray:
        keyed = values ^ (owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        _, firsts = np.unique(keyed, return_index=True)
        return np.bincount(owner[firsts], minlength=groups).astype(float)

    some_words, some_marks, some_letters = np.maximum(words, 1), np.maximum(letters + digits + marks, 1), np.maximum(letters, 1)
    fresh_words = distinct(hashes, number, len(lengths)) / some_words
    # Four words in a row, within the text: how many of them are new to it.
    runs = hashes[:-3] * np.uint64(3) + hashes[1:-2] * np.uint64(5) + hashes[2:-1] * np.uint64(7) + hashes[3:] * np.uint64(11) if len(hashes) > 3 else hashes[:0]
    owner = text_of_line[number[: len(runs)]]
    inside = owner == text_of_line[number[3:]] if len(runs) else owner == 0
    all_runs = np.bincount(owner[inside], minlength=len(texts))
    fresh_runs = np.where(all_runs > 0, distinct(runs[inside], owner[inside], len(texts)) / np.maximum(all_runs, 1), 1.0)
    own = np.column_stack(
        [
            np.minimum((marks - usual_marks) / some_words, 1),
            (marks - usual_marks) / some_words > 0.3,
            np.minimum(usual_marks / some_words, 3) / 3,
            capitals / some_letters,
            digits / some_marks,
            letters / some_marks,
            1 - fresh_words,
            (1 - fresh_words) * (words > 8),
            np.minimum(letters / some_words, 20) / 20,
            np.minimum(np.log1p(words), 6) / 6,
            words == 0,
            1 - fresh_runs[text_of_line],
        ]
    )
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first_line[:-1]] = own[first_line[:-1]]
    after[first_line[1:] - 1] = own[first_line[1:] - 1]
    return np.hstack([own, before, after]), lengths, first_line


def score_texts(texts: list[str], model: ChainModel) -> np.ndarray:
    """Length-weighted mean probability of a good line, per text."""
    features, lengths, first = line_features(texts)
    share, _ = marginals(model.scores(features), model.steps, first)
    return np.clip(sum_groups(share[:, GOOD] * lengths, first, float) / sum_groups(lengths, first), 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, most_texts: int = 6000) -> ChainModel:
    """Learn the field from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Lines take their document's label.  ``most_texts`` bounds the sample: up to
    half of it of either label, whole texts chosen by the hash of their ids.
    With one label only, every text gets that label's score; without any, 1.
    """
    order = F.xxhash64(F.lit("sample"), "doc_id")
    chosen = [labels.where(F.col("quality") == q).orderBy(order, "doc_id").limit(most_texts // 2).select(F.col("doc_id").alias("labelled_id"), F.lit(q).alias("quality")) for q in (0, 1)]
    found = [rows.count() for rows in chosen]
    if not all(found):
        return ChainModel(np.zeros((3 * LINE_FEATURES, 2)), np.array([0.0, -20.0 if found[0] else 20.0]), np.zeros((2, 2)))
    few = F.broadcast(chosen[0].union(chosen[1]))  # at most most_texts ids
    sample = docs.select("doc_id", "text").join(few, F.col("doc_id") == F.col("labelled_id")).select("quality", "text")
    features, labels, lengths = [], [], []
    # Only line features come to the driver: the sample is bounded.
    for row in sample.mapInArrow(_featured, "quality int, lines int, features array<float>").toLocalIterator():
        features.append(np.array(row["features"], np.float32).reshape(row["lines"], -1))
        labels.append(np.full(row["lines"], row["quality"]))
        lengths.append(row["lines"])
    if not lengths:
        return ChainModel(np.zeros((3 * LINE_FEATURES, 2)), np.array([0.0, 20.0]), np.zeros((2, 2)))
    starts = np.concatenate(([0], np.cumsum(lengths)))
    return fit(np.concatenate(features).astype(float), np.concatenate(labels), starts, 2)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        if texts:
            features, _, first = line_features(texts)
            rows = [features[a:b].ravel().astype(np.float32) for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.int32()), pa.array(np.diff(first), pa.int32()), pa.array(rows, pa.list_(pa.float32()))], ["quality", "lines", "features"])


def score_quality(docs: DataFrame, model: ChainModel) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, higher is better) added or replaced.

    A null text scores like an empty one: a single empty line.
    """
    docs = docs.drop("quality_score")
    parts = (model.weights, model.bias, model.steps)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ChainModel(*parts)
        for batch in slices(batches):
            if batch.num_rows:
                scores = score_texts([t or "" for t in batch.column("text").to_pylist()], own)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "quality_score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields), "quality_score double"])
    return docs.mapInArrow(run, schema)


def learning_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The ``labels`` rows (doc_id, quality) of the four fifths of ids that may be learned from."""
    return read_table(spark, folder, "labels").where(learning_fold(F.col("doc_id"), 5) != 0).select("doc_id", "quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four fifths of the ids.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.3 on).
    """
    docs = documents(spark, folder).select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, learning_labels(spark, folder)))
    held_out = learning_fold(F.col("doc_id"), 5) == 0
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
