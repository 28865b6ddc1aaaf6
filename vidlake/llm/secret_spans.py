"""Secrets in texts: fixed patterns, and a conditional random field over tokens.

Three patterns find assignments to password-like names, access key ids and long
hexadecimal strings.  A linear-chain field learns from these what secrets look like -
their shape, the tokens around them and the kind of file they are in - and tags every
token as the begin of a secret, inside one, or outside.  It adds spans that the
patterns miss; those the patterns found always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.config import ensure_checkpoint_dir
from vidlake.llm.characters import DIGIT, JOINER, LETTER, PLAIN, UPPER, classes_of, code_points, sum_groups
from vidlake.llm.crf import ChainModel, best_path, fit
from vidlake.llm.text import documents, slices

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
TOKEN_FEATURES = 17
# Neighbours whose words a token is judged by, as steps from it, and the number of
# groups that words are hashed into.  Words that announce a secret share group 1,
# so that one of them speaks for all; group 0 is a missing neighbour.  Two more marks
# say whether such a word is among those before, at whatever step.
NEIGHBOURS = (-3, -2, -1, 1, 2, 3)
WORD_GROUPS = 4096
WORD_MARKS = len(NEIGHBOURS) * WORD_GROUPS + 2
ANNOUNCING = ("password", "passwd", "passphrase", "passcode", "pwd", "secret", "token", "key", "apikey", "api_key", "api-key", "access_key", "secret_key", "private_key", "credential", "credentials", "bearer", "auth")
_FACTOR = 0x9E3779B97F4A7C15


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of every pattern's matches, in code points, by start and then kind."""
    spans = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda span: (span[0], span[2]))


def token_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts: features, start and end in their text, text number, and each text's first token.

    A token is a run of ASCII letters, digits and ``+/_-``.  Every text ends
    with an empty token, so none is without.
    """
    codes, text_starts = code_points(texts)
    classes = classes_of(codes)
    body = (classes & (PLAIN | JOINER)) > 0
    edge = np.diff(np.concatenate(([False], body)).astype(np.int8))
    starts = np.nonzero(edge == 1)[0]
    ends = np.nonzero(edge == -1)[0]  # each text ends in a line feed, so every token ends
    stops = text_starts[1:] - 1
    order = np.argsort(np.concatenate((starts, stops)), kind="stable")
    starts, ends = np.concatenate((starts, stops))[order], np.concatenate((ends, stops))[order]
    number = np.searchsorted(text_starts, starts, side="right") - 1
    first = np.searchsorted(starts, text_starts)

    def count(mask: np.ndarray) -> np.ndarray:
        total = np.zeros(len(mask) + 1, np.int32)
        np.cumsum(mask, dtype=np.int32, out=total[1:])
        return (total[ends] - total[starts]).astype(np.float32)

    length = (ends - starts).astype(np.float32)
    some = np.maximum(length, 1)
    digits, capitals, letters = count((classes & DIGIT) > 0), count((classes & UPPER) > 0), count((classes & LETTER) > 0)
    kind = classes & (LETTER | UPPER | DIGIT)
    turns = count(np.concatenate(([False], kind[1:] != kind[:-1])))
    before = codes[np.maximum(starts - 1, 0)]
    assigned = np.isin(before, np.array([ord(c) for c in "=:\"'"], np.uint32)) & (starts > 0)
    shape = [length >= 12, length >= 16, length >= 20, length >= 32, digits / some, capitals / some, (digits > 0) & (letters > 0), np.minimum(turns / some, 1), (digits > 2) & (length >= 16), assigned]
    long_mixed = (length >= 12) & (digits > 1)
    follows = np.concatenate(([False], long_mixed[:-1])) & (np.arange(len(starts)) != first[number])
    leads = np.concatenate((long_mixed[1:], [False]))
    short_before = np.concatenate(([0], length[:-1]))
    # The file: how much of it is digits, marks, and lines that assign something.
    per_text = np.diff(text_starts)
    file = [sum_groups((classes & DIGIT) > 0, text_starts) / per_text, sum_groups((codes == 61) | (codes == 123) | (codes == 59), text_starts) / per_text * 10]
    features = np.column_stack([*shape, assigned & (length >= 12), follows, leads, (short_before > 0) & (short_before < 10), *[f[number] for f in file], long_mixed]).astype(np.float32)
    return features, starts - text_starts[number], ends - text_starts[number], number, first


def _word_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each token's characters in lower case, equal wherever the token stands."""
    place = np.arange(len(codes)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(codes)]))))
    powers = np.multiply.accumulate(np.full(int((ends - starts).max(initial=0)) + 1, _FACTOR, np.uint64))
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes).astype(np.uint64)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(lower * powers[np.minimum(place, len(powers) - 1)], out=total[1:])  # wraps around
    return total[ends] - total[starts]


def neighbour_words(texts: list[str], starts: np.ndarray, ends: np.ndarray, number: np.ndarray) -> np.ndarray:
    """For every token, the words of its neighbours in the same text as marks: a column for each of ``NEIGHBOURS``, and one for words that announce a secret."""
    codes, text_starts = code_points(texts)
    hashes = _word_hashes(codes, starts + text_starts[number], ends + text_starts[number])
    known, bounds = code_points(list(ANNOUNCING))
    groups = (2 + (hashes >> np.uint64(32)) % np.uint64(WORD_GROUPS - 2)).astype(np.int32)
    groups[np.isin(hashes, _word_hashes(known, bounds[:-1], bounds[1:] - 1))] = 1
    marks = np.zeros((len(starts), len(NEIGHBOURS)), np.int32)
    for column, step in enumerate(NEIGHBOURS):
        to, of = (slice(-step, None), slice(None, step)) if step < 0 else (slice(None, -step), slice(step, None))
        marks[to, column] = np.where(number[to] == number[of], groups[of], 0)
    announced = (marks[:, np.array(NEIGHBOURS) < 0] == 1).any(axis=1)
    return np.column_stack([marks, announced]).astype(np.int32) + np.arange(len(NEIGHBOURS) + 1, dtype=np.int32) * WORD_GROUPS


def _tags(texts: list[str], spans: list[list[tuple[int, int, int]]], starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Begin, inside and outside tags of tokens, from the values of pattern spans."""
    tags = np.zeros(len(starts), np.int64)
    for i, found in enumerate(spans):
        own = slice(first[i], first[i + 1])
        for start, end, kind in found:
            if kind == 0:  # the value only, not the name before it
                start = ASSIGN.match(texts[i], start).start(2)
            inside = np.nonzero((starts[own] < end) & (ends[own] > start) & (ends[own] - starts[own] >= 8))[0] + first[i]
            tags[inside[1:]] = np.where(tags[inside[1:]] == BEGIN, BEGIN, INSIDE)
            tags[inside[:1]] = BEGIN
    return tags


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tagged tokens in short stretches: around each secret, and a few without one from every text."""
    for batch in slices(batches):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        if not texts:
            continue
        features, starts, ends, number, first = token_features(texts)
        words = neighbour_words(texts, starts, ends, number)
        tags = _tags(texts, [pattern_spans(t) for t in texts], starts, ends, first)
        rows, near_words, marks = [], [], []
        for a, b in zip(first.tolist(), first[1:].tolist()):
            secret = np.nonzero(tags[a:b])[0] + a
            plain = np.linspace(a, b - 1, 4).astype(int)
            longest = a + np.argsort(starts[a:b] - ends[a:b])[:4]
            for centre in {*secret.tolist(), *plain.tolist(), *longest.tolist()}:
                near = slice(max(a, centre - 3), min(b, centre + 4))
                rows.append(features[near].ravel())
                near_words.append(words[near].ravel())
                marks.append(tags[near].astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float32())), pa.array(near_words, pa.list_(pa.int32())), pa.array(marks, pa.list_(pa.int32()))], ["features", "words", "tags"])


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether a pattern matches, for every row."""
    for batch in slices(batches):
        found = [bool(pattern_spans(t or "")) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.bool_())], ["doc_id", "found"])


def fit_secret_tagger(docs: DataFrame, most_texts: int = 2000) -> ChainModel:
    """Learn the field from at most about ``most_texts`` whole texts, half of them with a pattern match.

    All texts are searched for matches, so that rare secrets are learned from
    too.  Texts of either half are chosen by the hash of their ids.  An empty
    table gives a field that tags nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    chance = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) / 1e6
    marked = docs.select("doc_id", "text").mapInArrow(_matches, f"doc_id {id_type}, found boolean").withColumn("chance", chance).checkpoint()  # searched once
    rows_with = {row["found"]: row["count"] for row in marked.groupBy("found").count().collect()}
    half = most_texts // 2
    # The bound on the chance only spares the sort most rows: ten times as many as needed are below it.
    chosen = [marked.where((F.col("found") == found) & (F.col("chance") < 10 * half / max(rows_with.get(found, 0), 1))).orderBy("chance", "doc_id").limit(half) for found in (True, False)]
    ids = F.broadcast(chosen[0].union(chosen[1]).select(F.col("doc_id").alias("chosen_id")).distinct())  # at most most_texts
    sample = docs.join(ids, docs["doc_id"] == ids["chosen_id"], "left_semi")
    rows = sample.select("text").mapInArrow(_examples, "features array<float>, words array<int>, tags array<int>").toPandas()  # bounded by the sample
    if rows.empty:
        return ChainModel(np.zeros((TOKEN_FEATURES, 3)), np.array([1.0, 0.0, 0.0]), np.zeros((3, 3)))
    starts = np.concatenate(([0], np.cumsum(rows["tags"].map(len))))
    features = np.concatenate(rows["features"].tolist()).reshape(-1, TOKEN_FEATURES).astype(float)
    words = np.concatenate(rows["words"].tolist()).reshape(-1, len(NEIGHBOURS) + 1)
    return fit(features, np.concatenate(rows["tags"].tolist()), starts, 3, marks=words, kinds=WORD_MARKS)


def tag_tokens(features: np.ndarray, first: np.ndarray, model: ChainModel, words: np.ndarray | None = None) -> np.ndarray:
    """The most likely tags of all tokens.

    A token whose score outside exceeds its other scores by more than any two
    steps can return is outside on every best path.  The chain is cut there, so
    only the stretches between are decoded; the result is that of the whole chain.
    """
    scores = model.scores(features.astype(np.float64), words)
    slack = 2 * (model.steps.max() - model.steps.min())
    doubtful = scores[:, OUTSIDE] - scores[:, BEGIN:].max(axis=1) <= slack
    tags = np.zeros(len(scores), np.int64)
    if doubtful.any():
        # Each stretch keeps the certain tokens beside it; a text's first token starts anew.
        starts_text = np.zeros(len(scores), bool)
        starts_text[first[:-1]] = True
        ends_text = np.append(starts_text[1:], True)
        kept = doubtful | (np.append(doubtful[1:], False) & ~ends_text) | (np.append(False, doubtful[:-1]) & ~starts_text)
        at = np.nonzero(kept)[0]
        fresh = np.concatenate(([True], (np.diff(at) > 1) | starts_text[at[1:]]))
        tags[at] = best_path(scores[at], model.steps, np.append(np.nonzero(fresh)[0], len(at)))
    return tags


def _model_spans(tags: np.ndarray, starts: np.ndarray, ends: np.ndarray, number: np.ndarray, texts: int) -> list[list[tuple[int, int, int]]]:
    """Spans of tagged tokens per text: a begin with the inside tokens that follow it."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(texts)]
    at = np.nonzero(tags)[0]
    last = -2
    for i in at.tolist():
        own = out[number[i]]
        if tags[i] == INSIDE and last == i - 1 and own:
            own[-1] = (own[-1][0], int(ends[i]), 3)
        elif ends[i] > starts[i]:
            own.append((int(starts[i]), int(ends[i]), 3))
        last = i
    return out


def written(spans: list[tuple[int, int, int]]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame, model: ChainModel) -> DataFrame:
    """All secrets of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_assign, n_access, n_hex, pattern_spans and spans, both
    as kind:start:end in code points, by start and then kind, comma-joined.
    ``spans`` has the pattern spans and, as kind 'model', those tagged ones
    that overlap none of them.  Null and empty texts have no spans.
    """
    parts = (model.weights, model.bias, model.steps, model.mark_weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ChainModel(*parts)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            if not texts:
                continue
            features, starts, ends, number, first = token_features(texts)
            tagged = _model_spans(tag_tokens(features, first, own, neighbour_words(texts, starts, ends, number)), starts, ends, number, len(texts))
            counts, fixed, every = [], [], []
            for text, extra in zip(texts, tagged):
                found = pattern_spans(text)
                new = [s for s in extra if not any(a < s[1] and s[0] < b for a, b, _ in found)]
                counts.append([sum(k == kind for _, _, k in found) for kind in range(3)])
                fixed.append(written(found))
                every.append(written(sorted(found + new, key=lambda s: (s[0], s[2]))))
            numbers = [pa.array(column, pa.int64()) for column in zip(*counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *numbers, pa.array(fixed), pa.array(every)], ["doc_id", "n_assign", "n_access", "n_hex", "pattern_spans", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_assign long, n_access long, n_hex long, pattern_spans string, spans string")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, and all spans.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 and spans.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    found = find_secrets(docs, fit_secret_tagger(docs))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("pattern_spans").cast("binary"), 256).alias("base_sha256"), "spans")
