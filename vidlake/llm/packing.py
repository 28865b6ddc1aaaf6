"""Pack token sequences of fixed length by cutting-stock column generation.

Texts are cut into pieces of at most one sequence.  Piece lengths are rounded up to
size classes, and a linear program chooses patterns - how many pieces of each class
share a sequence - so that few sequences are needed.  New patterns come from a
knapsack problem over the program's prices.  The solution is rounded down, the rest
filled greedily, and pieces, ranked within their class, take the places of the
patterns.  Only counts per class reach the program; pieces stay in Spark.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.config import ensure_checkpoint_dir
from vidlake.llm.text import documents, slices

CAPACITY = 4096
END_OF_TEXT = 2
# Lengths are rounded up to multiples of this for the program; it is also the smallest class.
GRAIN = 16


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern: an unbounded knapsack solved by dynamic programming.

    ``sizes`` rise.  Returns its value and the count of each size.
    """
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if fitting[room]:
            options = value[room - sizes[: fitting[room]]] + prices[: fitting[room]]
            best = options.argmax()
            if options[best] > value[room]:
                value[room], choice[room] = options[best], best
    counts, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return value[capacity], counts


def fractional_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-3, rounds: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """Solve the linear program by the simplex method, making columns as prices ask for them.

    Returns patterns (one per column) and how often each is used.  Stops when a
    bound proves the number of sequences within ``gap`` of the least possible.
    """
    fill = capacity // sizes
    patterns, inverse = np.diag(fill).astype(np.int64), np.diag(1.0 / fill)
    used = demand / fill
    for _ in range(rounds):
        value, column = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + gap:
            break
        direction = inverse @ column
        ratio = np.where(direction > 1e-9, used / np.where(direction > 1e-9, direction, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        used = np.maximum(used - step * direction, 0)
        used[out] = step
        patterns[:, out] = column
        row = inverse[out] / direction[out]
        inverse -= np.outer(direction, row)
        inverse[out] = row
    return patterns, used


def cutting_plan(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and whole numbers of sequences that place exactly or more than ``demand`` pieces."""
    if not len(sizes):
        return []
    patterns, used = fractional_patterns(sizes, demand, capacity)
    whole = np.floor(used + 1e-6).astype(np.int64)
    plan = [(patterns[:, j], int(whole[j])) for j in np.nonzero(whole)[0]]
    left = demand - patterns @ whole
    left = np.maximum(left, 0)
    while left.any():  # under one sequence per class is left
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for i in np.nonzero(left)[0][::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, times))
        left = left - times * pattern
    return plan


# Marks that often follow a word and are tokens of their own there.
ENDS = {",", "."}
# Byte-level models spell each byte as one character: printable Latin-1 stands for
# itself, the other bytes follow from code point 256 on.
_SPELT = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SPELLING = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _SPELT)}


def spelling(word: str) -> str | None:
    """A Latin word as the model sees it, in lower case and spelt in bytes; None for anything else.

    The tokenizer's own preparation of a text gives the same, at several times the cost.
    """
    if word.isascii():
        return word.lower() if word.isalpha() else None
    lower = word.lower()
    return lower.encode().decode("latin-1").translate(BYTE_SPELLING) if lower.isalpha() and max(word) < "\u0250" else None


class WordEncoder:
    """Token ids of texts, for byte-level tokenizers that lower-case and keep letters, marks and white space apart.

    Every distinct word is encoded once, until ``most_words`` are known; then
    the encoder starts afresh, so its memory is bounded.
    """

    def __init__(self, tokenizer, most_words: int = 700_000) -> None:
        self.tokenizer, self.model, self.most_words = tokenizer, tokenizer.model, most_words
        self.marks = {mark: tuple(tokenizer.encode(mark, add_special_tokens=False).ids) for mark in ENDS}
        self.known: dict[str, int] = {}
        self.starts, self.sizes, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def _learn(self, words: list[str]) -> None:
        """Encode new words.  Latin letters, also with a comma or full stop after them, go straight to the model."""
        tokenize, marks = self.model.tokenize, self.marks
        found: dict[str, tuple[int, ...]] = {}  # words that differ only in capitals and marks are encoded once
        flat, sizes = array("I"), array("i")
        for word in words:
            mark = word[-1:]
            if mark in ENDS:
                spelt = spelling(word[:-1])
            else:
                mark, spelt = "", spelling(word)
            if spelt:
                ids = found.get(spelt)
                if ids is None:
                    ids = found[spelt] = tuple([token.id for token in tokenize(spelt)])
                if mark:
                    ids += marks[mark]
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            flat.extend(ids)
            sizes.append(len(ids))
        self.ids = np.concatenate((self.ids, np.array(flat, np.uint32)))
        self.sizes = np.concatenate((self.sizes, np.array(sizes, np.int32)))
        self.starts = (np.cumsum(self.sizes) - self.sizes).astype(np.int32)

    def _number(self, words: list[str]) -> np.ndarray:
        """The place of each word in ``sizes``, after encoding those not yet known."""
        if len(self.known) > self.most_words:
            self.__init__(self.tokenizer, self.most_words)
        fresh = [word for word in words if word not in self.known]
        self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
        self._learn(fresh)
        return np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by the end id, and where each text starts (with the total last)."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        per_text = words.value_lengths().to_numpy(zero_copy_only=False)
        coded = words.flatten().dictionary_encode()
        at = self._number(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        lengths = self.sizes[at]
        first = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        place = np.repeat(self.starts[at] - first[:-1], lengths)
        place += np.arange(first[-1])
        bounds = first[np.concatenate(([0], np.cumsum(per_text)))]
        return np.insert(self.ids[place], bounds[1:], END_OF_TEXT), bounds + np.arange(len(bounds))


def _pieces(tokenizer_json: Broadcast, capacity: int, with_ids: bool, with_short_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        encoder = WordEncoder(Tokenizer.from_str(tokenizer_json.value))
        for batch in slices(batches, max_bytes=8_000_000):
            if not batch.num_rows:
                continue
            ids, bounds = encoder.encode(batch.column("text"))
            rows = [(i, start, min(capacity, int(b - a) - start), int(b - a)) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) for start in range(0, int(b - a), capacity)]
            owner, start, length, total = (np.array(column) for column in zip(*rows))
            begin = bounds[owner] + start
            parts = [ids[a : a + n].astype("<u4") for a, n in zip(begin.tolist(), length.tolist())]
            arrays = [batch.column("doc_id").take(pa.array(owner)), pa.array(start), pa.array(length), pa.array([zlib.crc32(part) for part in parts], pa.int64()), pa.array(total)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                arrays.append(pa.array([part.astype(np.int32) for part in parts], pa.list_(pa.int32())))
                names.append("ids")
            if with_short_ids:
                arrays.append(pa.array([part.astype("<u2").tobytes() for part in parts], pa.binary()))
                names.append("short_ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False, with_short_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut texts longer than ``capacity`` tokens.

    Returns doc_id, start (tokens before the piece in its text), length,
    ids_crc32 (over little-endian 32-bit ids), doc_tokens, and on request ids, and
    short_ids: the same as little-endian 16-bit numbers in one binary value.
    Every text ends in the end id, so null and empty texts give one piece of one id.
    The tokenizer must lower-case text and keep letters, marks and white space apart.
    """
    with open(tokenizer_file, encoding="utf-8") as file:  # on the driver; tasks get its content
        content = file.read()
    if with_short_ids and max(json.loads(content)["model"]["vocab"].values()) >= 1 << 16:
        raise ValueError("the tokenizer has ids that 16 bits can't hold")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(content)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids + ", short_ids binary" * with_short_ids
    return docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer_json, capacity, with_ids, with_short_ids), schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY, grain: int = GRAIN, spread: int = 32) -> DataFrame:
    """Place every piece (doc_id, start, length, ...) in a sequence of at most ``capacity`` tokens.

    Adds sequence_id and offset (long): a sequence's pieces lie one after
    another from 0.  All other columns stay.  Repeated rows are placed one by
    one.  short_ids are joined to the places at the end, by a number given to each
    piece, so they don't travel through the rankings.  ``spread`` is the number of parts each size class is ranked in, so
    that no task ranks a whole class.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    context = pieces.sparkSession.sparkContext
    pieces = pieces.drop("sequence_id", "offset")
    tokens = None
    if "short_ids" in pieces.columns:
        numbered = pieces.withColumn("piece", F.monotonically_increasing_id()).checkpoint()  # fixes the numbers
        tokens, pieces = numbered.select("piece", "short_ids"), numbered.drop("short_ids")
    else:
        pieces = pieces.checkpoint()
    size = F.ceil(F.col("length") / grain).cast("int")
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(spread)).cast("int")
    units = capacity // grain
    counts = np.zeros((units + 1, spread), np.int64)
    for row in pieces.groupBy(size.alias("size"), part.alias("part")).count().collect():  # at most units x spread rows
        counts[row["size"], row["part"]] = row["count"]
    demand = counts.sum(axis=1)
    sizes = np.nonzero(demand)[0]
    # Each run gives consecutive pieces of one class to sequences of one pattern.
    ends, base, each, begins = [], [], [], []
    sequences, runs = 0, {int(i): [] for i in sizes}
    for pattern, times in cutting_plan(sizes, demand[sizes], units):
        for i in np.nonzero(pattern)[0]:
            runs[int(sizes[i])].append((int(pattern[i]) * times, sequences, int(pattern[i])))
        sequences += times
    position = 0
    class_start = np.zeros(units + 1, np.int64)
    for i in sizes.tolist():
        class_start[i] = position
        for taken, first, per_sequence in runs[i]:
            begins.append(position)
            position += taken
            ends.append(position)
            base.append(first)
            each.append(per_sequence)
    before = class_start[:, None] + np.cumsum(counts, axis=1) - counts
    table = context.broadcast((before, np.array(ends), np.array(begins), np.array(base), np.array(each)))

    @F.pandas_udf("long")
    def sequence_of(size: pd.Series, part: pd.Series, rank: pd.Series) -> pd.Series:
        before, ends, begins, base, each = table.value
        place = before[size.to_numpy(), part.to_numpy()] + rank.to_numpy()
        run = np.searchsorted(ends, place, side="right")
        return pd.Series(base[run] + (place - begins[run]) // each[run])

    columns = [F.col(f"p.`{c}`") for c in pieces.columns]
    numbered = pieces.select(F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("p"), size.alias("size"), part.alias("part"))
    ranked = numbered.withColumn("rank", F.row_number().over(Window.partitionBy("size", "part").orderBy("p.doc_id", "p.start")) - 1)
    placed = ranked.select("p", sequence_of("size", "part", "rank").alias("sequence_id"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("p.length"), "p.doc_id", "p.start").rowsBetween(Window.unboundedPreceding, -1)
    places = placed.select(*columns, "sequence_id", F.coalesce(F.sum("p.length").over(earlier), F.lit(0)).cast("long").alias("offset"))
    return places if tokens is None else places.join(tokens, "piece").drop("piece")


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.
    """
    return pack(token_pieces(documents(spark, folder), default_tokenizer()))
