"""Language identification with n-gram Bloom filters that hold one bit per language.

The filters of all languages share their slots: a slot holds a bitmask with the bits
of each language that set it.  One look-up of an n-gram combines its slots with AND
and gives every language that contains it.  Each language has two bits: one for all
n-grams of its texts, one for those that it uses often, so that a foreign name in a
few texts counts less than an everyday ending.  A text's hits are counted per language,
the hits expected from false positives are taken off, and the language with the
largest share of the n-grams wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.characters import LETTER, classes_of, code_points, sum_groups
from vidlake.llm.text import documents, learning_fold, slices

SIZES = (2, 3, 4)
_HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
UNKNOWN = "und"
OFTEN = 1e-4  # an n-gram is used often if it is at least this part of its language's n-grams
SLOTS_PER_GRAM = 8


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams, the text each is from, and whether each text has a letter.

    Text is lower-cased; anything but letters counts as a space, and n-grams
    lie within one word and the spaces around it.
    """
    codes, starts = code_points([text.lower() for text in texts])
    letter = (classes_of(codes) & LETTER) > 0
    codes = np.where(letter, codes, 32).astype(np.uint64)
    codes = np.concatenate(([np.uint64(32)], codes))
    letter = np.concatenate(([False], letter))
    letters_before = np.concatenate(([0], np.cumsum(letter, dtype=np.int32)))
    number = np.repeat(np.arange(len(texts)), np.diff(starts))
    hashes, owners = [], []
    for size in SIZES:
        count = len(codes) - size + 1
        if count <= 0:
            continue
        inner = letters_before[size - 1 : size - 1 + count] - letters_before[1 : 1 + count] == size - 2
        at = np.nonzero(inner & (letter[:count] | letter[size - 1 :]) if size == 2 else inner)[0]
        rolled = codes[at] + np.uint64(size << 40)
        for i in range(1, size):
            rolled = rolled * np.uint64(0x100000001B3) + codes[at + i]
        hashes.append(rolled * np.uint64(0xFF51AFD7ED558CCD))
        owners.append(number[np.minimum(at, len(number) - 1)])
    return np.concatenate(hashes), np.concatenate(owners), sum_groups(letter[1:], starts) > 0


def _slots(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    return [((hashes ^ (hashes >> np.uint64(29))) * np.uint64(k)) >> np.uint64(64 - bits) for k in _HASHES]


@dataclass
class LanguageFilters:
    """Two Bloom filters a language, bit-sliced: each plane's slots hold the bits of 32 languages."""

    languages: list[str]
    planes: list[np.ndarray]
    bits: int

    @classmethod
    def build(cls, found: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageFilters:
        """Filters of each language's distinct n-gram hashes and their counts, with slots for the longest list."""
        languages = sorted(found)
        most = max((len(hashes) for hashes, _ in found.values()), default=0)
        bits = max(10, (SLOTS_PER_GRAM * most - 1).bit_length())
        planes = [np.zeros(1 << bits, np.uint64) for _ in range(0, len(languages), 32)]
        for i, language in enumerate(languages):
            hashes, counts = found[language]
            masks = np.where(counts >= OFTEN * counts.sum(), np.uint64(3), np.uint64(1)) << np.uint64(2 * (i % 32))
            for slot in _slots(hashes, bits):
                np.bitwise_or.at(planes[i // 32], slot.astype(np.int64), masks)
        return cls(languages, planes, bits)

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """Per filter, two a language, the chance that an n-gram it doesn't contain seems to be in it."""
        fill = [((self.planes[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(2 * len(self.languages))]
        return np.array(fill) ** len(_HASHES)

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language, the corrected share of contained n-grams; and whether each text has a letter."""
        hashes, owners, has_letter = grams(texts)
        totals = np.maximum(np.bincount(owners, minlength=len(texts)), 1)
        slots = _slots(hashes, self.bits)
        out = np.zeros((len(texts), 2 * len(self.languages)))
        for number, plane in enumerate(self.planes):
            held = plane[slots[0]] & plane[slots[1]] & plane[slots[2]]
            for i in range(64 * number, min(64 * number + 64, out.shape[1])):
                own = owners[(held >> np.uint64(i % 64)) & np.uint64(1) > 0]
                out[:, i] = np.bincount(own, minlength=len(texts)) / totals
        wrong = self.false_positive_rates
        held = np.clip((out - wrong) / np.maximum(1 - wrong, 1e-9), 0, 1)
        return (held[:, ::2] + held[:, 1::2]) / 2, has_letter


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language within each slice of the sample."""
    for batch in slices(batches):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        names, codes = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
        hashes, owners, _ = grams(texts)
        for i, name in enumerate(names):
            values, counts = np.unique(hashes[codes[owners] == i], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(counts, pa.int64())], ["lang", "gram", "n"])


def fit_filters(labelled: DataFrame, texts_per_language: int = 300) -> LanguageFilters:
    """Learn the filters from ``labelled`` (doc_id, text, lang).

    About ``texts_per_language`` whole texts of each language, chosen by the hash
    of their ids, are counted by Spark; all texts of a language that has fewer.
    Every n-gram of these texts enters the filters of its language, so their size
    follows the sample, not the table.  Rows without lang are left out, repeated
    rows count again, and an empty table gives filters without languages.
    """
    known = labelled.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = dict(known.groupBy("lang").count().collect())  # one row per language
    if not sizes:
        return LanguageFilters.build({})
    shares = F.create_map(*[x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(int(1e6 * min(1, texts_per_language / n)) + 1))])
    sample = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < shares[F.col("lang")])
    counts = sample.select("text", "lang").mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # the distinct n-grams of at most texts_per_language texts a language
    return LanguageFilters.build({lang: (rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy()) for lang, rows in found.groupby("lang")})


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text).

    Returns doc_id, lang_pred and score (0 to 1): the winner's part of all
    languages' shares.  A null text, a text without letters, and every text if
    no language was learned get 'und' and 0.  Equal shares go to the first
    language by name.  Repeated rows are each answered; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((filters.languages, filters.planes, filters.bits))  # 2^bits slots of 8 bytes per 32 languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LanguageFilters(*shared.value)
        names = np.array([*own.languages, UNKNOWN], object)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            if not texts:
                continue
            shares, has_letter = own.shares(texts)
            if shares.shape[1]:
                best, total = shares.argmax(axis=1), shares.sum(axis=1)
                score = np.where(has_letter & (total > 0), shares.max(axis=1) / np.maximum(total, 1e-12), 0.0)
            else:
                best, score, has_letter = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts), bool)
            chosen = names[np.where(has_letter, best, len(names) - 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chosen, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document.

    A third of the documents, chosen by the CRC-32 of the id, is held out from
    learning.  Returns doc_id, held_out, lang_pred and score.
    """
    docs = documents(spark, folder)
    held_out = learning_fold(F.col("doc_id"), 3) == 1
    filters = fit_filters(docs.where(~held_out))
    return identify(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
