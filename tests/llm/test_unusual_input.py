"""Clashing column names, empty vectors, and very large populations."""

import numpy as np
from pyspark.sql import functions as F

from tests.llm.samples import documents
from vidlake.llm import sharding
from vidlake.llm.quality_classifier import fit_quality, score_quality
from vidlake.llm.repeated_lines import drop_shared_lines
from vidlake.llm.vector_search import search


def test_documents_with_columns_named_like_the_operators_own(spark):
    docs = documents(spark).withColumns({"quality": F.lit("theirs"), "labelled_id": F.lit(1), "losing_id": F.lit(2)})
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 17)], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels))
    assert scored.where("quality = 'theirs' and quality_score between 0 and 1").count() == docs.count()
    kept, plain = drop_shared_lines(docs), drop_shared_lines(documents(spark))
    assert kept.where("losing_id = 2").count() == docs.count()
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(map(str, plain.select("doc_id", "text").collect()))


def test_empty_vectors_score_zero_with_each_other(spark):
    vectors = spark.createDataFrame([(100, []), (1, []), (2, []), (200, [3, 4]), (3, [1, 1])], "id long, vector array<long>")
    found = search(vectors, vectors.where("id % 100 = 0")).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(100, 1, 1, 0), (100, 2, 2, 0), (200, 1, 3, 7)]


def test_hypergeometric_numbers_of_any_population():
    rng = np.random.default_rng(5)
    # Against numpy where it draws too, then against the law's mean and variance beyond.
    own = np.array([sharding._by_inversion(rng, 300, 500, 120) for _ in range(20_000)])
    other = rng.hypergeometric(300, 500, 120, 20_000)
    both = np.arange(20, 70)
    assert np.abs(np.searchsorted(np.sort(own), both) - np.searchsorted(np.sort(other), both)).max() < 400
    good, bad, draws = 3 * 10**9, 7 * 10**10, 10**6
    many = np.array([sharding._hypergeometric(rng, good, bad, draws) for _ in range(4000)])
    share = good / (good + bad)
    assert abs(many.mean() - draws * share) < 4 * (draws * share / 4000) ** 0.5
    assert abs(many.var() / (draws * share * (1 - share)) - 1) < 0.1
    assert sharding._by_inversion(rng, 1, 2 * 10**9, 2 * 10**9 + 1) == 1 and sharding._by_inversion(rng, 5, 3, 8) == 5
    matrix = sharding.communication_matrix([2 * 10**9, 10**9], [15 * 10**8, 15 * 10**8], 1)
    assert matrix.sum(axis=1).tolist() == [2 * 10**9, 10**9] and matrix.sum(axis=0).tolist() == [15 * 10**8] * 2
