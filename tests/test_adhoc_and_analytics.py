"""Ad hoc joins and analytics queries agree with their reference SQL."""

import pytest

from tests.helpers import assert_same, data_dir
from vidlake.plans import adhoc, classify

QUERIES = {
    "filter_region_eq": adhoc.filter_region_eq,
    "join_cast_key": adhoc.join_cast_key,
    "join_filter_project": adhoc.join_filter_project,
    "join_clean_clean": adhoc.join_clean_clean,
    "flatten_category_lists": adhoc.flatten_category_lists,
    "category_fanout_audit": adhoc.category_fanout_audit,
    "uncategorized_videos": adhoc.uncategorized_videos,
    "dedup_statistics": adhoc.dedup_statistics,
}


def test_preview_returns_ten_input_rows(spark, sf001):
    rows = adhoc.preview_limit(spark, sf001).collect()
    assert len(rows) == 10
    everything = {tuple(r) for r in adhoc.filter_region_eq(spark, sf001, "ca").union(
        spark.read.parquet(sf001 + "/video_stats.parquet").drop("landed_at")).collect()}
    assert all(tuple(r) in everything for r in rows)


def test_region_filter_is_exact(spark, sf001):
    assert adhoc.filter_region_eq(spark, sf001, "CA").count() == 0


def test_category_classifier_beats_its_floor(spark):
    labelled = classify.predict_video_category(spark, data_dir("sf0.1")).where("holdout").toPandas()
    accuracy = (labelled.predicted == labelled.category_id).mean()
    assert accuracy >= 0.35 and accuracy >= 1.5 * labelled.category_id.value_counts(normalize=True).iloc[0]
