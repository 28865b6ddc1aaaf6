"""The statistics pipeline: clean and analytics tables, maintenance jobs, merges."""

import os

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tests.helpers import assert_same, normalize
from vidlake.config import Lake
from vidlake.operators.categories import enrich
from vidlake.plans import lake as L
from vidlake.schemas import ANALYTICS_COLUMNS
from vidlake.sources.tables import read_table, video_stats


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_clean_table_is_partitioned_and_typed(spark, folder):
    lake = Lake.fresh(spark, "test_clean")
    name = L.cleanse_into(video_stats(spark, folder), lake)
    assert {"region=ca", "region=gb", "region=us"} <= set(os.listdir(lake.clean_statistics.replace("file:", "")))
    plan = spark.table(name).where(F.col("region") == "ca")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(region" in plan and "(region" in plan


def test_analytics_category_reads_back_as_bigint(spark, folder):
    lake = Lake.fresh(spark, "test_analytics")
    name = L.build_analytics(spark, folder, lake)
    assert dict(spark.table(name).dtypes)["category_id"] == "bigint"
    assert dict(spark.read.schema(L.ANALYTICS_SCHEMA).parquet(lake.analytics).dtypes)["category_id"] == "bigint"


def test_refresh_equals_rebuild(spark, folder):
    got = L.refresh_analytics_partitions(spark, folder)
    clean = L.clean_statistics(video_stats(spark, folder)).unionByName(L.new_clean_rows(spark, folder))
    want = enrich(clean, read_table(spark, folder, "category_lists")).select(*ANALYTICS_COLUMNS)
    assert normalize([tuple(r) for r in got.collect()]) == normalize([tuple(r) for r in want.collect()])


def test_refresh_leaves_untouched_partition_files(spark, folder):
    lake = Lake.fresh(spark, "test_refresh")
    L.build_analytics(spark, folder, lake)
    root = lake.analytics.replace("file:", "")

    def files():
        out = {}
        for d, _, fs in os.walk(root):
            for f in fs:
                if f.endswith(".parquet"):
                    out[os.path.join(d, f)] = os.stat(os.path.join(d, f)).st_mtime_ns
        return out

    before = files()
    # Made-up new row for one known category in one region only.
    one = L.clean_statistics(video_stats(spark, folder)).where("category_id IS NOT NULL").limit(1)
    region, cat = one.select("region", "category_id").first()
    L.refresh_analytics(spark, lake, one, read_table(spark, folder, "category_lists"))
    after = files()
    touched = f"region={region}/category_id={cat}/"
    for path, mtime in before.items():
        if touched not in path:
            assert after.get(path) == mtime, path


def test_merge_names_its_partitions(spark, folder):
    L.ensure_checkpoint_dir(spark)
    source = spark.createDataFrame([("us", "2018-05"), ("us", "2018-06"), ("ca", "2018-05")], "region string, _month string")
    lake = Lake.fresh(spark, "test_merge")
    L.current_rows(video_stats(spark, folder), video_stats(spark, folder).limit(0)).withColumn("_month", L.merge_partition()).write.partitionBy("region", "_month").parquet(lake.root + "/t")
    plan = spark.read.parquet(lake.root + "/t").where(L.partition_filter(source, "region", "_month"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in text and "2018-06" in text.split("PartitionFilters: [")[1].split("\n")[0]
    assert {(r.region, r._month) for r in plan.select("region", "_month").distinct().collect()} <= {("us", "2018-05"), ("us", "2018-06"), ("ca", "2018-05")}


def test_quarantine_splits_into_two_tables(spark, folder):
    bad = L.quarantine_bad_statistics(spark, folder)
    root = os.path.dirname(bad.inputFiles()[0].split("/quarantined_statistics/")[0] + "/x")
    valid = spark.read.parquet(root + "/raw_statistics")
    assert valid.count() + bad.count() == video_stats(spark, folder).count()
    assert valid.where(L.quarantine_reason().isNotNull()).count() == 0


def test_statistics_come_from_the_table_or_else_the_files(spark, folder, tmp_path):
    stats = video_stats(spark, folder)
    files = str(tmp_path / "area")
    stats.write.partitionBy("region").parquet(files)
    from_files = L.load_statistics(spark, "no_such_db.statistics", files)
    lake = Lake.fresh(spark, "test_load")
    spark.sql(f"CREATE DATABASE {lake.raw_db}")
    stats.write.saveAsTable(f"{lake.raw_db}.statistics")
    from_table = L.load_statistics(spark, f"{lake.raw_db}.statistics", "/no/such/path")
    assert normalize([tuple(r) for r in from_files.collect()]) == normalize([tuple(r) for r in from_table.collect()])
    with pytest.raises(AnalysisException):
        L.load_statistics(spark, "not a name", files)


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_registered_csv_rows_read_by_their_header(spark, tmp_path):
    _write(tmp_path / "region=ca" / "CA.csv", 'video_id,title,views\na1,"two\nlines",5\n')
    _write(tmp_path / "region=gb" / "GB.csv", "video_id,title,views\nb1,plain,7\n")
    name = L.register_csv_area(spark, "csv_headers", "same", str(tmp_path))
    assert sorted(map(tuple, spark.table(name).collect())) == [("a1", "two\nlines", 5, "ca"), ("b1", "plain", 7, "gb")]
    assert spark.table(name).agg(F.sum("views")).first()[0] == 12


def test_registered_csv_refuses_columns_in_another_order(spark, tmp_path):
    _write(tmp_path / "region=ca" / "CA.csv", "video_id,title,views\na1,first,5\n")
    name = L.register_csv_area(spark, "csv_headers", "mixed", str(tmp_path))
    _write(tmp_path / "region=ca" / "CB.csv", "title,video_id,views\nsecond,b1,7\n")
    spark.catalog.refreshTable(name)
    with pytest.raises(Exception, match="(?i)header"):
        spark.table(name).select("video_id").collect()


def test_registered_json_documents_read_at_any_depth(spark, tmp_path):
    _write(tmp_path / "CA.json", '{"kind": "list",\n "items": [{"id": "1"}]}')
    _write(tmp_path / "deep" / "er" / "GB.json", '{"kind": "list", "items": [{"id": "2"}, {"id": "3"}]}')
    name = L.register_json_area(spark, "json_documents", "all", str(tmp_path))
    found = spark.table(name).select(F.explode("items.id").alias("id")).collect()
    assert sorted(r.id for r in found) == ["1", "2", "3"]


def test_types_are_inferred_from_records_not_from_a_list_of_files(spark, tmp_path, monkeypatch):
    _write(tmp_path / "region=ca" / "CA.csv", 'video_id,title,views\na1,"two\n""lines""",5\n')
    _write(tmp_path / "region=gb" / "GB.csv", "title,views,video_id\nplain,7.5,b1\n")  # its header is no record
    _write(tmp_path / "region=gb" / "empty.csv", "")
    _write(tmp_path / "region=ca" / "CA.json", '{"items": [{"id": "1"}]}')
    for kind in ("csv", "json"):
        infer = getattr(DataFrameReader, kind)

        def from_records(reader, source, *args, infer=infer, **options):
            assert not isinstance(source, (str, list)), "the list of files would go along with every file"
            return infer(reader, source, *args, **options)

        monkeypatch.setattr(DataFrameReader, kind, from_records)
    schema = L.infer_csv_area(spark, str(tmp_path))
    assert [(f.name, f.dataType.simpleString()) for f in schema] == [("video_id", "string"), ("title", "string"), ("views", "string"), ("region", "string")]
    name = L.register_json_area(spark, "json_documents", "records", str(tmp_path))
    assert spark.table(name).dtypes == [("items", "array<struct<id:string>>")]
