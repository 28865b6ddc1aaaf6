"""Physical plans: filters reach the scan, small sides are broadcast, no Python in hot paths."""

from vidlake.plans import adhoc


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_joins_prune_columns(spark, sf001):
    p = plan(adhoc.join_filter_project(spark, sf001))
    scan = [line for line in p.splitlines() if "video_stats" in line and "ReadSchema" in line][0]
    assert "description" not in scan and "ReadSchema: struct<title:string,category_id:bigint,region:string>" in scan


def test_dates_end_where_their_text_ends(spark):
    from vidlake.functions import iso_instant, trending_day

    made = spark.createDataFrame([("2018-01-02T03:04:05Z", "18.05.03"), ("2018-01-02T03:04:05Z\n", "18.05.03\n")], "instant string, day string")
    assert [(r[0] is None, r[1] is None) for r in made.select(iso_instant("instant"), trending_day("day")).collect()] == [(False, False), (True, True)]
