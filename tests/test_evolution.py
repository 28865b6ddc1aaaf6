"""Additive schema evolution of tables, and flattening of nested items."""

import pytest

from vidlake.config import Lake
from vidlake.operators.nested import flatten_struct
from vidlake.sinks.tables import SchemaConflict, ensure_database, qualified, write_table


def test_new_fields_read_null_in_older_rows_and_changed_types_are_refused(spark):
    lake = Lake.fresh(spark, "test_evolution")
    ensure_database(spark, lake.clean_db)
    name, path = qualified(lake.clean_db, "items"), lake.path("clean", "items")
    write_table(spark.createDataFrame([(1, "a")], "id long, title string"), name, path)
    write_table(spark.createDataFrame([(2, True)], "id long, fresh boolean"), name, path)
    assert [tuple(r) for r in spark.table(name).orderBy("id").select("id", "title", "fresh").collect()] == [(1, "a", None), (2, None, True)]
    with pytest.raises(SchemaConflict):
        write_table(spark.createDataFrame([("3",)], "id string"), name, path)
    assert spark.table(name).count() == 2


def test_nested_fields_become_columns_named_by_their_path(spark):
    nested = spark.sql("SELECT 7 AS n, named_struct('id', '1', 'snippet', named_struct('channelId', 'c', 'tags', array('x', 'y'))) AS item")
    flat = flatten_struct(nested, "item", keep=["n"])
    assert flat.columns == ["n", "id", "snippet_channelid", "snippet_tags"]
    assert tuple(flat.first()) == (7, "1", "c", ["x", "y"])
    with pytest.raises(ValueError):
        flatten_struct(spark.sql("SELECT named_struct('a', named_struct('b', 1), 'a_b', 2) AS item"), "item")
