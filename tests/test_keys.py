import pytest
from pyspark.sql import functions as F

from clinilake.operators.keys import with_dense_id


def rows_with_a_hot_key(spark, n, parts):
    """A third of the rows share one key; every eleventh value is NULL."""
    data = [("hot" if i % 3 == 0 else f"k{i * 7919 % n}", i % 5, None if i % 11 == 0 else f"v{i % 3}") for i in range(n)]
    return spark.createDataFrame(data, "k string, d int, v string").repartition(parts)


@pytest.mark.parametrize("parts", [1, 7])
def test_ordered_ids_equal_one_global_ranking(spark, parts):
    df = rows_with_a_hot_key(spark, 600, parts)
    got = with_dense_id(df, "rid", order=["k", "d", "v"]).orderBy("rid").collect()
    assert [r.rid for r in got] == list(range(1, 601))
    keys = [(r.k, r.d, r.v is None, r.v or "") for r in got]
    assert keys == sorted(keys)


def test_text_order_is_by_code_point_and_nulls_are_last(spark):
    df = spark.createDataFrame([("9",), (None,), ("10",), ("b",), ("B",), ("é",), (None,)], "k string")
    got = with_dense_id(df, "rid", order=["k"]).orderBy("rid").collect()
    assert [r.k for r in got] == ["10", "9", "B", "b", "é", None, None]


def test_ids_stay_the_same_when_read_again(spark):
    copies = rows_with_a_hot_key(spark, 300, 3).withColumn("u", F.rand())
    numbered = with_dense_id(copies.unionByName(copies), "rid")
    assert sorted(r.rid for r in numbered.collect()) == list(range(1, 601))
    assert numbered.orderBy("rid").collect() == numbered.orderBy("rid").collect()


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert with_dense_id(df, "rid", order=["k"]).count() == 0
    assert with_dense_id(df, "rid").count() == 0
