from marketlens.operators.joins import broadcast_if_small


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(10_000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        within = big.join(broadcast_if_small(small, max_rows=10), "k")
        beyond = big.join(broadcast_if_small(small, max_rows=9), "k")
        assert "BroadcastHashJoin" in _plan(within)
        assert "BroadcastHashJoin" not in _plan(beyond)
        assert within.count() == beyond.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
