import os

from pyspark.sql import functions as F

from seriesflow.sources import store


def test_model_versions_and_rerun(spark, scratch):
    path = os.path.join(scratch, "models")
    coefs = spark.createDataFrame([(1, 0, "a", 1.5)], "outlet_id long, position int, feature string, coef double")
    assert store.register_model(spark, coefs, path, "m", "run-1") == 1
    assert store.register_model(spark, coefs, path, "m", "run-2") == 2
    assert store.register_model(spark, coefs, path, "m", "run-1") == 1     # a rerun keeps its version
    assert store.register_model(spark, coefs, path, "other", "run-3") == 1
    assert store.model_versions(spark, path, "m") == [1, 2]
    back = store.read_model(spark, path, "m", 2).collect()
    assert [(r.name, r.version, r.coef) for r in back] == [("m", 2, 1.5)]


def test_metrics_rerun_replaces_its_rows(spark, scratch):
    path = os.path.join(scratch, "metrics")
    m = spark.createDataFrame([(1, 0.1, 0.2, 0.3)], "outlet_id long, mae double, mse double, r2 double")
    store.log_metrics(m, path, "exp", "r1", ["outlet_id"])
    store.log_metrics(m, path, "exp", "r2", ["outlet_id"])
    store.log_metrics(m.withColumn("mae", F.lit(9.0)), path, "exp", "r1", ["outlet_id"])
    rows = spark.read.parquet(path).collect()
    assert len(rows) == 6
    r1 = {r.metric: r.value for r in rows if r.run_id == "r1"}
    assert r1 == {"mean-absolute-error": 9.0, "mean-squared-error": 0.2, "r2-score": 0.3}


def test_snapshot_is_reused_until_refreshed(spark, scratch):
    path = os.path.join(scratch, "snap")
    first = store.cached_table(spark, path, lambda: spark.range(3)).count()
    again = store.cached_table(spark, path, lambda: spark.range(5)).count()
    fresh = store.cached_table(spark, path, lambda: spark.range(5), cache=False).count()
    assert (first, again, fresh) == (3, 3, 5)


def test_a_repeated_batch_replaces_itself(spark, scratch):
    path = os.path.join(scratch, "batches")
    assert store.read_batches(spark, path, "id long").count() == 0
    store.write_batch(spark.range(2), path, 0)
    store.write_batch(spark.range(9), path, 1)
    store.write_batch(spark.range(4), path, 1)
    assert sorted((r.batch, r.id) for r in store.read_batches(spark, path, "id long").collect()) == [
        ("0", 0), ("0", 1), ("1", 0), ("1", 1), ("1", 2), ("1", 3)]


def test_models_of_several_runs(spark, scratch):
    coefs = spark.createDataFrame([("b", 1, 2.0), ("a", 1, 1.0), ("a", 2, 3.0)], "run string, outlet_id long, coef double")
    assert store.register_models(spark, coefs, scratch, "m", "run") == {"a": 1, "b": 2}
    assert store.register_models(spark, coefs.withColumn("coef", F.lit(9.0)), scratch, "m", "run") == {"a": 1, "b": 2}
    assert store.register_model(spark, coefs.drop("run"), scratch, "m", "c") == 3
    assert sorted((r.outlet_id, r.coef) for r in store.read_model(spark, scratch, "m", 1).collect()) == [(1, 1.0), (2, 3.0)]


def test_partitions_are_written_without_sorting(spark, scratch):
    spark.sql(f"create table unsorted_test (id long, split string) using parquet partitioned by (split) location '{scratch}/t'")
    plan = lambda: spark.sql("explain insert into unsorted_test select id, string(id % 2) from range(9)").head()[0]
    try:
        assert "Sort" in plan()
        with store.unsorted_partitions(spark, 2):
            assert "Sort" not in plan()
        assert "Sort" in plan()
    finally:
        spark.sql("drop table unsorted_test")


def test_a_task_reads_a_bounded_number_of_rows(spark, scratch):
    path = os.path.join(scratch, "records")
    store.write_table(spark.range(0, 10, 1, 1), path, rows_per_file=4)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with store.small_reads(spark, 1024):
        rows = spark.read.parquet(path).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in rows) == 10 and max(r["count"] for r in rows) <= 4
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
