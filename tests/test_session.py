from pyspark.sql import functions as F

from tradelens.session import checkpointed, job_dir, shared_dir


def test_job_dirs_are_fresh_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = job_dir(spark, "x"), job_dir(spark, "x")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_checkpointed_frames_read_their_own_files(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id")).groupBy("k").count()
    cut = checkpointed(df)
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan and "FileScan parquet" in plan
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, df.collect()))
