"""The stage metrics that tests rely on remain complete in a long-running Spark session."""

from tests.support import stages_run


def test_counts_all_shuffled_rows_with_many_skipped_stages(spark):
    rdd = spark.range(10, numPartitions=1)._jdf.javaRDD()
    for _ in range(30):
        rdd = rdd.repartition(1)
    with stages_run(spark) as stages:
        for _ in range(50):
            rdd.count()
    assert sum(stage.shuffleWriteRecords() for stage in stages) == 30 * 10
    assert sum(stage.numCompleteTasks() for stage in stages) == 30 + 50
