"""Test passes over a subset of the cached blocks."""

from foldwise.learning.training_set import TrainingSet


def get_bytes_read(spark, job_group):
    """Return the total bytes the job group has read from files and caches."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (stage for job in jobs for stage in job.stageIds)
    return sum(
        context.statusStore().lastStageAttempt(stage).inputBytes() for stage in stages
    )


def test_repeated_pass_reads_only_selected_shards(spark):
    df = spark.range(80_000).selectExpr("id", "id AS x", "id % 2 AS y")
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    sums = {}
    kernels = [lambda block: [(block.shard, block.features.sum())]]
    with TrainingSet.standardize(df, "id", ["x"], "y").pack(block_rows=2000) as blocks:
        for name, shards in (("all", None), ("some", range(4, 8))):
            sums[name] = blocks.reduce_each(kernels, shards=shards)
            spark.sparkContext.setJobGroup(f"{name} shards", "repeated pass")
            assert blocks.reduce_each(kernels, shards=shards) == sums[name]
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sums["some"] == {shard: sums["all"][shard] for shard in range(4, 8)}
    assert (
        0
        < get_bytes_read(spark, "some shards")
        < get_bytes_read(spark, "all shards") / 8
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
