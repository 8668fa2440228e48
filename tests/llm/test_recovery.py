"""Tests that results are unchanged when an executor's shuffle output is lost."""

from concurrent.futures import ThreadPoolExecutor, wait

import corpus_pipeline
from hubtally.llm.neighbours import embedding_neighbours
from tests.support import collect_sorted_rows


def run_with_shuffle_loss(spark, func):
    """Run `func`, dropping all shuffle output at most once per job, and return its result and the stage retry count."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    status_tracker = spark.sparkContext.statusTracker()
    affected_job_ids = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(func)
        while wait([future], timeout=0.1).not_done:
            active_job_ids = set(status_tracker.getActiveJobsIds())
            if active_job_ids and not active_job_ids & affected_job_ids:
                spark_env.mapOutputTracker().removeOutputsOnHost(
                    spark_env.rpcEnv().address().host()
                )
                affected_job_ids |= active_job_ids
    stage_ids = {
        stage_id
        for job in filter(None, map(status_tracker.getJobInfo, affected_job_ids))
        for stage_id in job.stageIds
    }
    return future.result(), sum(
        stage.currentAttemptId
        for stage in filter(None, map(status_tracker.getStageInfo, stage_ids))
    )


def test_pipeline_and_knn_search_recover_from_shuffle_loss(
    spark, medium_tables, tmp_path
):
    def run_and_collect(output_dir):
        corpus_pipeline.run(spark, medium_tables, output_dir)
        stage_outputs = [
            collect_sorted_rows(spark.read.parquet(f"{output_dir}/{name}"))
            for name, _ in corpus_pipeline.STAGES
        ]
        return [
            *stage_outputs,
            collect_sorted_rows(embedding_neighbours(spark, medium_tables)),
        ]

    recovered_results, retries = run_with_shuffle_loss(
        spark, lambda: run_and_collect(f"{tmp_path}/disturbed")
    )
    assert retries > 0
    assert recovered_results == run_and_collect(f"{tmp_path}/calm")
