"""Tests that results are unchanged when shuffle output is repeatedly lost while jobs run."""

import threading
from collections import Counter
from contextlib import contextmanager

import pytest

from catchment.llm import queries


@contextmanager
def losing_shuffles(spark):
    """Simulate losing the worker that hosts all shuffle files whenever a job starts."""
    context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    affected_jobs = set()
    host = context.env().blockManager().blockManagerId().host()
    scheduler = context.dagScheduler()
    tracker = spark.sparkContext.statusTracker()

    def inject_worker_loss():
        while not stop_event.wait(0.005):
            if new_jobs := set(tracker.getActiveJobsIds()) - affected_jobs:
                affected_jobs.update(new_jobs)
                scheduler.workerRemoved("worker", host, "lost for a test")

    injector_thread = threading.Thread(target=inject_worker_loss)
    injector_thread.start()
    try:
        yield affected_jobs
    finally:
        stop_event.set()
        injector_thread.join()


def test_shuffle_loss_reruns_completed_tasks(spark):
    task_runs = spark.sparkContext.accumulator(0)

    def count_task_runs(batches):
        task_runs.add(1)
        yield from batches

    df = spark.range(0, 100, numPartitions=2).mapInArrow(count_task_runs, "id long")
    for num_partitions in (3, 4, 5):
        df = df.repartition(num_partitions, "id").mapInArrow(
            lambda batches: batches, "id long"
        )
    with losing_shuffles(spark):
        assert len(df.collect()) == 100
    assert task_runs.value > 2


@pytest.mark.parametrize(
    "query",
    [
        queries.document_shards,
        queries.near_duplicate_groups,
        queries.repeated_span_removal,
        queries.quality_verdicts,
        queries.sentence_piece_round_trip,
        queries.benchmark_contamination,
        queries.toxicity_scores,
        queries.page_main_texts,
    ],
)
def test_results_unchanged_after_shuffle_loss(spark, sample, query):
    expected = Counter(query(spark, sample.extracts).collect())
    with losing_shuffles(spark) as affected_jobs:
        actual = Counter(query(spark, sample.extracts).collect())
    assert affected_jobs and actual == expected
