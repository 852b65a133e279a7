"""Shuffle metrics from Spark physical plans, for scalability tests."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the rows written by all shuffles that include ``column``."""
    df.collect()
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames()
    )


def get_shuffle_partition_counts(df: DataFrame, column: str) -> list[int]:
    """Return the planned partition count of each shuffle that includes ``column``."""
    return [
        node.outputPartitioning().numPartitions()
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames()
    ]


def _walk_plan(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for i in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(i))
