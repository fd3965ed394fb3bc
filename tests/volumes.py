"""Helpers for inspecting row counts and shuffles in Spark physical plans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelreach.session import session_settings


def sum_plan_metric(df: DataFrame, node_name: str, metric: str) -> int:
    """Execute ``df`` with auto-broadcast joins disabled and sum ``metric`` over plan nodes named ``node_name``."""

    def sum_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = node.metrics().apply(metric).value() if name == node_name else 0
        children = node.children()
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    with session_settings(
        df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the number of shuffle records written when computing ``df`` from stored tables."""
    return sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the top-level columns shuffled in the initial plan of ``df``, with auto-broadcast joins disabled."""

    def collect_columns(node) -> set[str]:
        columns = node.schema().fieldNames() if node.nodeName() == "Exchange" else []
        children = node.children()
        return set(columns).union(
            *[collect_columns(children.apply(i)) for i in range(children.size())]
        )

    with session_settings(
        df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        return collect_columns(df._jdf.queryExecution().executedPlan().initialPlan())
