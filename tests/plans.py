"""Helpers for capturing and inspecting the physical plans that Spark executed."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the formatted plan of every query run in the block."""

    def get_recent_executions(limit: int) -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - limit, 0), limit
        )
        return [executions.apply(index) for index in range(executions.size())]

    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    explain_mode_key = "spark.sql.ui.explainMode"
    last_execution_id = max(
        (query.executionId() for query in get_recent_executions(1)), default=-1
    )
    original_mode = spark.conf.get(explain_mode_key)
    spark.conf.set(explain_mode_key, "formatted")
    try:
        yield plans
    finally:
        spark.conf.set(explain_mode_key, original_mode)
    plans += [
        query.physicalPlanDescription()
        for query in get_recent_executions(200)
        if query.executionId() > last_execution_id
    ]


def find_operators(plans: list[str], name: str) -> list[tuple[set[str], str]]:
    """Return the input columns and arguments of every operator with the given name."""
    matches = re.findall(
        rf"^\(\d+\) {name}(?: \[.*)?\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)",
        "\n".join(plans),
        re.M,
    )
    return [
        (set(re.findall(r"(\w+)#", columns)), arguments)
        for columns, arguments in matches
    ]


def get_shuffled_columns(plans: list[str]) -> set[str]:
    return {
        column for columns, _ in find_operators(plans, "Exchange") for column in columns
    }
