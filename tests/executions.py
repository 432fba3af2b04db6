"""Capture and inspect the physical plans of a job that runs multiple Spark actions."""

import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

_MAX_METADATA_LENGTH_CONF = "spark.sql.maxMetadataStringLength"
_SPARK_ACTIONS = {
    DataFrameWriter: ["parquet", "save"],
    DataFrame: ["checkpoint", "collect", "count", "isEmpty"],
}


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that collects the physical plan of each action in the block, with untruncated paths."""
    plans = []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(
            target: DataFrame | DataFrameWriter, *args: object, **kwargs: object
        ) -> object:
            df = target if isinstance(target, DataFrame) else target._df
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(target, *args, **kwargs)

        return wrapper

    with ExitStack() as stack:
        stack.callback(
            spark.conf.set,
            _MAX_METADATA_LENGTH_CONF,
            spark.conf.get(_MAX_METADATA_LENGTH_CONF),
        )
        spark.conf.set(_MAX_METADATA_LENGTH_CONF, 10_000)
        for cls, method_names in _SPARK_ACTIONS.items():
            stack.enter_context(
                patch.multiple(
                    cls,
                    **{
                        name: with_plan_capture(getattr(cls, name))
                        for name in method_names
                    },
                )
            )
        yield plans


def count_scans(plans: list[str], source: str) -> int:
    """Count the scan nodes whose type or paths contain `source`."""
    return sum(len(re.findall(rf"Scan .*{re.escape(source)}", plan)) for plan in plans)
