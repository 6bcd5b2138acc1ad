"""Named query discovery for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans import cleaning, evaluation, features, feeds, modelling, profiling

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    return {
        name: function
        for module in (cleaning, profiling, features, modelling, evaluation, feeds)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
