"""Discovery of jobs that run on a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weirlake import plans

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return this package's public functions whose required parameters are exactly `(spark, data_dir)`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required_params = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            if (
                function.__module__ == module_info.name
                and not name.startswith("_")
                and required_params == ["spark", "data_dir"]
            ):
                jobs[name] = function
    return jobs
