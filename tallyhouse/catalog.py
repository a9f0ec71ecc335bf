"""Job and report discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import plans
from tallyhouse.streaming import replays


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public plan and replay functions that require exactly `(spark, data_dir)`, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: func
        for module in (*map(importlib.import_module, module_names), replays)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_arguments(func) == ["spark", "data_dir"]
    }


def _get_required_arguments(func: Callable) -> list[str]:
    parameters = inspect.signature(func).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
