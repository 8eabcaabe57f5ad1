"""Job discovery. A job is a public function that takes ``spark`` and ``data_dir`` and returns a DataFrame."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from gaugeline import analyses, models, plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Scan the job packages and return their job functions, keyed by name."""
    modules = (
        import_module(module.name)
        for package in (plans, analyses, models, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
