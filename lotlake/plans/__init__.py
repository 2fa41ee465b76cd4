"""Reports and table jobs, with one package per subject area.

In each package, `queries` reads a job's input and runs the job; the other modules take DataFrames.
The `.sql` files are plain SQL reference implementations that the tests compare results against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every subpackage's `queries` module, keyed by name."""
    packages = (
        module.name for module in pkgutil.iter_modules(__path__) if module.ispkg
    )
    modules = (
        importlib.import_module(f"{__name__}.{package}.queries") for package in packages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
