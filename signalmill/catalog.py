"""Job discovery. A job is a public function in a job module whose required parameters are ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from signalmill import plans, streaming


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    registry = {}
    for package in (plans, streaming):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            registry |= {
                name: job
                for name, job in functions
                if job.__module__ == module.name and _is_job(job)
            }
    return registry
