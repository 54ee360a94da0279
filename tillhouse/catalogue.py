"""Discover the library's jobs and reports so that they need no manual registration."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

JOB_PACKAGES = (
    "sources",
    "model",
    "plans",
    "streaming",
    "reports",
    "quality",
    "dining",
    "prediction",
)


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions whose first two parameters are `spark` and `*_dir`, keyed by name."""
    jobs = {}
    for package in (import_module(f"tillhouse.{name}") for name in JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                match list(inspect.signature(function).parameters):
                    case ["spark", dir_param, *_] if dir_param.endswith(
                        "_dir"
                    ) and not name.startswith("_"):
                        jobs[name] = function
    return jobs
