"""Job discovery. A job is a public function in `plans` or `streaming` whose first parameters are (spark, setup)."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

BATCH = "rowtide.plans"
STREAMING = "rowtide.streaming"

Job = Callable[..., DataFrame]


def discover_jobs(*packages: str) -> dict[str, Job]:
    jobs = {}
    for package in packages:
        for module in iter_modules(
            import_module(package).__path__, prefix=f"{package}."
        ):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "setup"]:
                    jobs[name] = function
    return jobs
