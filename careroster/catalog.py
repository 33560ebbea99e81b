"""Discovery of the library's jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from careroster import plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Find public functions in `plans` and `streaming` that require only `spark` and `source`."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if (
                    not name.startswith("_")
                    and _is_job_function(member)
                    and member.__module__ == module.name
                ):
                    jobs_by_name[name] = member
    return jobs_by_name


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job_function(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    params = inspect.signature(member).parameters.values()
    return [param.name for param in params if param.default is param.empty] == [
        "spark",
        "source",
    ]
