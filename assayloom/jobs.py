"""Job registry for the CLI and schedulers."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from assayloom import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name and ordered by package."""
    packages = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = [importlib.import_module(package.name) for package in packages]
    return {
        name: getattr(module, name)
        for module in (*modules, streaming)
        for name in module.__all__
    }
