"""The ready-made queries and streams, found by the parameters that they begin with."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_PACKAGES = ("replays", "reports", "quality", "analytics", "models", "streaming")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The functions of a session and a source folder. Any further parameter has a default."""
    return _find_functions_by_signature(("spark", "source_dir"), returning="DataFrame")


def discover_streams() -> dict[str, Callable[..., StreamingQuery]]:
    """The functions that start a stream from sources into a warehouse, without their `start_`."""
    starts = _find_functions_by_signature(
        ("sources", "warehouse"), returning="StreamingQuery"
    )
    return {name.removeprefix("start_"): start for name, start in starts.items()}


def _find_functions_by_signature(
    parameters: tuple[str, str], returning: str
) -> dict[str, Callable]:
    def fits(member: object) -> bool:
        if not inspect.isfunction(member) or member.__name__.startswith("_"):
            return False
        signature = inspect.signature(member)
        leading = tuple(signature.parameters)[: len(parameters)]
        return leading == parameters and signature.return_annotation == returning

    found = {}
    for package in (import_module(f"caremart.{name}") for name in _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            found |= dict(inspect.getmembers(import_module(module.name), fits))
    return found
