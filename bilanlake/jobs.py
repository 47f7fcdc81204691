"""Discover the functions that can be run by name: jobs on a data folder and reports on a mart."""

import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

Catalogue = dict[str, Callable[..., DataFrame]]

REPORT_PACKAGES = ("analytics", "models")
JOB_PACKAGES = (
    "ingest",
    "plans",
    "maintenance",
    "audit",
    *REPORT_PACKAGES,
    "streaming",
)


def find_jobs() -> Catalogue:
    """Find the public functions that take ``(spark, data_dir)`` and return a DataFrame."""
    return _discover_functions(JOB_PACKAGES, ["spark", "data_dir"])


def find_reports() -> Catalogue:
    """Find the public functions that take a ``mart`` and return a DataFrame."""
    return _discover_functions(REPORT_PACKAGES, ["mart"])


def describe(catalogue: Catalogue) -> str:
    """Format one line per function, with its name and the first paragraph of its docstring."""
    summaries = (
        inspect.getdoc(function).split("\n\n")[0] for function in catalogue.values()
    )
    return "\n".join(
        f"{name}: {' '.join(text.split())}" for name, text in zip(catalogue, summaries)
    )


def _discover_functions(
    package_names: Sequence[str], expected_params: list[str]
) -> Catalogue:
    packages = [import_module(f"{__package__}.{name}") for name in package_names]
    return {
        name: function
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and not name.startswith("_")
        and _matches_signature(inspect.signature(function), expected_params)
    }


def _matches_signature(
    signature: inspect.Signature, expected_params: list[str]
) -> bool:
    required = [
        param.name
        for param in signature.parameters.values()
        if param.default is param.empty
    ]
    return required == expected_params and signature.return_annotation is DataFrame
