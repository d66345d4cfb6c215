"""Shipping Python code to executors.

Functions handed to ``mapInPandas``, ``applyInPandas`` or stateful stream operators
run in executor Python workers. Registering their module for pickling by value
sends the code itself with the task, so executors need not have this package
installed (useful on shared clusters and in local runs alike).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Register a module (or a whole package, with its submodules) for pickling by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
