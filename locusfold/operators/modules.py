"""Sending this library's code along with tasks, so that executors need only numpy and pandas."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(*modules: str) -> None:
    """Serialise functions of these modules with the task instead of importing the modules on workers."""
    for name in modules:
        cloudpickle.register_pickle_by_value(sys.modules[name])
