"""Ship Python code to executors that don't have this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module or subpackage by value into each task. Any package code it uses must be registered too."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
