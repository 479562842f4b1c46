"""Ship Python code that runs inside tasks along with the task itself.

Functions given to ``mapInPandas``, ``applyInPandas`` and friends are pickled
by value, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
