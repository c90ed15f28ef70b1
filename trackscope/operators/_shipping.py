"""Ship task-side code with the tasks.

Functions that run inside Python tasks (``mapInPandas``, ``applyInPandas``)
are pickled by value, so executors only need NumPy, pandas and PyArrow, not
an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
