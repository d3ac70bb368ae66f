"""Ship library code that runs inside Python workers with the task itself.

Functions given to ``applyInPandas``, ``mapInArrow`` or pandas UDFs are
pickled. Marking their module as pickled by value sends its code along with
the task, so executors do not need this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
