"""Ship Python helpers to executors by value.

Functions that run inside Python workers (pandas UDFs, ``mapInPandas``
bodies) are pickled by value, so executors need the library's code only
through the task, not as an installed package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
