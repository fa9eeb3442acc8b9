"""Shipping the library's executor-side Python code with the tasks that use it.

A few steps run Python on the executors (Arrow-batched UDFs, grouped-map NumPy kernels,
the key-value publisher). Modules holding such code are pickled by value, so a cluster
needs no installed copy of this package on its workers.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
