"""Shipping of per-task Python code to executors.

Grouped-map kernels (``applyInPandas``) are functions of this package. They
are registered to be pickled by value, so executors run them without the
package being installed there; only NumPy and pandas are needed on workers.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value when sent to tasks."""
    module = sys.modules[module_name]
    cloudpickle.register_pickle_by_value(module)
