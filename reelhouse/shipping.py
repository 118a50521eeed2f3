"""Ship the library's Python helpers with each task.

Pandas UDFs run in Python workers on the executors.  Registering a module for
pickling by value sends its functions with the task, so the executors need
the Python packages the helpers import (pandas, regex) but not this library.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the named module's functions by value when tasks are sent to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
