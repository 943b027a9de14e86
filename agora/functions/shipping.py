"""Send the code that runs inside tasks along with the tasks.

The ordered fold and other operators run Python code in workers on the
executors. Registering their modules to be pickled by value ships that
code with each task, so executors need only PySpark and its Arrow and pandas
dependencies, not this package.
"""

from __future__ import annotations

import importlib

from pyspark import cloudpickle

_done = set()


def ship_task_code(*modules: str) -> None:
    for name in modules:
        if name not in _done:
            cloudpickle.register_pickle_by_value(importlib.import_module(name))
            _done.add(name)
