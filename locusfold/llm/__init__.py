"""Preparation of training text for language models, as Spark DataFrame operators.

Each operator takes a DataFrame and returns one; ``queries`` applies them to a
folder of tables. Functions that run inside tasks travel with the task, so
executors need the third-party packages but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
