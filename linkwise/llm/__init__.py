"""Operators that turn a raw text corpus into training data.

Each module holds one operator as functions from DataFrames to DataFrames;
:mod:`linkwise.llm.queries` applies them to whole tables of a folder.

Functions that run inside tasks are shipped with the job, so executors need
Python and its libraries but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
