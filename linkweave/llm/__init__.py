"""Operators that prepare a text corpus for language model training.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that return documents
pass all other columns through, and any column they add overwrites an existing one of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the code by value so it ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
