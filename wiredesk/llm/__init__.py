"""Operators that turn crawled pages and documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns overwrite those
of the same name and preserve the rest. All other operators read only the columns they specify.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
