"""Operators for building language-model training data from a document table.

Each module holds one operator with its own general interface; ``jobs`` applies
them to a folder of tables.  Documents have the columns ``doc_id``, ``text``,
``lang``, ``source`` and ``n_chars``; any column may be null and further columns
are carried along or ignored.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
