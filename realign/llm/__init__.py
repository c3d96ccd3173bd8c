"""Operators for preparing text corpora: filtering, deduplication, formatting and tokenizing.

Each module holds one operator with its own general interface, and one
function of ``(spark, folder)`` that applies it to a whole table of that
folder.  Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions run by tasks travel with the job, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
