"""Text corpus preparation for language-model training: filtering, deduplication and tokenization.

Document operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of
name. Filters return the retained rows with all columns unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
