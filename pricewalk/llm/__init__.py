"""Text corpus preparation for language-model training: scan, filter, deduplicate, mix and pack.

Documents have an integer ``doc_id`` and a ``text`` column; null text is treated as empty. Words are
delimited by ASCII whitespace. Reporting operators read only their documented columns, and operators
that filter or repeat documents pass all columns through unchanged, so extra columns may have any
name. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
