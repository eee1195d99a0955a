"""Text corpus preparation for language-model training: filtering, deduplication and mixing.

Operators specify the columns they read and ignore all others, regardless of name. They never
truncate text, and return no rows for empty input. Those that link or order rows by id treat
rows with the same id as one record (see :func:`shelfcast.llm.keys.deduplicate_by_key`).
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
