"""Operators that prepare a text corpus for training language models.

The text operators read the ``doc_id`` (integer) and ``text`` columns and ignore all others,
regardless of name. Empty input produces an empty result with the usual schema. Nothing else in
the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
