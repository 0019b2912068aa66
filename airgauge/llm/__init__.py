"""Prepare text corpora for language-model training: filter, deduplicate, mix, encode and shard.

The operators take DataFrames with ``doc_id`` and ``text``. :mod:`airgauge.llm.queries` applies them
to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
