"""Operators that prepare a text corpus for language-model training.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have ``page_id``, ``url`` and
``html``. Each operator reads only its required columns, so other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
