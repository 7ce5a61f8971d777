"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise,
null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, text is never truncated,
empty input produces empty output, and extra columns are ignored regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
