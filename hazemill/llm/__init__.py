"""Corpus preparation for LLM training: deduplication, filtering, scoring and tokenization.

Task code is pickled by value and shipped with each job, so executors need numpy, pandas and
pyarrow (plus tokenizers for the token store) but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
