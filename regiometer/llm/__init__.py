"""Operators that prepare a text corpus and its embeddings for training a language model.

Documents are rows with an integer `doc_id` and a `text`; vectors are rows with an integer `vec_id`
and an `embedding`. `jobs` applies each operator to the tables in an input folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
