"""Text-corpus preparation for language-model training: cleaning, language
mixtures, near-duplicate removal, benchmark decontamination, licence scans,
fingerprints, sharding, packing, token files and n-gram scoring.

Every module holds one operator with a general interface and one job
``job(spark, data_dir)`` that applies it to the whole ``documents`` table.
Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their tasks, so the
# package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
