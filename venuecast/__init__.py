"""venuecast: Spark-native analytics for venue-by-day behaviour data.

The package turns raw venue documents, review and check-in feeds, reviewer
profiles, daily weather text, weekly search interest and place-lookup payloads
into cleaned tables, entity-day panels with behavioural features, descriptive
and inferential statistics, lexicon sentiment, cross-source bridges and model
evaluation tables. Every job is a DataFrame-to-DataFrame function on the public
Spark SQL and MLlib APIs.

Layout:
    sources/    readers and writers: tables, JSON documents, delimited lists
    functions/  Column expressions: text cleaning, dates, string similarity
    operators/  reusable DataFrame operators: quantiles, IQR flags, ranks,
                lags and rolling windows, runs, z-scores, metrics, imputation
    plans/      the named jobs, each ``job(spark, data_dir) -> DataFrame``
    streaming/  feed ingestion with Structured Streaming and keyed merges
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package travel to the executors with their tasks, so it need
# not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
