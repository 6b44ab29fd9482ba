"""rivulet: composable data-integration operators on Spark DataFrames.

Every operator is a plain function from DataFrame(s) to DataFrame (or to a
dictionary of DataFrames), so a whole pipeline is one lazy plan that Catalyst
optimises end to end: filters reach the Parquet scan, unused columns are
pruned, and shuffles are placed only where grouping or joining needs them.
"""

__version__ = "0.1.0"

# Functions that run in Python workers (Arrow batch steps, stateful steps,
# user sub-flows) are shipped by value, so workers need not have this
# package installed or on their path.
try:
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

