"""Find people with similar assessment scores and maintain a table of the matching pairs."""

import sys

from pyspark import cloudpickle

from peermatch.rules import DEFAULT_RULES, Rules

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DEFAULT_RULES", "Rules"]
