"""Spark jobs for managing the equipment inventory of a mobile network.

*Book* data comes from the accounting records, *field* data is reported by the network, and *movements*
are the installations and removals made by crews. The library ingests these records, reconciles them and
keeps the results up to date.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
