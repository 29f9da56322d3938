"""Cleaning, profiling and fraud analysis of payment logs on Apache Spark."""

import sys

from pyspark import cloudpickle

from paysift.jobs.cleaning_run import clean_files
from paysift.operators.cleaning import Trim, clean_transactions
from paysift.sources.text import read_transactions
from paysift.sources.versioned import VersionedTable

__all__ = [
    "Trim",
    "VersionedTable",
    "clean_files",
    "clean_transactions",
    "read_transactions",
]

# Pickle the package by value so its code ships with each task and executors don't need paysift installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
