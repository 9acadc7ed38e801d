"""Ingest, validate, model and monitor payment transactions in which fraud is rare, on Apache Spark."""

import sys

from pyspark import cloudpickle

from rarelens.schema import FEATURES, Contract
from rarelens.settings import RunConfig, Settings, load_run_config

__all__ = ["FEATURES", "Contract", "RunConfig", "Settings", "load_run_config"]

# Pickle the few Python functions that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
