"""salesmart: a PySpark library that turns landed point-of-sale exports into a
tested sales warehouse, its KPIs, statistics, forecasts and dashboard extracts.

Every operator is a lazy ``DataFrame -> DataFrame`` function; only the jobs in
``salesmart.plans`` and ``salesmart.streaming`` write anything.
"""

from salesmart.config import Params

__all__ = ["Params"]
