"""Predictive maintenance of wind-turbine gearboxes on Spark.

Sensor readings move through raw, bronze, silver and gold tables, are
profiled by damage status, train a cross-validated gradient-boosted tree
classifier, and are scored in batch or as a stream by the production model.
"""

from gearsight.schema import CHANNELS

__all__ = ["CHANNELS"]
