"""dockline: Spark jobs for docked bike-share feeds and hourly weather.

The package turns landed station and weather feed responses into keyed raw
tables, derives hourly occupancy and ride estimates, and builds reporting
marts, type-2 station history and data-quality checks.  Every job is a
function of DataFrames built from Spark's own operators, so it scales with
the cluster that runs it.
"""

__all__ = ["jobs"]
