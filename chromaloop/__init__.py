"""Chromatin loop calling on Spark.

Hi-C contact tables are binned into sparse matrices, normalised, scored tile by
tile with a pluggable model, clustered into loops with a distributed DBSCAN and
merged across resolutions.  Every step is a DataFrame -> DataFrame function that
keeps chromosome, sample and resolution as columns, so one job covers all of
them at once.
"""

__version__ = "0.1.0"
