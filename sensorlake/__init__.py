"""Consent-aware sensor lakehouse on Spark.

Customer records, phone accelerometer readings and step-trainer readings move
from a raw landing zone, through a trusted zone that keeps only the data of
people who agreed to research use, to a curated zone holding a training table
that pairs the two sensor feeds by instant.  Every step is a lazy DataFrame
transformation; reports are small DataFrames; jobs write Parquet, CSV and
catalog tables.
"""

from sensorlake import schemas

__all__ = ["schemas"]
