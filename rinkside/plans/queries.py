"""Predefined end-to-end pipelines over the tables in a data directory.

Each pipeline writes to a new directory under `spark.checkpoint.dir`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.defaults import LAST_LOAD, NOW, SEASON
from rinkside.sources.warehouse import Warehouse
