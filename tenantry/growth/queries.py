"""Queries that compute the growth table and its components from the warehouse at ``source``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from tenantry.settings import GROWTH_RUN_AT
from tenantry.sources.warehouse import Warehouse
