"""Queries over the GDP pages and ``continent_countries``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from gleanery.scratch import new_scratch_path
from gleanery.sources.landing import read_fetches, read_table
