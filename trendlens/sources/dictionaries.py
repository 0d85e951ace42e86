"""Weighted dictionaries (products, search keywords) stored as one JSON array per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trendlens.schemas import PRODUCT_CATALOG, SEARCH_TERMS


def read_dictionary(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON-array dictionary files (each file one array of objects) with a declared schema."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_product_catalog(spark: SparkSession, path: str) -> DataFrame:
    """``product_id, product_name, category, weight`` rows from JSON-array files.

    The files may name the first two ``id`` and ``name``, as shops export them.
    """
    schema = StructType([*PRODUCT_CATALOG.fields, StructField("id", StringType()), StructField("name", StringType())])
    return (read_dictionary(spark, path, schema)
            .select(F.coalesce("product_id", "id").alias("product_id"),
                    F.coalesce("product_name", "name").alias("product_name"), "category", "weight"))


def read_search_terms(spark: SparkSession, path: str) -> DataFrame:
    """``keyword, weight`` rows from JSON-array files."""
    return read_dictionary(spark, path, SEARCH_TERMS)
