"""Landed API result pages (one JSON page per line) as typed tables.

ERP query pages are ``{"items": [{column: text, ...}], "hasMore": bool}``;
CRM list pages are ``{"fetchedAt", "results": [{"id", "properties": {...}}],
"paging": {"next": {"after"}}}``.  Pages are read with a fixed schema — never
inferred — so an empty landing folder still yields a typed, empty table, and
every page is parsed in parallel by Spark's JSON reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.sources.tables import SCHEMAS, empty_table

ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

ERP_PAGE = T.StructType(
    [
        T.StructField("items", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
        T.StructField("hasMore", T.BooleanType()),
    ]
)

CRM_PAGE = T.StructType(
    [
        T.StructField("fetchedAt", T.StringType()),
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
                    ]
                )
            ),
        ),
        T.StructField(
            "paging",
            T.StructType([T.StructField("next", T.StructType([T.StructField("after", T.StringType())]))]),
        ),
    ]
)


def typed_text(text: Column, dtype: T.DataType) -> Column:
    """Text of a landed value as ``dtype``: plain numbers, ISO dates and UTC instants."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.TimestampType):
        return F.coalesce(F.try_to_timestamp(text, F.lit(ISO_INSTANT)), text.try_cast("timestamp"))
    if isinstance(dtype, T.BooleanType):
        return F.lower(text) == F.lit("true")
    return text.try_cast(dtype)


def _read(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_erp_pages(spark: SparkSession, path: str, table: str = "erp_transactions") -> DataFrame:
    """Concatenate the items of every landed ERP page into one table typed as ``table``."""
    pages = _read(spark, ERP_PAGE, path)
    if pages is None:
        return empty_table(spark, table)
    items = pages.select(F.explode("items").alias("item"))
    schema = SCHEMAS[table]
    return items.select(
        *[typed_text(F.try_element_at("item", F.lit(f.name)), f.dataType).alias(f.name) for f in schema.fields]
    )


def read_crm_pages(spark: SparkSession, path: str, properties: list[str]) -> DataFrame:
    """Flatten landed CRM pages into id, fetched_at and one text column per requested property.

    Properties a record lacks are null; properties not requested are ignored.
    """
    pages = _read(spark, CRM_PAGE, path)
    cols = ["id", "fetched_at", *properties]
    if pages is None:
        schema = T.StructType(
            [T.StructField("id", T.StringType()), T.StructField("fetched_at", T.TimestampType())]
            + [T.StructField(p, T.StringType()) for p in properties]
        )
        return spark.createDataFrame([], schema)
    records = pages.select(
        typed_text(F.col("fetchedAt"), T.TimestampType()).alias("fetched_at"), F.explode("results").alias("r")
    )
    return records.select(
        F.col("r.id").alias("id"),
        "fetched_at",
        *[F.try_element_at("r.properties", F.lit(p)).alias(p) for p in properties],
    ).select(*cols)
