"""Fixed schemas of the raw ERP and CRM extracts, and typed readers.

Every table is read with its declared schema, never an inferred one, so an
empty or partial extract still yields the same columns and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MONEY = T.DecimalType(18, 2)

HISTORY_ENTRY = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("sourceType", T.StringType()),
    ]
)

PIPELINE_STAGE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("displayOrder", T.IntegerType()),
        T.StructField(
            "metadata",
            T.StructType(
                [
                    T.StructField("probability", T.StringType()),
                    T.StructField("isClosed", T.StringType()),
                ]
            ),
        ),
    ]
)


PROPERTY_OPTION = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("displayOrder", T.IntegerType()),
        T.StructField("hidden", T.BooleanType()),
    ]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "ledger_accounts": _schema(
        ("account_id", T.LongType()),
        ("account_number", T.StringType()),
        ("account_name", T.StringType()),
        ("account_type", T.StringType()),
        ("general_rate", T.StringType()),
        ("is_inactive", T.StringType()),
        ("parent_id", T.LongType()),
        ("description", T.StringType()),
    ),
    "posting_periods": _schema(
        ("period_id", T.LongType()),
        ("period_name", T.StringType()),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
        ("is_adjust", T.StringType()),
        ("is_quarter", T.StringType()),
        ("is_year", T.StringType()),
        ("is_closed", T.StringType()),
        ("parent_id", T.LongType()),
    ),
    "org_units": _schema(
        ("unit_id", T.LongType()),
        ("kind", T.StringType()),
        ("name", T.StringType()),
        ("parent_id", T.LongType()),
        ("is_inactive", T.StringType()),
        ("country", T.StringType()),
    ),
    "billing_customers": _schema(
        ("customer_id", T.LongType()),
        ("entity_number", T.StringType()),
        ("company_name", T.StringType()),
        ("industry", T.StringType()),
        ("subsidiary_id", T.LongType()),
        ("date_created", T.TimestampType()),
        ("is_inactive", T.StringType()),
        ("email_domain", T.StringType()),
    ),
    "erp_transactions": _schema(
        ("txn_id", T.LongType()),
        ("tran_number", T.StringType()),
        ("txn_type", T.StringType()),
        ("entity_id", T.LongType()),
        ("trandate", T.DateType()),
        ("posting_period_id", T.LongType()),
        ("status", T.StringType()),
        ("subsidiary_id", T.LongType()),
        ("memo", T.StringType()),
        ("last_modified", T.TimestampType()),
    ),
    "erp_transaction_lines": _schema(
        ("txn_id", T.LongType()),
        ("line_id", T.IntegerType()),
        ("is_mainline", T.StringType()),
        ("account_id", T.LongType()),
        ("amount", _MONEY),
        ("department_id", T.LongType()),
        ("class_id", T.LongType()),
        ("memo", T.StringType()),
    ),
    "ledger_lines": _schema(
        ("txn_id", T.LongType()),
        ("line_id", T.IntegerType()),
        ("account_id", T.LongType()),
        ("posting_period_id", T.LongType()),
        ("amount", _MONEY),
        ("department_id", T.LongType()),
        ("subsidiary_id", T.LongType()),
    ),
    "budget_lines": _schema(
        ("budget_id", T.LongType()),
        ("scenario", T.StringType()),
        ("subsidiary_id", T.LongType()),
        ("department_id", T.LongType()),
        ("account_number", T.StringType()),
        ("account_name", T.StringType()),
        ("month", T.DateType()),
        ("amount", _MONEY),
        ("loaded_at", T.TimestampType()),
    ),
    "crm_deals": _schema(
        ("id", T.StringType()),
        ("fetched_at", T.TimestampType()),
        ("dealname", T.StringType()),
        ("amount", T.StringType()),
        ("dealstage", T.StringType()),
        ("pipeline", T.StringType()),
        ("closedate", T.StringType()),
        ("createdate", T.StringType()),
        ("hs_lastmodifieddate", T.StringType()),
        ("hubspot_owner_id", T.StringType()),
        ("hs_deal_stage_probability", T.StringType()),
        ("hs_is_closed", T.StringType()),
        ("hs_is_closed_won", T.StringType()),
        ("erp_customer_id", T.StringType()),
    ),
    "crm_deal_history": _schema(
        ("id", T.StringType()),
        ("fetched_at", T.TimestampType()),
        ("dealstage_history", T.ArrayType(HISTORY_ENTRY)),
    ),
    "crm_pipelines": _schema(
        ("pipeline_id", T.StringType()),
        ("label", T.StringType()),
        ("display_order", T.IntegerType()),
        ("archived", T.BooleanType()),
        ("stages", T.ArrayType(PIPELINE_STAGE)),
        ("created_at", T.TimestampType()),
    ),
    "crm_owners": _schema(
        ("id", T.StringType()),
        ("email", T.StringType()),
        ("firstName", T.StringType()),
        ("lastName", T.StringType()),
        ("userId", T.LongType()),
        ("archived", T.BooleanType()),
        ("updatedAt", T.TimestampType()),
    ),
    "close_task_log": _schema(
        ("log_id", T.LongType()),
        ("subsidiary_id", T.LongType()),
        ("month", T.DateType()),
        ("task_no", T.IntegerType()),
        ("status", T.StringType()),
        ("completed_at", T.TimestampType()),
        ("logged_at", T.TimestampType()),
        ("note", T.StringType()),
    ),
    "crm_properties": _schema(
        ("object_type", T.StringType()),
        ("name", T.StringType()),
        ("label", T.StringType()),
        ("type", T.StringType()),
        ("field_type", T.StringType()),
        ("group_name", T.StringType()),
        ("description", T.StringType()),
        ("has_unique_value", T.BooleanType()),
        ("hidden", T.BooleanType()),
        ("options", T.ArrayType(PROPERTY_OPTION)),
    ),
}

# The CRM deal properties, in extract order, that follow id and fetched_at.
DEAL_PROPERTIES = [f.name for f in SCHEMAS["crm_deals"].fields[2:]]

# Business keys: the columns whose equal values mark two rows as copies of
# one record (overlapping extract pages deliver exact repeats).
RECORD_KEYS: dict[str, list[str]] = {
    "ledger_accounts": ["account_id"],
    "posting_periods": ["period_id"],
    "org_units": ["unit_id"],
    "billing_customers": ["customer_id"],
    "erp_transactions": ["txn_id"],
    "erp_transaction_lines": ["txn_id", "line_id"],
    "ledger_lines": ["txn_id", "line_id"],
    "budget_lines": ["budget_id"],
    "crm_deals": ["id", "fetched_at"],
    "crm_deal_history": ["id", "fetched_at"],
    "crm_pipelines": ["pipeline_id"],
    "crm_owners": ["id"],
    "close_task_log": ["log_id"],
    "crm_properties": ["object_type", "name"],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one extract with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


class Tables:
    """Lazy accessor for the extracts in one folder: ``Tables(spark, d).ledger_lines``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
