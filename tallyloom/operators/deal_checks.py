"""Checks of raw CRM deal rows against the CRM's own property types, stages, pipelines and owners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import PLAIN_NUMBER, crm_timestamp, strip_ws


def _bad_value(kind: str, c: str) -> tuple[Column, str] | None:
    """Whether a filled value breaks its property type, and the name of that problem."""
    text = strip_ws(c)
    if kind == "number":
        return ~text.rlike(PLAIN_NUMBER), "not a number"
    if kind == "datetime":
        return crm_timestamp(c).isNull(), "not a date"
    if kind == "bool":
        return ~F.lower(text).isin("true", "false"), "not a flag"
    return None


def check_deals(raw: DataFrame, properties: DataFrame, known_ids: dict[str, DataFrame]) -> DataFrame:
    """Each distinct deal row unchanged, with ``problems``: an array of (property, value, problem).

    ``known_ids`` gives, for properties that hold an id, a one-column table of the
    ids that exist.  All other properties follow their type in ``properties``; types
    without a rule are not checked, and neither are null or blank values.
    """
    columns = [c for c in raw.columns if c not in ("id", "fetched_at")]
    typed = properties.filter((F.col("object_type") == "deals") & F.col("name").isin(columns))
    kinds = {r["name"]: r["type"] for r in typed.select("name", "type").collect()}  # at most one per column of the table
    rows = raw.dropDuplicates(["id", "fetched_at"])
    checks = []
    for c in columns:
        if c in known_ids:
            ids = known_ids[c].toDF(c).filter(F.col(c).isNotNull()).distinct().withColumn(f"_known_{c}", F.lit(True))
            rows = rows.join(ids, c, "left")
            bad = (F.col(f"_known_{c}").isNull(), "unknown id")
        else:
            bad = _bad_value(kinds.get(c), c)
        if bad:
            found = F.struct(F.lit(c).alias("property"), F.col(c).alias("value"), F.lit(bad[1]).alias("problem"))
            checks.append(F.when((strip_ws(c) != "") & bad[0], found))
    return rows.select(*raw.columns, F.array_compact(F.array(*checks)).alias("problems"))
