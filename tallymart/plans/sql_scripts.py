"""Run SQL scripts against the stored warehouse."""

import re
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.operators.totals import union_all
from tallymart.sources.fixed_csv import save_table
from tallymart.sources.warehouse import open_warehouse

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)

# The SQL equivalent of `tallymart.functions.money.rounded_ratio`.
_ROUNDED_RATIO = """
    CREATE OR REPLACE TEMPORARY FUNCTION rounded_ratio(a DECIMAL(32, 2), b DECIMAL(28, 2))
    RETURNS DECIMAL(28, 2)
    RETURN round(try_divide(a * 1000 - try_mod(a * 1000, b), b) / 1000, 2)
"""


def load_standard_script(name: str = "standard_statements") -> str:
    """Load a bundled SQL script. The default covers KPIs, monthly trend, regions and categories."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments."""
    statements = _STATEMENT.findall(script)
    return [
        s.strip()
        for s in statements
        if re.sub(_COMMENT, "", s, flags=re.DOTALL).strip()
    ]


def register_warehouse(spark: SparkSession, warehouse_path: str) -> None:
    """Register the currently published tables as temp views and define `rounded_ratio`."""
    for name, table in open_warehouse(spark, warehouse_path).tables().items():
        table.createOrReplaceTempView(name)
    spark.sql(_ROUNDED_RATIO)


def run_script(
    spark: SparkSession, warehouse_path: str, script: str
) -> list[DataFrame]:
    """Run a SQL script and return one DataFrame per statement."""
    register_warehouse(spark, warehouse_path)
    return [spark.sql(statement) for statement in split_statements(script)]


def save_query_result(
    spark: SparkSession, warehouse_path: str, script: str, output: str
) -> StructType:
    """Save the full result of a script's last statement as CSV and return its schema.

    Existing output is overwritten unless a statement fails.
    """
    results = run_script(spark, warehouse_path, script)
    if not results:
        raise ValueError("The script has no statement")
    save_table(results[-1], output)
    return results[-1].schema


def run_standard_queries(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Run the standard script and union its results, keyed by `statement` and row `label`."""
    labels = {
        "kpi": F.lit("all"),
        "monthly_trend": F.format_string("%04d-%02d %s", "year", "month", "month_name"),
        "region": F.col("region"),
        "category": F.col("category"),
    }
    results = run_script(spark, warehouse_path, load_standard_script())
    combined = union_all(
        result.withColumns({"statement": F.lit(name), "label": label})
        for (name, label), result in zip(labels.items(), results, strict=True)
    )
    metric_columns = (
        "revenue",
        "profit",
        "orders",
        "avg_order_value",
        "margin_pct",
        "units_sold",
    )
    return combined.select("statement", "label", *metric_columns)
