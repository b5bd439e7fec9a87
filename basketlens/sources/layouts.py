"""The three purchase-line layouts and their standardisation.

Each retailer source delivers the same facts under different names and codes.
A layout is read with its declared schema (a file of another layout fails),
then renamed and recoded into the standard line columns::

    line_id, customer_code, period_code, date_code,
    revenue_after_discount_incl_vat, quantity_sold, redeemer_latest_ind, ingested_at
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STANDARD_COLUMNS = [
    "line_id",
    "customer_code",
    "period_code",
    "date_code",
    "revenue_after_discount_incl_vat",
    "quantity_sold",
    "redeemer_latest_ind",
    "ingested_at",
]


def _line_schema(customer: str, status: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField(customer, T.LongType()),
            T.StructField("period_code", T.IntegerType()),
            T.StructField("date_code", T.IntegerType()),
            T.StructField("revenue_after_discount_incl_vat", T.DoubleType()),
            T.StructField("quantity_sold", T.DoubleType()),
            T.StructField(status, T.IntegerType()),
            T.StructField("ingested_at", T.TimestampNTZType()),
        ]
    )


@dataclass(frozen=True)
class Layout:
    """How one source layout maps onto the standard line columns."""

    dataset: str
    table: str
    schema: T.StructType
    renames: dict = field(default_factory=dict)
    period_recode: dict = field(default_factory=dict)
    drop_incomplete: bool = True
    bucket_count: int = 5


# dataset label, table name, renames, period recoding, whether incomplete lines are dropped
# and number of customer ranges of each source.
LAYOUTS = {
    "dataset1": Layout(
        dataset="dataset1",
        table="purchase_lines",
        schema=_line_schema("customer_code", "redeemer_latest_ind"),
        drop_incomplete=False,
        bucket_count=5,
    ),
    "dataset2": Layout(
        dataset="dataset2",
        table="card_lines",
        schema=_line_schema("customer_card_number", "Redeemer_ind"),
        renames={"customer_card_number": "customer_code", "Redeemer_ind": "redeemer_latest_ind"},
        period_recode={0: 3},
        bucket_count=20,
    ),
    "dataset3": Layout(
        dataset="dataset3",
        table="basket_lines",
        schema=_line_schema("customer_card_number", "redeemer_latest_ind"),
        renames={"customer_card_number": "customer_code"},
        bucket_count=40,
    ),
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read a layout exactly as stored, with its declared schema.

    The file's own schema is checked against the declared one first, so a
    file of another layout fails here instead of yielding null columns.
    """
    path = table_path(data_dir, layout.table)
    found = spark.read.parquet(path).schema
    expected = {f.name: f.dataType for f in layout.schema.fields}
    actual = {f.name: f.dataType for f in found.fields}
    missing = [n for n in expected if n not in actual]
    timestamps = (T.TimestampType(), T.TimestampNTZType())
    wrong = [
        n
        for n in expected
        if n in actual and actual[n] != expected[n] and not (actual[n] in timestamps and expected[n] in timestamps)
    ]
    if missing or wrong:
        raise ValueError(
            f"{path} does not match layout {layout.dataset}: missing {missing}, wrong type {wrong}"
        )
    schema = T.StructType([T.StructField(f.name, actual[f.name]) if f.dataType in timestamps else f
                           for f in layout.schema.fields])
    df = spark.read.schema(schema).parquet(path)
    # arrival times are wall-clock readings of the warehouse, kept without a time zone
    return df.withColumn("ingested_at", F.col("ingested_at").cast(T.TimestampNTZType()))


def standardize(raw: DataFrame, layout: Layout) -> DataFrame:
    """Rename the layout's columns to the standard names and recode periods."""
    df = raw.withColumnsRenamed(layout.renames) if layout.renames else raw
    if layout.period_recode:
        period = F.col("period_code")
        expr = None
        for old, new in layout.period_recode.items():
            expr = (F.when(period == old, F.lit(new)) if expr is None else expr.when(period == old, F.lit(new)))
        df = df.withColumn("period_code", expr.otherwise(period).cast("int"))
    return df.select(*STANDARD_COLUMNS)


def read_standard(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read one layout by dataset label, with standard names and codes."""
    layout = LAYOUTS[dataset]
    return standardize(read_raw(spark, data_dir, layout), layout)


def incomplete_condition():
    """True for a line with a null in any column or a NaN revenue."""
    cond = F.isnan(F.col("revenue_after_discount_incl_vat"))
    for c in STANDARD_COLUMNS:
        cond = cond | F.col(c).isNull()
    return F.coalesce(cond, F.lit(True))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop lines with a null in any column or a NaN revenue."""
    return df.filter(~incomplete_condition())
