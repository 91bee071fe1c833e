"""Column types of the filing tables and the default metric catalogue."""

from __future__ import annotations

from pyspark.sql import types as T

# Metric catalogue: output label of each yearly metric and the accounting tag it sums.
METRIC_CATALOGUE = {
    "profits": "NetIncomeLoss",
    "assets": "Assets",
    "stockholders_equity": "StockholdersEquity",
    "capital_expenditures": "CapitalExpenditures",
}
METRIC_LABELS = list(METRIC_CATALOGUE)
METRIC_TAGS = list(METRIC_CATALOGUE.values())

# Defaults of the fact and filing filters.
TAXONOMY_PREFIX = "us-gaap"
UNIT = "USD"
DURATIONS = (0, 4)          # point in time, full year
ANNUAL_FORM = "10-K"
AMENDED_FORM = "10-K/A"
UNCLASSIFIED = "Other"

VALUE_TYPE = T.DecimalType(28, 4)
TOTAL_TYPE = T.DecimalType(38, 4)

# Typed columns of the fact file, in released order.
NUM_COLUMNS = [
    ("adsh", T.StringType()),
    ("tag", T.StringType()),
    ("version", T.StringType()),
    ("ddate", T.IntegerType()),
    ("qtrs", T.IntegerType()),
    ("uom", T.StringType()),
    ("segments", T.StringType()),
    ("coreg", T.StringType()),
    ("value", VALUE_TYPE),
    ("footnote", T.StringType()),
]

# Typed columns of the filing file; ``sic`` stays text as released.
SUB_COLUMNS = [
    ("adsh", T.StringType()),
    ("cik", T.LongType()),
    ("name", T.StringType()),
    ("sic", T.StringType()),
    ("countryba", T.StringType()),
    ("stprba", T.StringType()),
    ("form", T.StringType()),
    ("period", T.IntegerType()),
    ("fy", T.IntegerType()),
    ("fp", T.StringType()),
    ("filed", T.IntegerType()),
    ("accepted", T.TimestampNTZType()),
    ("prevrpt", T.IntegerType()),
    ("nciks", T.IntegerType()),
]

# Columns a text scan must find in every file.
NUM_REQUIRED = ["adsh", "tag", "version", "ddate", "qtrs", "uom", "segments", "coreg", "value"]
SUB_REQUIRED = ["adsh", "cik", "name", "sic", "form", "period", "filed", "prevrpt"]

INDUSTRY_TOTALS_SCHEMA = T.StructType([
    T.StructField("year", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("value", TOTAL_TYPE),
    T.StructField("metric", T.StringType()),
])

QUARTER_PATTERN = r"^[0-9]{4}_Q[1-4]$"


def struct_of(columns) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in columns])
