"""Named Parquet tables in a folder, and the fixed column lists of the labelled tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Passenger columns in file order (12 positional CSV fields).
PASSENGER_COLUMNS = [
    "id", "survived", "pClass", "name", "sex", "age",
    "sibSp", "parCh", "ticket", "fare", "cabin", "embarked",
]
PASSENGER_TYPES = {
    "id": "bigint", "survived": "double", "pClass": "bigint", "name": "string",
    "sex": "string", "age": "double", "sibSp": "bigint", "parCh": "bigint",
    "ticket": "string", "fare": "double", "cabin": "string", "embarked": "string",
}
# The four categorical passenger columns that get dictionaries.
PASSENGER_CATEGORIES = ["sex", "ticket", "cabin", "embarked"]
# Nine passenger features in vector order; string columns become their index.
PASSENGER_FEATURES = [
    "pClass", "sexIndex", "age", "sibSp", "parCh",
    "ticketIndex", "fare", "cabinIndex", "embarkedIndex",
]
# Numeric passenger columns used for histogram cuts.
PASSENGER_NUMERIC = ["pClass", "age", "sibSp", "parCh", "fare"]

# Flower measurements in vector order, then the class label.
FLOWER_MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
FLOWER_COLUMNS = FLOWER_MEASURES + ["class"]
FLOWER_SCHEMA = (
    "sepal_length double, sepal_width double, petal_length double, "
    "petal_width double, class string"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
