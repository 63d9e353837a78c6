"""Read a folder of exported CSV tables using header rows and schema inference."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tillroll.storage import Folder

# Standard CSV: embedded quotes are doubled, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}

# The tables in a full export of the rental business.
EXPORTED_TABLES = (
    "actor",
    "address",
    "category",
    "city",
    "country",
    "customer",
    "film",
    "film_actor",
    "film_category",
    "inventory",
    "language",
    "payment",
    "rental",
    "staff",
    "store",
)
_TABLE_ALIASES = {"customer": "renter"}
# Only these tables contain free text that may span lines. All other files are splittable.
_MULTI_LINE_TABLES = {"actor", "category", "customer", "film"}

# Override schema inference: titles may all look numeric, and amounts need exact decimals.
_TYPE_OVERRIDES = {
    "title": StringType(),
    "name": StringType(),
    "first_name": StringType(),
    "last_name": StringType(),
    "amount": DecimalType(18, 2),
}


def read_csv_table(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read a CSV file or folder, inferring the schema from all rows.

    With ``multi_line``, quoted values may contain line breaks, but files are not splittable.
    """
    options = CSV_DIALECT | {"recursiveFileLookup": True, "multiLine": multi_line}
    inferred = spark.read.options(**options).csv(path, inferSchema=True).schema
    types = {
        field.name: _TYPE_OVERRIDES.get(field.name, field.dataType)
        for field in inferred
    }
    schema = StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )
    return spark.read.options(**options).csv(path, schema=schema)


def read_csv_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all :data:`EXPORTED_TABLES` into a dict keyed by table name.

    Each table is a file ``NAME.csv`` or a folder ``NAME``. Schema inference scans the whole
    table, so the tables are read concurrently.
    """
    paths = {name: _resolve_table_path(spark, folder, name) for name in EXPORTED_TABLES}

    @inheritable_thread_target(spark)
    def read_table(name: str) -> DataFrame:
        return read_csv_table(spark, paths[name], name in _MULTI_LINE_TABLES)

    with ThreadPoolExecutor(len(paths)) as pool:
        return dict(zip(paths, pool.map(read_table, paths), strict=True))


def _resolve_table_path(spark: SparkSession, folder: str, table: str) -> str:
    export_folder = Folder(spark, folder)
    for name in (table, _TABLE_ALIASES.get(table, table)):
        for entry in (f"{name}.csv", name):
            if export_folder.exists(entry):
                return f"{folder}/{entry}"
    raise FileNotFoundError(f"{folder} has neither {table}.csv nor a folder {table}")
