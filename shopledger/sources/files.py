"""CSV and Parquet readers and writers that round-trip the shop's tables unchanged.

CSV settings, chosen so that text survives a write and a read:

* quotes are escaped by doubling (``"`` becomes ``""``), so quotes and commas in
  product names stay inside their field;
* leading and trailing spaces are kept (Spark trims them on write by default);
* timestamps keep microseconds and their UTC offset;
* a null is an unquoted empty field and an empty string is a quoted ``""``; the
  reader maps only the unquoted empty field to null, so the two stay distinct
  (the text ``NA`` is just text);
* a declared schema is checked against the header (names and order), and a
  malformed row fails the read instead of shifting or nulling values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_COMMON = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# Read-side marker for "null": univocity reports an unquoted empty field as this
# value, while a quoted empty field stays an empty string.
_NULL_MARK = "\u0001"


def one_sorted_file(report: DataFrame, order: Sequence[Column]) -> DataFrame:
    """All rows in one partition, sorted inside it, so that the written file is in order.

    Sorting first and merging the partitions afterwards would not promise any order.
    For small, bounded reports only.
    """
    return report.repartition(1).sortWithinPartitions(*order)


def write_csv(df: DataFrame, path: str, order: Sequence[Column] | None = None, mode: str = "overwrite", compression: str = "none") -> None:
    """Write ``df`` as a folder of headed CSV files, replacing earlier content.

    With ``order``, a report becomes one sorted file; tables are written in parallel,
    one file per task. ``compression`` is 'none' or 'gzip'; readers tell by the file names.
    """
    out = df if order is None else one_sorted_file(df, order)
    # The fastest level; order lines still shrink to about a third.
    out.write.mode(mode).options(**_COMMON, compression=compression, **{"zlib.compress.level": "BEST_SPEED"}).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with a declared schema, strictly.

    The header must name the schema's columns in order, and every row must parse;
    otherwise the read fails when it runs.
    """
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .options(enforceSchema=False, mode="FAILFAST", multiLine=True, nullValue=_NULL_MARK, emptyValue="")
        .csv(path)
    )


def read_csv_with_broken_rows(spark: SparkSession, path: str, schema: T.StructType, raw: str) -> DataFrame:
    """Read headed CSV with a declared schema and keep rows that do not fit it.

    Column ``raw`` has the text of a row with too few or too many fields or with a value
    that is not of its column's type, and is null for all others.
    """
    full = T.StructType([*schema.fields, T.StructField(raw, T.StringType())])
    return (
        spark.read.schema(full)
        .options(**_COMMON)
        .options(mode="PERMISSIVE", columnNameOfCorruptRecord=raw, enforceSchema=False, multiLine=True, nullValue=_NULL_MARK, emptyValue="")
        .csv(path)
    )


def read_csv_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headed CSV files arriving in ``path``, as a stream with a declared schema.

    Same quoting, null and header rules as ``read_csv``; streams need a schema.
    """
    return (
        spark.readStream.schema(schema)
        .options(**_COMMON)
        .options(enforceSchema=False, mode="FAILFAST", multiLine=True, nullValue=_NULL_MARK, emptyValue="")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, id_suffix: str = "_id", known: T.StructType | None = None) -> DataFrame:
    """Read headed CSV and infer column types from the text; empty fields become null.

    Columns of ``known`` have their type whatever the text alone suggests: a column without
    values says nothing, and one of digits may be text with leading zeros.

    Identifier columns (names ending in ``id_suffix``) that infer as a whole
    number are read as 64-bit, since ids are 64-bit even when the sampled
    values would fit in 32 bits.
    """
    options = _COMMON | {"multiLine": True, "mode": "FAILFAST", "preferDate": True}
    declared = {f.name: f.dataType for f in known or []}

    def settled(field: T.StructField) -> T.DataType:
        small_id = field.name.endswith(id_suffix) and isinstance(field.dataType, (T.IntegerType, T.ShortType, T.ByteType))
        return declared.get(field.name, T.LongType() if small_id else field.dataType)

    inferred = spark.read.options(**options).option("inferSchema", True).csv(path).schema
    # The text is read again with the types settled, so digits that are text stay as written.
    return spark.read.schema(T.StructType([T.StructField(f.name, settled(f)) for f in inferred])).options(**options).csv(path)


def write_parquet(df: DataFrame, path: str, order: Sequence[Column] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, replacing the target; with ``order``, a report becomes one sorted file."""
    out = df if order is None else one_sorted_file(df, order)
    out.write.mode(mode).parquet(path)
