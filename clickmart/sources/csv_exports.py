"""Lossless CSV exports for external tools.

Values are quoted and null is written as an unquoted NULL, so long ids remain strings, and neither
an empty string nor the string 'NULL' is mistaken for null. Spark's CSV writer supports only full or
minimal quoting, and its reader can't distinguish quoted from unquoted values, so records are
serialised manually as text.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)
from pyspark.sql.types import StructType

from clickmart.operators.csv_records import CSV_FIELD_PATTERN
from clickmart.sources.files import fill_empty_files

NULL = "NULL"

RECORDS_PER_FILE = 250_000
"""Keeps each file small enough for a spreadsheet, and for `read_records` to load whole."""

# A record ends at the first newline outside quotes.
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\n]++)++'
_IDS_PER_TASK = 2**33


def _format_field(name: str, quoted: bool) -> Column:
    text = col(name).cast("string")
    if quoted:
        quote = lit('"')
        text = concat(quote, replace(text, quote, lit('""')), quote)
    return coalesce(text, lit(NULL))


def export_csv(
    df: DataFrame, target: str, name: str, bare: Collection[str] = ()
) -> str:
    """Write `df` as CSV to `<target>/<name>`, overwriting any previous export.

    Files are UTF-8, each has a header, and their names sort in row order. The columns in `bare`
    are not quoted. Returns the output directory.
    """
    path = f"{target}/{name}"
    header = ",".join(f'"{column}"' for column in df.columns) + "\n"
    record = concat_ws(
        ",", *[_format_field(column, column not in bare) for column in df.columns]
    )
    is_first_in_file = (
        monotonically_increasing_id() % _IDS_PER_TASK % RECORDS_PER_FILE == 0
    )
    lines = df.select(concat(when(is_first_in_file, header).otherwise(""), record))
    lines.write.mode("overwrite").option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        path
    )
    # Spark's first task writes a file even when it has no rows.
    fill_empty_files(df.sparkSession, f"{path}/part-00000*", header)
    return path


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each `record` of an export as raw text, skipping headers. Values may span lines."""
    files = spark.read.text(path, wholetext=True)
    records = regexp_extract_all("value", lit(_RECORD_PATTERN), 0)
    indexed_records = files.select(posexplode(records).alias("position", "record"))
    return indexed_records.filter(col("position") > 0).select("record")


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse a CSV export back into a DataFrame with the given `schema`."""

    def parse_field(field: Column) -> Column:
        unquoted = regexp_replace(field, r'\A"|"\z', "")
        return when(field != NULL, replace(unquoted, lit('""'), lit('"')))

    fields = regexp_extract_all(
        concat("record", lit(",")), lit(f"({CSV_FIELD_PATTERN}),"), 1
    )
    parsed = read_records(spark, path).select(
        transform(fields, parse_field).alias("values")
    )
    typed_cols = [
        get("values", i).cast(field.dataType) for i, field in enumerate(schema)
    ]
    return parsed.select(*typed_cols).toDF(*schema.names)
