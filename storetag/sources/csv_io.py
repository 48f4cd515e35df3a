"""CSV files that round-trip text exactly.

Spark's CSV defaults lose information: the writer trims spaces, and the reader turns
both an empty field and a quoted empty string into NULL. These helpers write with
trimming off and doubled quotes, and read with a NULL marker that cannot occur in
text (U+0000), so NULL and '' stay distinct, and select columns by header name,
never by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_NULL_MARKER = "\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", max_rows_per_file: int | None = None,
              quote_all: bool = False) -> None:
    """Write UTF-8 CSV with a header; quotes doubled, spaces kept, timestamps at microsecond precision.

    ``quote_all`` quotes every field, so a reader that skips spaces after a delimiter
    still keeps leading spaces of the values; NULL is then written as the marker U+0000,
    since a quoted empty field already stands for ''.
    """
    w = (df.write.mode(mode).option("header", True).option("escape", '"').option("encoding", "UTF-8")
         .option("quoteAll", quote_all).option("nullValue", _NULL_MARKER if quote_all else "")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampFormat", TIMESTAMP_FORMAT))
    if max_rows_per_file:
        w = w.option("maxRecordsPerFile", max_rows_per_file)
    w.csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                  skip_leading_spaces: bool = False) -> DataFrame:
    """Read every part file of a CSV folder with all fields as text, choosing columns by header name."""
    df = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
          .option("encoding", "UTF-8").option("inferSchema", False).option("nullValue", _NULL_MARKER)
          .option("ignoreLeadingWhiteSpace", skip_leading_spaces).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    if columns is None:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def to_int_lenient(c: str):
    """Text to INT through a decimal reading: '1', '1.0' and ' 1' give 1; non-numbers give NULL."""
    return F.col(c).try_cast("double").try_cast("int")


def to_timestamp_exact(c: str):
    return F.to_timestamp(F.col(c), TIMESTAMP_FORMAT)
