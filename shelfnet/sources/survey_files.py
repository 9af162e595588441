"""Loads yearly outlet survey files that landed line by line.

The files differ from year to year in the order and choice of columns, and
some hold text that was decoded in the wrong way. The survey year is part of
the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfnet.functions.parse import clean_text, parse_number
from shelfnet.functions.text import repaired_text
from shelfnet.operators.rows import latest_rows
from shelfnet.plans.base import OUTLET_KEY
from shelfnet.session import written
from shelfnet.sources.tables import table_path

#: The year is the first group.
OUTLET_FILE = r"^outlets_(\d{4})_.*\.csv$"
#: A comma and the field after it, which is in double quotes or doesn't start with one.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|(?!")[^,]*+)'
TEXT_COLUMNS = ("LIBNAME", "ADDRESS", "CITY", "STABR", "ZIP", "C_OUT_TY")
NUMBER_COLUMNS = ("LATITUDE", "LONGITUD", "SQ_FEET", "GEOSCORE")


def split_fields(line: Column) -> Column:
    """Fields of a comma-separated line, without their quotes; null if a quote stays open."""
    line = F.concat(F.lit(","), F.rtrim(line, F.lit("\r")))
    whole = F.array_join(F.regexp_extract_all(line, F.lit(FIELD), F.lit(0)), "") == line

    def unquoted(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.when(whole, F.transform(F.regexp_extract_all(line, F.lit(FIELD), F.lit(1)), unquoted))


def survey_lines(landed: DataFrame) -> DataFrame:
    """Typed outlet rows of all survey files, with ``file_name``, ``line_number``, ``line`` and ``rejected``.

    ``landed`` has a row a line. The first line of a file names its columns;
    a column that it lacks is null. ``rejected`` says why a line can't be
    used: an open quote, another number of fields than the header has, or no
    usable outlet key. Other files are ignored.
    """
    lines = landed.select("file_name", "line_number", "line").filter(F.col("file_name").rlike(OUTLET_FILE))
    headers = lines.groupBy("file_name").agg(F.min("line_number").alias("_first"), F.min_by("line", "line_number").alias("_header"))
    names = F.transform(split_fields(F.col("_header")), lambda name: F.btrim(repaired_text(name), F.lit(" \t\ufeff")))
    headers = headers.select("file_name", "_first", names.alias("_names"))
    rows = lines.join(headers, "file_name").filter(F.col("line_number") > F.col("_first"))
    rows = rows.withColumn("_fields", split_fields(F.col("line")))

    def field(name: str) -> Column:
        return clean_text(repaired_text(F.get("_fields", F.array_position("_names", F.lit(name)) - 1)))

    number = field("FSCS_SEQ")
    rows = rows.select(
        field("FSCSKEY").alias("FSCSKEY"),
        F.when(number.rlike(r"^[+-]?\d+$"), number.try_cast("int")).alias("FSCS_SEQ"),
        F.regexp_extract("file_name", OUTLET_FILE, 1).cast("int").alias("PLS_YEAR"),
        *[field(c).alias(c) for c in TEXT_COLUMNS],
        *[parse_number(field(c)).alias(c) for c in NUMBER_COLUMNS],
        parse_number(field("STATSTRU")).try_cast("int").alias("STATSTRU"),
        "file_name", "line_number", "line",
        F.when(F.col("_fields").isNull(), "open quote")
        .when(F.size("_fields") != F.size("_names"), "number of fields").alias("_form"),
    )
    keyless = F.when(F.col("FSCSKEY").isNull() | F.col("FSCS_SEQ").isNull(), "no outlet key")
    return rows.withColumn("rejected", F.coalesce("_form", keyless)).drop("_form")


def survey_outlets(lines: DataFrame) -> DataFrame:
    """One row per outlet and year of ``survey_lines``: the last usable line of the last file."""
    used = lines.filter("rejected is null").drop("line", "rejected")
    rows = latest_rows(used, [*OUTLET_KEY, "PLS_YEAR"], ["file_name", "line_number"])
    return rows.select(
        *OUTLET_KEY, "PLS_YEAR", *TEXT_COLUMNS, *NUMBER_COLUMNS, "STATSTRU"
    )


def load_survey_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed survey files into a table with a folder per year; unusable lines are written beside it."""
    lines = survey_lines(spark.read.parquet(table_path(folder, "landed_lines")))
    rejected = lines.filter("rejected is not null").select("file_name", "line_number", "line", "rejected")
    written(spark, rejected, "rejected-survey-lines")
    return written(spark, survey_outlets(lines), "survey-outlets", partition_by="PLS_YEAR")
