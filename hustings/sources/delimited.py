"""CSV I/O: read the manually maintained ``;``-delimited lists and write exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.operators.ordering import with_row_number, with_exclusive_prefix_sum
from hustings.sources.commits import CommitLog
from hustings.sources.schemas import Schema, to_ddl

# Corrupt record column: the raw text of a line with the wrong field count or an unparsable number.
MALFORMED_LINE = "malformed_line"

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches a line of complete fields followed by a field with an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"(?:[^"]|"")*+"|(?!"))[^;]*+;)*+"(?:[^"]|"")*+\z'


def read_list(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a ``;``-delimited file by column position, skipping the header and any byte order mark.

    Adds an ``id`` column with the 1-based row number, which the other lists use as a foreign key
    to a person. File splits are read in parallel. Quoted fields may contain line breaks, which
    are normalized to line feeds.
    """
    fields = {name: data_type for name, data_type in schema.items() if name != "id"}
    ddl = to_ddl(fields | {MALFORMED_LINE: "string"})
    options = _CSV_OPTIONS | {"sep": ";", "columnNameOfCorruptRecord": MALFORMED_LINE}
    lines = spark.read.text(path)
    if lines.filter(F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN)).isEmpty():
        df = (
            spark.read.options(**options)
            .csv(path, ddl)
            .withColumn("_place", _scan_position())
        )
    else:
        parsed = F.from_csv(
            "value", ddl, {name: str(value) for name, value in options.items()}
        )
        df = (
            _assemble_multiline_rows(lines)
            .select(parsed.alias("row"), "_place")
            .select("row.*", "_place")
        )
    return with_row_number(df, ["_place"], "id").select("id", *fields, MALFORMED_LINE)


def _scan_position() -> Column:
    """Return a sort key that restores the original file order of scanned rows."""
    return F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )


def _assemble_multiline_rows(lines: DataFrame) -> DataFrame:
    """Return the text of each row after the header, merging lines that a quoted field spans.

    Spark reads a multiline CSV file in a single task, because a split cannot tell whether it
    starts inside quotes. However, each line either resets the quote state to a known value,
    toggles it, or leaves it unchanged. Running counts of the resets and toggles therefore
    determine the state of every line.
    """

    def with_preceding_count(
        rows: DataFrame, output_col: str, condition: str
    ) -> DataFrame:
        flagged_df = rows.withColumn("mark", F.expr(condition).cast("int"))
        return with_exclusive_prefix_sum(
            flagged_df, ["file"], F.col("_place"), "mark", output_col
        )

    lines = lines.select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        _scan_position().alias("_place"),
        F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN).alias("opens"),
        F.concat(F.lit('"'), "value")
        .rlike(_UNCLOSED_QUOTE_PATTERN)
        .alias("stays_open"),
    )
    lines = with_preceding_count(lines, "flips", "opens AND NOT stays_open")
    lines = with_preceding_count(lines, "stretch", "opens = stays_open")
    state_resets = lines.filter("opens = stays_open").selectExpr(
        "file", "stretch + 1 AS stretch", "flips + int(opens) AS parity"
    )
    lines = (
        skew_join(lines, state_resets, ["file", "stretch"], "left", ["_place"])
        .withColumn("inside", F.expr("(flips + coalesce(parity, 0)) % 2 = 1"))
        .filter("inside OR trim(value) != ''")
    )
    lines = with_preceding_count(
        lines, "row", "NOT IF(inside, stays_open, opens)"
    ).filter("row > 0")
    row_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("_place", "value")))["value"], "\n"
    )
    return lines.groupBy("file", "row").agg(
        F.min("_place").alias("_place"), row_text.alias("value")
    )


class CsvExport:
    """A set of UTF-8 CSV files, each with a header. Each export replaces the previous one.

    External tools can find the current files in the last subfolder that contains ``_SUCCESS``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: Schema, separator: str
    ):
        self._spark = spark
        self._commits = CommitLog(spark, folder)
        self._schema = schema
        self._dialect = _CSV_OPTIONS | {"sep": separator, "lineSep": "\n"}

    def exists(self) -> bool:
        return self._commits.exist()

    def replace(self, rows: DataFrame) -> None:
        part = self._commits.new_part()
        rows.selectExpr(*self._schema).write.options(**self._dialect).csv(
            self._commits.path(part)
        )
        self._commits.publish(part=part)

    def read(self) -> DataFrame:
        """Read the current export, failing on a header mismatch or a malformed row."""
        return self._spark.read.options(**self._dialect).csv(
            self._commits.path(self._commits.latest()["part"]),
            to_ddl(self._schema),
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
