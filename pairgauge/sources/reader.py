"""Batch and streaming readers for input tables in any format that Spark supports."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pairgauge.sources import files
from pairgauge.sources.schemas import DEED_PAIRS, Table
from pairgauge.sources.tables import SnapshotTable

PAIR_VIEW = "analysis"

# Formats with no embedded schema are parsed with the declared schema. These options make
# malformed values and mismatched headers raise an error instead of producing nulls.
TEXT_FORMAT_OPTIONS = {
    "csv": {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


@dataclass(frozen=True)
class Source:
    """Location, format and reader options for the input tables.

    If ``folder`` is set, each table is the file or directory ``<folder>/<table>.<format>``.
    Connectors that identify tables by option need no folder: ``{table}`` in an option value is
    replaced with the table name. ``locations`` overrides the path of individual tables. An override
    may point to a table in a store, so that one job can read another's output.
    """

    folder: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    locations: Mapping[str, str] = field(default_factory=dict)

    def path_of(self, table: Table) -> str | None:
        default_path = (
            self.folder and f"{self.folder.rstrip('/')}/{table.name}.{self.format}"
        )
        return self.locations.get(table.name, default_path)

    def options_of(self, table: Table) -> dict[str, str]:
        options = {**TEXT_FORMAT_OPTIONS.get(self.format, {}), **self.options}
        return {
            key: str(value).replace("{table}", table.name)
            for key, value in options.items()
        }


# A job's input: either a Source or the path to a folder of Parquet tables.
SourceLike = Source | str


def _to_source(data: SourceLike) -> Source:
    return data if isinstance(data, Source) else Source(str(data))


def validate_schema(actual_schema: StructType, table: Table) -> None:
    """Raise ``SchemaError`` listing any missing or mistyped columns. Extra columns are allowed."""
    actual_types = {
        column.name: column.dataType.simpleString() for column in actual_schema
    }
    errors = []
    for column in table.schema:
        expected_type = column.dataType.simpleString()
        if column.name not in actual_types:
            errors.append(f"{column.name} is absent")
        elif actual_types[column.name] != expected_type:
            errors.append(
                f"{column.name} is {actual_types[column.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"Table {table.name} breaks its schema: {'; '.join(errors)}.")


def _load(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    path = source.path_of(table)
    if table.name in source.locations and (
        live_folders := SnapshotTable(spark, path).live_folders()
    ):
        if len(live_folders) > 1:
            raise ValueError(
                f"{path} has unmerged batches; take it from the job that keeps it."
            )
        return spark.read.parquet(*live_folders)
    reader = spark.read.format(source.format).options(**source.options_of(table))
    if source.format in TEXT_FORMAT_OPTIONS:
        reader = reader.schema(table.all_columns)
    return reader.load(path)


def read_table(spark: SparkSession, data: SourceLike, table: Table) -> DataFrame:
    """Read a table and validate it against its declared schema.

    Applying the schema to a self-describing format would silently fill a missing column with
    nulls, so the table's actual schema is read and compared instead.
    """
    df = _load(spark, _to_source(data), table)
    validate_schema(df.schema, table)
    missing_optional = [
        column for column in table.optional if column.name not in df.columns
    ]
    return df.withColumns(
        {column.name: lit(None).cast(column.dataType) for column in missing_optional}
    )


def read_stream(spark: SparkSession, data: SourceLike, table: Table) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    Files that exist at startup are validated against the schema. The source may start out empty.
    """
    try:
        read_table(spark, data, table)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    source = _to_source(data)
    path = source.path_of(table)
    if path and files.is_file(spark, path):
        # File streams require a directory or a glob, so convert a single file's path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.format(source.format).options(**source.options_of(table))
    return reader.schema(table.schema).load(path)


def register_pair_view(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Register the pair table as the ``analysis`` temporary view and return the view."""
    read_table(spark, data, DEED_PAIRS).createOrReplaceTempView(PAIR_VIEW)
    return spark.table(PAIR_VIEW)
