"""Access to the tables in a data directory, each stored as a file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filingwake.session import apply_defaults
from filingwake.sources import files
from filingwake.sources.folder import FOLDER_FEEDS
from filingwake.sources.schemas import SCHEMAS
from filingwake.sources.table import UPDATES, Table, file_batch_id

# Key columns of the tables written by the loaders.
TABLE_KEYS = {
    "daily_quotes": ("ticker", "quote_date"),
    "companies": ("ticker",),
    "reports": ("ticker", "report_type", "publication_date", "report_date"),
}
_LAYOUTS = {
    "daily_quotes": {
        "dated_by": "quote_date",
        "row_id": "quote_id",
        "clustered_by": "ticker",
    },
    "reports": {
        "dated_by": "publication_date",
        "row_id": "report_id",
        "clustered_by": "ticker",
        "bucketed_by": "report_id",
    },
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def open_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Open table `name` with its declared schema, applying split and batch sizes suited to large text rows."""
    apply_defaults(spark)
    return Table(
        spark,
        table_path(data_dir, name),
        SCHEMAS[name],
        TABLE_KEYS.get(name, ()),
        **_LAYOUTS.get(name, {}),
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read a table's current rows; see `Table.read`. A missing `optional` table is read as empty."""
    table = open_table(spark, data_dir, name)
    return table.read_or_empty() if optional else table.read()


def read_stop_words(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Read the `word` column of a stop word list: 'prose' for text cleaning, 'model' for classifier features."""
    return (
        read_table(spark, data_dir, "stop_words")
        .where(col("list_name") == list_name)
        .select("word")
    )


def read_folder_feed(spark: SparkSession, files_dir: str, name: str) -> DataFrame:
    """Read the files under `files_dir` with the schema of the raw feed `name`."""
    apply_defaults(spark)
    return FOLDER_FEEDS[name].read(spark, files_dir)


def read_feed(
    spark: SparkSession, data_dir: str, name: str, files_dir: str | None = None
) -> DataFrame:
    """Read a raw feed from `files_dir` if given, otherwise from its table."""
    return (
        read_folder_feed(spark, files_dir, name)
        if files_dir
        else read_table(spark, data_dir, name)
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream.

    Tables written by the loaders also emit their updates, with the update's batch ID in `revision`.
    An update can arrive before the corresponding insert.
    """
    apply_defaults(spark)
    # By default a file stream skips files that are a week older than the newest it has seen.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFileAge="36500d", recursiveFileLookup=True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path has to be a directory, while a glob can also match a single file.
    inserts = reader.parquet(table_path(data_dir, f"{{{name}}}"))
    if name not in TABLE_KEYS:
        return inserts
    revision = file_batch_id().alias("revision")
    updates = reader.parquet(f"{table_path(data_dir, name)}{UPDATES}/batch=*").select(
        "*", revision
    )
    return inserts.unionByName(updates, allowMissingColumns=True)


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each known table in `data_dir` as a temporary view of the same name."""
    for name in SCHEMAS:
        if files.exists(spark, table_path(data_dir, name)):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
