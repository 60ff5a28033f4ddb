"""The news table and the dead-letter table for rejected files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from broadsheet.functions.text import fingerprint
from broadsheet.functions.times import utc_now
from broadsheet.operators.ranking import number_rows
from broadsheet.session import materialize
from broadsheet.sources.inputs import SCHEMAS, TEXT_FIELDS
from broadsheet.sources.tables import KeyedTable, Table

_SOURCE_FILE_SCHEMA = "file_name string, line_count bigint, input_chars bigint"


class NewsTable(Table):
    """The news table. Each row records its source file, if any.

    The table therefore doubles as the log of loaded files, so load state stays consistent with
    the data no matter where a job is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"{SCHEMAS['news']}, {_SOURCE_FILE_SCHEMA}")
        self._last_id_by_version = {0: 0}

    def adopt(self, news: DataFrame) -> None:
        """Append rows that already have ids, such as rows migrated from a legacy system."""
        missing_cols = [name for name in self.columns if name not in news.columns]
        self.append(news.withColumns(dict.fromkeys(missing_cols, lit(None))))

    def add(self, articles: DataFrame) -> None:
        """Append materialized articles with new ids; `collected_at` defaults to the current time.

        Existing ids are scanned only if another writer made the latest change to the table.
        """
        if "collected_at" not in articles.columns:
            articles = articles.withColumn("collected_at", utc_now())
        last_id = self._last_id_by_version.get(self.version())
        if last_id is None:
            last_id = self.read().selectExpr("greatest(max(id), 0)").first()[0]
        common_cols = [name for name in self.columns if name in articles.columns]
        self.adopt(number_rows(articles.select(*common_cols), "id", first=last_id + 1))
        self._last_id_by_version = {self.version(): last_id + articles.count()}

    def add_missing(self, articles: DataFrame) -> None:
        """Deduplicate articles on their four text fields and insert those not yet in the table.

        Existing rows are compared by 32-byte fingerprint, so their text is never shuffled.
        """
        existing_hashes = (
            self.read().select(fingerprint(*TEXT_FIELDS).alias("_print")).distinct()
        )
        incoming = articles.withColumn(
            "_print", fingerprint(*TEXT_FIELDS)
        ).dropDuplicates(["_print"])
        self.add(materialize(incoming.join(existing_hashes, "_print", "anti")))

    def loaded_files(self) -> DataFrame:
        """Return the rows that were loaded from a file."""
        return self.read().filter("file_name IS NOT NULL")

    def distinct_articles(self) -> DataFrame:
        """Count `stored_rows` per distinct article; `added` is true if all came from files."""
        all_from_files = expr("bool_and(file_name IS NOT NULL) AS added")
        return (
            self.read()
            .groupBy(*TEXT_FIELDS)
            .agg(count("*").alias("stored_rows"), all_from_files)
        )


class RejectedFiles(KeyedTable):
    """Dead-letter table holding each file's latest rejection reason and raw model reply."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"{_SOURCE_FILE_SCHEMA}, reason string, raw_reply string, rejected_at timestamp_ntz,"
            " resolved_at timestamp_ntz"
        )
        super().__init__(spark, path, schema, key=["file_name"])

    def record(self, rejected: DataFrame) -> None:
        """Upsert the rejected files with the current timestamp, replacing any earlier entries."""
        self.upsert(
            rejected.withColumns({"rejected_at": utc_now(), "resolved_at": lit(None)})
        )

    def resolve(self, loaded: DataFrame) -> None:
        """Set `resolved_at` to the current time on any unresolved entries for these files."""
        if self.exists():
            entries = self.matching(loaded.select("file_name")).filter(
                "resolved_at IS NULL"
            )
            if not entries.isEmpty():
                self.upsert(entries.withColumn("resolved_at", utc_now()))

    def unresolved(self) -> DataFrame:
        """Return the entries for files that have not been loaded since they were rejected."""
        return self.read().filter("resolved_at IS NULL")
