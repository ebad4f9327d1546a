"""Spark catalog tables and views. Each is tagged with its data folder, and only tagged entries are replaced."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from tallydesk.functions.expressions import quoted

FOLDER_PROPERTY = "tallydesk.folder"


@dataclass(frozen=True)
class QualifiedName:
    """A table or view name with its namespace."""

    spark: SparkSession
    name: str

    def shown_folder(self) -> str | None:
        """Return the entry's folder property, or None if the entry is missing or was not created by this library."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        property_rows = (
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name}")
            .where(f"key = '{FOLDER_PROPERTY}'")
            .collect()
        )
        return bytes.fromhex(property_rows[0].value).decode() if property_rows else None

    def require_replaceable(self) -> None:
        if self.spark.catalog.tableExists(self.name) and not self.shown_folder():
            raise FileExistsError(
                f"{self.name} exists and was not made by this library; choose another prefix"
            )

    def is_view(self) -> bool:
        return self.spark.catalog.getTable(self.name).tableType == "VIEW"

    def define_view(
        self, query: str, folder: str, fields: Sequence[StructField] = ()
    ) -> None:
        """Create or replace a view in a single statement, copying column comments from ``fields`` if given."""
        self.require_replaceable()
        columns = (
            f"({', '.join(f'{field.name}{_comment_clause(field)}' for field in fields)})"
            if fields
            else ""
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} {columns} {_encode_folder(folder)} AS {query}"
        )

    def view_files(
        self, locations: Sequence[str], schema: StructType, folder: str
    ) -> None:
        """Create or replace a view over Parquet folders."""
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        queries = (
            f"SELECT {', '.join(schema.names)} FROM parquet.`{path.replace('`', '``')}`"
            for path in locations
        )
        self.define_view(
            " UNION ALL ".join(queries) or f"SELECT {null_columns} LIMIT 0",
            folder,
            schema.fields,
        )

    def point_table(
        self, location: str, schema: StructType, folder: str, comment: str | None = None
    ) -> None:
        """Point an external table at a Parquet folder, altering it in place if its schema is unchanged."""
        if current_folder := self.shown_folder():
            if (
                self.spark.table(self.name).schema.simpleString()
                == schema.simpleString()
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {quoted(location)}"
                )
                if current_folder != folder:
                    self.spark.sql(
                        f"ALTER TABLE {self.name} SET {_encode_folder(folder)}"
                    )
                return
            # Dropping an external table removes only the catalog entry, not the data files.
            self.spark.sql(f"DROP TABLE {self.name}")
        self.require_replaceable()
        columns = ", ".join(
            f"{field.name} {field.dataType.simpleString()}{_comment_clause(field)}"
            for field in schema
        )
        table_clauses = f"LOCATION {quoted(location)} COMMENT {quoted(comment or '')} {_encode_folder(folder)}"
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns}) USING parquet {table_clauses}"
        )


def _encode_folder(folder: str) -> str:
    """Build the TBLPROPERTIES clause. The folder is hex-encoded because Spark redacts values with words like "token"."""
    return f"TBLPROPERTIES ('{FOLDER_PROPERTY}' = '{folder.encode().hex()}')"


def _comment_clause(field: StructField) -> str:
    return (
        f" COMMENT {quoted(field.metadata['comment'])}"
        if "comment" in field.metadata
        else ""
    )
