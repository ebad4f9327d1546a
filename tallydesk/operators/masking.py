"""Tag and mask personally identifiable information (PII).

Tags are stored in column metadata, which survives renames and writes. SQL views can carry only the column
comment, and external tables have no tags, so PII is also detected by comment and by known column names.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk import settings

PII_METADATA = {
    "pii": True,
    "sensitivity": "high",
    "comment": "Personal data: mask before sharing.",
}
PII_COLUMNS = ("email", "customer_email")

log = logging.getLogger(__name__)


def mark_personal(rows: DataFrame, column: str) -> DataFrame:
    """Tag a column as highly sensitive PII."""
    return rows.withMetadata(column, PII_METADATA)


def get_pii_columns(rows: DataFrame) -> list[str]:
    """Return the names of the columns that contain PII."""
    return [
        field.name
        for field in rows.schema
        if field.metadata.get("pii")
        or field.metadata.get("comment") == PII_METADATA["comment"]
        or field.name.lower() in PII_COLUMNS
    ]


def mask_pii(rows: DataFrame) -> DataFrame:
    """Replace every PII column ``x`` with ``x_token``, a hash that can still be joined and counted.

    Values are trimmed and lowercased before hashing, and nulls are preserved. The secret appears in
    query plans, so event logs need the same protection as the data.
    """
    secret = settings.get_masking_secret(rows.sparkSession)
    pii_columns = get_pii_columns(rows)
    if pii_columns and not secret:
        log.warning(
            "%s is not set, so a guessed address can be tested against its token",
            settings.MASKING_SECRET_CONF,
        )

    def hash_column(column: str) -> Column:
        return F.sha2(F.concat(F.lower(F.trim(column)), F.lit(secret)), 256).alias(
            f"{column}_token"
        )

    return rows.select(
        *(
            hash_column(column) if column in pii_columns else column
            for column in rows.columns
        )
    )
