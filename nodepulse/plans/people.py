"""Lead cleansing and customer-number reconciliation of review files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nodepulse.functions.scalars import strict_whole_number
from nodepulse.operators.aggregates import value_counts
from nodepulse.operators.filters import blank_to_null
from nodepulse.schemas import INPUT_SCHEMAS, LEAD_DIGIT_COLUMNS
from nodepulse.sources.files import MALFORMED

MISSING_TEXT = "SIN INFORMACION"


def clean_leads(leads: DataFrame, digit_columns=LEAD_DIGIT_COLUMNS) -> DataFrame:
    """Blank text becomes NULL; digit-text columns become longs with 0 for missing.

    A digit-text value that is not a whole number makes the job fail when it
    runs, so nothing partial is written.
    """
    cleaned = blank_to_null(leads)
    return cleaned.withColumns(
        {c: F.coalesce(strict_whole_number(F.col(c)), F.lit(0).cast("long")) for c in digit_columns}
    )


def fill_text(df: DataFrame, value: str) -> DataFrame:
    """Every NULL string cell becomes ``value``."""
    return df.withColumns(
        {f.name: F.coalesce(F.col(f.name), F.lit(value)) for f in df.schema.fields if isinstance(f.dataType, StringType)}
    )


def reconcile(records: DataFrame, master: DataFrame, key: str = "bp", master_key: str = "customer_number") -> DataFrame:
    """Each file row flagged ``revision = 'SI'`` per matching master row, else once with NULL.

    Exact string equality; repeated master numbers multiply the file row.
    """
    filled = fill_text(records, MISSING_TEXT)
    keys = master.select(F.col(master_key).alias("customer_number"), F.lit("SI").alias("revision"))
    joined = filled.join(keys, filled[key] == keys["customer_number"], "left")
    return joined.select(*filled.columns, "revision", "customer_number")


def revision_counts(reconciled: DataFrame) -> DataFrame:
    """How many rows carry each non-NULL revision value."""
    return value_counts(reconciled, "revision", "rows")


def checked_reviews(records: DataFrame) -> DataFrame:
    """Review records with ``amount`` and ``review_date`` typed, empty text as NULL, and a ``reason`` where one is rejected.

    An amount is a decimal number and a date a real one written ``yyyy-MM-dd``,
    with nothing around them.  Other text is kept exactly.
    """
    texts = [c for c in records.columns if c != MALFORMED]
    rows = records.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in texts], MALFORMED)
    amount, date = F.col("amount"), F.col("review_date")
    typed_date = F.when(date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), date.try_cast("date"))
    reason = (
        F.when(F.col(MALFORMED).isNotNull(), "wrong number of fields")
        .when(amount.isNotNull() & ~amount.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), "amount is not a number")
        .when(date.isNotNull() & typed_date.isNull(), "review_date is not a date")
    )
    return rows.withColumn("reason", reason).withColumn("typed_date", typed_date)


def accepted_reviews(checked: DataFrame, master: DataFrame) -> DataFrame:
    """The accepted records, with ``in_master`` where the customer number is in the master list exactly as written."""
    rows = checked.where("reason is null").withColumns({"amount": F.col("amount").cast("double"), "review_date": F.col("typed_date")})
    keys = master.select(F.col("customer_number").alias("_number")).distinct()
    joined = rows.join(keys, F.col("bp") == F.col("_number"), "left")
    return joined.select(*INPUT_SCHEMAS["bp_records"].fieldNames(), F.col("_number").isNotNull().alias("in_master"))


def rejected_reviews(checked: DataFrame) -> DataFrame:
    """The rejected records as they were read, with the reason."""
    return checked.where("reason is not null").select(*INPUT_SCHEMAS["bp_records"].fieldNames(), F.col(MALFORMED).alias("record"), "reason")
