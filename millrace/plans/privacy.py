"""Plans that de-identify accounts, card files and documents."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.privacy import PiiInspector, keep, mask, redact, tokenize
from millrace.jobs import privacy
from millrace.plans.workspace import Workspace

# Tokens are deterministic across runs only if this Spark config is set.
TOKEN_SECRET_SETTING = "spark.millrace.tokenSecret"


def _token_secret(spark: SparkSession) -> bytes:
    return (spark.conf.get(TOKEN_SECRET_SETTING, None) or secrets.token_hex()).encode()


def deidentify_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-identify accounts for analytics: mask names, tokenize emails and scan notes for PII."""
    work = Workspace(spark, data_dir)
    table = work.table("accounts")
    rules = {
        "account_id": keep,
        "holder": mask(),
        "email": tokenize(_token_secret(spark)),
        "balance": keep,
        "notes": PiiInspector(),
    }
    privacy.deidentify_table(spark, work.input_path("accounts"), rules, table)
    return table.read(spark)


def deidentify_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load card files, masking names, tokenizing card numbers and redacting expiry dates."""
    work = Workspace(spark, data_dir)
    target = work.dataset("cards")
    rules = [mask(), tokenize(_token_secret(spark), digits_only=True), redact(), keep]
    privacy.deidentify_csv_stream(
        spark, work.text_files("cards"), rules, target, work.table("report"), work.run()
    )
    return work.all_tables(
        target,
        "file_path string, line_no long, table_name string, "
        "holder string, card_token string, expiry string, credit_limit string",
        lambda name, df: df.select(
            *privacy.LINEAGE_COLUMNS, F.lit(name), *df.columns[-len(rules) :]
        ),
    )


def deidentify_by_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents, redacting sensitive addresses, numbers and credentials in the text."""
    work = Workspace(spark, data_dir)
    table = work.table("documents")
    privacy.deidentify_by_inspection(
        spark, work.input("documents").select("doc_id", "text"), ["text"], table
    )
    return table.read(spark).select(
        "doc_id",
        "text",
        F.size("text_findings").alias("finding_count"),
        F.col("text_findings").alias("finding_kinds"),
    )
