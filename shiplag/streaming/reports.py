"""Reports that are updated incrementally from streaming input.

Running aggregates are kept in Spark's state store. After each micro-batch, only the report rows that
changed are upserted into the output table.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.streaming import StreamingQuery

from shiplag.functions.columns import DUPLICATE_COUNT, nan_to_null, record_columns
from shiplag.functions.temporal import EXACT_TIME_FORMAT
from shiplag.operators.monitoring import log_status
from shiplag.operators.quality import violation_counts, evaluate_quality_rules
from shiplag.schemas import BATCH_NO, HISTORY_LOG, ORDER_FEED
from shiplag.settings import QualityRules
from shiplag.sources.upserts import UpsertTable
from shiplag.streaming.inbox import FileStreamSource


def quality_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the sink of `stream_quality_reports`. Batches only grow, so the highest row count is the latest."""
    return UpsertTable(spark, path, keys=[BATCH_NO], arrival=["row_count"])


def stream_quality_reports(
    spark: SparkSession,
    inbox: FileStreamSource,
    path: str,
    rules: QualityRules = QualityRules(),
) -> StreamingQuery:
    """Maintain a quality report per batch, regardless of how its rows are split across input files.

    Duplicates are detected across files by SHA-256 digest, so the state store holds 32 bytes per distinct
    record instead of the full record.
    """
    df = nan_to_null(inbox.read(spark, ORDER_FEED))
    columns = record_columns(df)
    # Adding zero normalises -0.0 to 0.0; the two are equal but serialise differently.
    normalised_df = df.withColumns(
        {name: F.col(name) + 0.0 for name in record_columns(df, of_type=DoubleType)}
    )
    digest = F.unhex(
        F.sha2(
            F.to_json(F.struct(*columns), {"timestampNTZFormat": EXACT_TIME_FORMAT}),
            256,
        )
    )
    distinct_df = normalised_df.select(
        BATCH_NO, digest.alias("_digest")
    ).dropDuplicates()

    events_df = df.withColumn(DUPLICATE_COUNT, F.lit(1)).unionByName(
        distinct_df, allowMissingColumns=True
    )
    counts_df = events_df.groupBy(BATCH_NO).agg(
        F.count("_digest").alias("distinct_rows"), *violation_counts(df, columns, rules)
    )
    report_df = evaluate_quality_rules(counts_df, columns, rules, [BATCH_NO])
    return inbox.upsert(report_df, quality_table(spark, path))


def status_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the sink of `stream_log_status`. Logs are append-only, so the highest record count is the latest."""
    return UpsertTable(
        spark, path, keys=["deployment", "log_name"], arrival=["record_count"]
    )


def stream_log_status(
    spark: SparkSession, inbox: FileStreamSource, path: str
) -> StreamingQuery:
    """Maintain each log's record count and latest record, even if lines arrive out of order."""
    return inbox.upsert(
        log_status(inbox.read(spark, HISTORY_LOG)), status_table(spark, path)
    )
