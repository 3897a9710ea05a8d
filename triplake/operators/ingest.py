"""Landing gate and ingestion ledger as table operations.

The gate judges landed files from their Parquet footer facts (existence,
size, column names and types, row count, read error) against a column
contract; the ledger is an append-only table of attempts ordered by
``attempt_seq``. Every decision is a join or a grouped aggregate, so any
number of batches and requests is decided in one query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from triplake.operators.ranking import row_numbers
from triplake.schemas import TRIP_CONTRACT


def _sorted_unique(c: Column) -> Column:
    return F.array_sort(F.array_distinct(c))


def audit_files(footers: DataFrame, contract: Sequence[str] = TRIP_CONTRACT) -> DataFrame:
    """Pass or fail per landed file, with the first failing reason and missing and extra names.

    Names compare case-sensitively; types are ignored; extra names never fail a file.
    """
    expected = F.array(*[F.lit(c) for c in contract])
    names = F.col("column_names")
    have = F.coalesce(names, F.array().cast("array<string>"))
    missing = F.when(names.isNull(), F.array().cast("array<string>")).otherwise(
        _sorted_unique(F.array_except(expected, have))
    )
    extra = F.when(names.isNull(), F.array().cast("array<string>")).otherwise(
        _sorted_unique(F.array_except(have, expected))
    )
    reason = (
        F.when(~F.col("file_exists"), F.lit("absent"))
        .when(F.col("size_bytes") == 0, F.lit("empty"))
        .when(names.isNull() | F.col("read_error").isNotNull(), F.lit("unreadable"))
        .when(F.size(F.array_except(expected, have)) > 0, F.lit("missing columns"))
        .when(F.col("num_rows") == 0, F.lit("no rows"))
    )
    return footers.select(
        "file_path",
        F.col("batch_year").cast("int").alias("batch_year"),
        F.col("batch_month").cast("int").alias("batch_month"),
        F.when(reason.isNull(), "passed").otherwise("failed").alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("num_rows")).cast("long").alias("row_count"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
    )


def schema_drift(footers: DataFrame, contract: Sequence[str] = TRIP_CONTRACT) -> DataFrame:
    """Files and batches per (column name, stored type), exposing renames, case changes and type drift."""
    pairs = footers.filter(F.col("column_names").isNotNull()).select(
        F.explode(
            F.arrays_zip(
                F.col("column_names").alias("n"),
                F.coalesce("column_types", F.array().cast("array<string>")).alias("t"),
            )
        ).alias("p"),
        "file_path",
        (F.col("batch_year") * 100 + F.col("batch_month")).alias("_batch"),
    )
    per_file = pairs.select(
        F.col("p.n").alias("column_name"), F.col("p.t").alias("column_type"), "file_path", "_batch"
    ).distinct()
    per_batch = per_file.groupBy("column_name", "column_type", "_batch").agg(F.count(F.lit(1)).alias("_files"))
    return per_batch.groupBy("column_name", "column_type").agg(
        F.sum("_files").cast("long").alias("files"),
        F.count(F.lit(1)).alias("batches"),
        F.min("_batch").cast("int").alias("first_batch"),
        F.max("_batch").cast("int").alias("last_batch"),
    ).withColumn("in_contract", F.col("column_name").isin(list(contract)))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Run requests naming a real batch: year and month present, month 1-12."""
    return requests.filter(F.col("year").isNotNull() & F.col("month").between(1, 12))


def parse_utc(text: str | Column) -> Column:
    """ISO-8601 text with an offset (``...+00:00``) read as a UTC instant, microseconds kept."""
    c = F.col(text) if isinstance(text, str) else text
    return F.to_timestamp(c, "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")


def ledger_latest(ledger: DataFrame) -> DataFrame:
    """Per batch: the last appended attempt (highest ``attempt_seq``), its status and row count."""
    last = F.max_by(F.struct("status", "row_count"), "attempt_seq")
    return (
        ledger.groupBy("year", "month")
        .agg(F.max("attempt_seq").alias("last_attempt_seq"), last.alias("_last"))
        .select(
            "year",
            "month",
            "last_attempt_seq",
            F.col("_last.status").alias("last_status"),
            F.col("_last.row_count").alias("last_row_count"),
            (F.col("_last.status") == "success").alias("is_ingested"),
        )
    )


def ledger_history(ledger: DataFrame) -> DataFrame:
    """Every attempt in append order, numbered within its batch, with its time parsed.

    The numbering is spread over range partitions, so a batch with a great many
    attempts is not sorted in one task; the last attempt per batch comes from
    a partial-then-final aggregation.
    """
    numbered = row_numbers(ledger, ["year", "month"], ["attempt_seq"], "attempt_number")
    last = ledger.groupBy("year", "month").agg(F.max("attempt_seq").alias("_last"))
    return numbered.join(last, ["year", "month"]).select(
        "year",
        "month",
        "attempt_number",
        "attempt_seq",
        "status",
        "row_count",
        parse_utc("ingested_at").alias("ingested_at"),
        "error",
        (F.col("attempt_seq") == F.col("_last")).alias("is_last"),
    )


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Per batch: attempts, failures, successes, time range, latest status and error, flapping."""
    ts = parse_utc("ingested_at")
    failed = F.col("status") == "failed"
    # "Flapped": some success precedes some failure in append order, i.e. the
    # first success comes before the last failure.
    first_success = F.min(F.when(F.col("status") == "success", F.col("attempt_seq")))
    last_failure = F.max(F.when(failed, F.col("attempt_seq")))
    return ledger.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(failed).alias("failures"),
        F.count_if(F.col("status") == "success").alias("successes"),
        F.min(ts).alias("first_attempt_at"),
        F.max(ts).alias("last_attempt_at"),
        F.max_by("status", "attempt_seq").alias("last_status"),
        F.max_by(F.when(failed, F.col("error")), F.when(failed, F.col("attempt_seq"))).alias("last_error"),
        F.coalesce(first_success < last_failure, F.lit(False)).alias("flapped"),
    )


def pending_batches(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Requested batches whose latest attempt did not succeed or that have none."""
    wanted = valid_requests(requests).select(F.col("year").cast("int"), F.col("month").cast("int")).distinct()
    state = ledger.groupBy("year", "month").agg(
        F.max_by("status", "attempt_seq").alias("last_status"), F.count(F.lit(1)).alias("attempts")
    )
    return (
        wanted.join(state, ["year", "month"], "left")
        .filter(F.col("last_status").isNull() | (F.col("last_status") != "success"))
        .select("year", "month", "last_status", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))
    )


def batch_audit(audited: DataFrame) -> DataFrame:
    """One verdict per batch from its files' audits: success only if it has files and all pass."""
    failed = F.col("status") == "failed"
    # Counted per reason first: the message then grows with the kinds of failure, not with the files.
    reasons = audited.groupBy(F.col("batch_year").alias("year"), F.col("batch_month").alias("month"), F.when(failed, F.col("reason")).alias("reason")).agg(
        F.count(F.lit(1)).alias("files"), F.count_if(failed).alias("failed_files"), F.sum("row_count").alias("rows")
    )
    said = F.when(F.col("failed_files") > 0, F.concat_ws(": ", "reason", F.col("failed_files").cast("string")))
    return reasons.groupBy("year", "month").agg(
        F.sum("files").alias("files"),
        F.sum("failed_files").alias("failed_files"),
        F.sum("rows").alias("rows"),
        F.sort_array(F.collect_list(said)).alias("_errors"),
    ).select(
        "year",
        "month",
        F.when(F.col("failed_files") == 0, "success").otherwise("failed").alias("audit_status"),
        F.when(F.col("failed_files") == 0, F.col("rows")).cast("long").alias("audit_rows"),
        F.when(
            F.col("failed_files") > 0,
            F.concat(F.lit("file audit failed: "), F.concat_ws("; ", "_errors")),
        ).alias("audit_error"),
    )


def ingest_decisions(requests: DataFrame, ledger: DataFrame, audited: DataFrame) -> DataFrame:
    """Decision per distinct valid requested batch: skipped, success or failed, with rows and error."""
    wanted = valid_requests(requests).select(F.col("year").cast("int"), F.col("month").cast("int")).distinct()
    latest = ledger.groupBy("year", "month").agg(F.max_by("status", "attempt_seq").alias("_last"))
    verdict = batch_audit(audited)
    joined = wanted.join(latest, ["year", "month"], "left").join(verdict, ["year", "month"], "left")
    skipped = F.col("_last") == "success"
    status = (
        F.when(F.coalesce(skipped, F.lit(False)), "skipped")
        .when(F.col("audit_status") == "success", "success")
        .otherwise("failed")
    )
    return joined.select(
        "year",
        "month",
        status.alias("status"),
        F.when(status == "success", F.col("audit_rows")).cast("long").alias("row_count"),
        F.when(status == "failed", F.coalesce("audit_error", F.lit("no landed file for the batch"))).alias("error"),
    )


def replay_requests(requests: DataFrame, ledger: DataFrame, audited: DataFrame) -> DataFrame:
    """Outcome of every valid request replayed in (requested_at, request_id) order.

    A batch's audit verdict does not change between requests, so the sequential
    replay reduces to a per-batch numbering: if the batch already succeeded every
    request is skipped; if its files pass, its first request succeeds and the
    rest are skipped; otherwise every request fails and adds one attempt.
    """
    reqs = valid_requests(requests).select(
        "request_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "requested_at"
    )
    state = ledger.groupBy("year", "month").agg(
        F.max_by("status", "attempt_seq").alias("_last"), F.count(F.lit(1)).alias("_attempts")
    )
    verdict = batch_audit(audited).select("year", "month", "audit_status")
    numbered = row_numbers(reqs, ["year", "month"], ["requested_at", "request_id"], "_k")
    j = numbered.join(state, ["year", "month"], "left").join(verdict, ["year", "month"], "left")
    done_before = F.coalesce(F.col("_last") == "success", F.lit(False))
    passes = F.coalesce(F.col("audit_status") == "success", F.lit(False))
    status = (
        F.when(done_before, "skipped")
        .when(passes & (F.col("_k") == 1), "success")
        .when(passes, "skipped")
        .otherwise("failed")
    )
    prior = F.coalesce(F.col("_attempts"), F.lit(0))
    attempt_number = F.when(status == "success", prior + 1).when(status == "failed", prior + F.col("_k"))
    return j.select(
        "request_id", "year", "month", status.alias("status"), attempt_number.cast("long").alias("attempt_number")
    )
