"""End-to-end audit pipeline: load, classify, publish and summarize."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.functions.money import format_dollars, format_percent
from seatlens.functions.nulls import total
from seatlens.operators import waste
from seatlens.operators.totals import union_by_name
from seatlens.operators.waste import AuditInputs
from seatlens.plans.ingest import load_inputs
from seatlens.plans.tables import read_stored_inputs
from seatlens.rules import AUDIT, WasteRules
from seatlens.session import run_concurrently
from seatlens.sources import editions
from seatlens.sources.csv_tables import read_csv
from seatlens.sources.scratch import materialize
from seatlens.sources.store import Store

log = logging.getLogger(__name__)

# Published names of the three reports.
SEAT_REPORT = "identified_waste_report"
DEPARTMENT_REPORT = "dept_rollup"
TOOL_REPORT = "tool_rollup"

MONTHLY_COST_COLUMNS = {
    SEAT_REPORT: "monthly_cost",
    DEPARTMENT_REPORT: "monthly_waste",
    TOOL_REPORT: "monthly_waste",
}


def reports(
    inputs: AuditInputs, tally_df: DataFrame, rules: WasteRules
) -> dict[str, DataFrame]:
    """Build the three reports, keyed by name. `tally_df` is the tally of `inputs` under `rules`."""
    return {
        SEAT_REPORT: waste.build_waste_report(inputs, rules),
        DEPARTMENT_REPORT: waste.roll_up_waste(tally_df, "department"),
        TOOL_REPORT: waste.roll_up_waste(tally_df, "tool_name"),
    }


def publish_reports(
    inputs: AuditInputs, output_dir: str, rules: WasteRules = AUDIT
) -> DataFrame:
    """Publish the reports as one edition and return the compacted tally used for the rollups."""
    tally_df = materialize(waste.compact_tally(waste.tally(inputs, rules)))
    edition = editions.publish(
        tally_df.sparkSession, output_dir, reports(inputs, tally_df, rules)
    )
    log.info("published %s", edition)
    return tally_df


def compute_report_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each published report from its stable path and return its row count and totals."""
    amount_type = "decimal(38,2)"
    published = run_concurrently(
        spark,
        lambda report: read_csv(
            spark, editions.get_current_report_path(output_dir, report)
        ),
        MONTHLY_COST_COLUMNS,
    )
    return union_by_name(
        published[report].agg(
            F.lit(report).alias("report"),
            F.count("*").alias("row_count"),
            total(F.col(monthly_column).cast(amount_type)).alias("monthly_total"),
            total(F.col("annual_waste").cast(amount_type)).alias("annual_total"),
        )
        for report, monthly_column in MONTHLY_COST_COLUMNS.items()
    )


def audit(inputs: AuditInputs, output_dir: str, rules: WasteRules = AUDIT) -> DataFrame:
    """Publish the reports, log the findings and return the totals as a single row."""
    log.info("auditing with %s", rules)
    tally_df = publish_reports(inputs, output_dir, rules)
    totals = waste.compute_audit_totals(tally_df)
    log.info(
        "%(wasted_licenses)d of %(licenses_audited)d licenses are wasted: "
        "%(monthly_text)s a month, %(annual_text)s a year, %(pct_text)s of audited spend",
        with_formatted_totals(totals).first().asDict(),
    )
    for category in waste.category_summary(tally_df).collect():
        log.info("category %s: %d licenses, $%s a month", *category)
    for tool in waste.top_tools(tally_df).collect():
        log.info("top tool %s: %d licenses, $%s a month", *tool)
    return totals


def with_formatted_totals(totals: DataFrame) -> DataFrame:
    """Add columns with the totals rounded and formatted for display."""
    return totals.withColumns(
        {
            "monthly_text": format_dollars(F.col("monthly_waste")),
            "annual_text": format_dollars(F.col("annual_waste")),
            "pct_text": format_percent(F.col("pct_waste")),
        }
    )


def build_final_summary(totals: DataFrame) -> DataFrame:
    """Summarize waste, truncating formatted amounts to whole dollars to avoid overstating it."""
    return totals.select(
        "wasted_licenses",
        "monthly_waste",
        "annual_waste",
        format_dollars(F.col("monthly_waste"), truncate=True).alias("monthly_text"),
        format_dollars(F.col("annual_waste"), truncate=True).alias("annual_text"),
    )


def run(
    store: Store,
    output_dir: str,
    csv_dir: str | None = None,
    rules: WasteRules = AUDIT,
    **load_options: bool | str | None,
) -> DataFrame:
    """Load `csv_dir` if provided, audit the stored tables and return the final summary.

    A failed step aborts the run. To resume after a successful load, rerun without `csv_dir`.
    `load_options` are passed to `load_inputs`.
    """
    if csv_dir is not None:
        with _log_step("load"):
            load_inputs(store, csv_dir, **load_options)
    with _log_step("audit"):
        return build_final_summary(audit(read_stored_inputs(store), output_dir, rules))


@contextmanager
def _log_step(name: str) -> Iterator[None]:
    start_time = time.monotonic()
    outcome, level = "failed", logging.ERROR
    try:
        yield
        outcome, level = "finished", logging.INFO
    finally:
        log.log(
            level,
            "step %s %s after %.1f s",
            name,
            outcome,
            time.monotonic() - start_time,
        )
