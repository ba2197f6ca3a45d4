"""Publish versioned sets of CSV reports (editions) so that readers never see partial output.

The latest edition is always at OUTPUT/current/, with one directory per report. It is written to a
hidden staging directory and renamed when complete. The previous edition is archived under a name
such as OUTPUT/edition-000003/.
"""

import re
from collections.abc import Mapping
from contextlib import ExitStack
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from seatlens.sources.csv_tables import write_csv_tables
from seatlens.sources.files import OwnedPath, Location, abandon

CURRENT = "current"
EDITION_NAME_PATTERN = re.compile(r"edition-(\d+)")

# Commit marker, written last because directory renames are not atomic on object stores.
COMPLETE_MARKER = "_PUBLISHED"


def get_current_report_path(output_dir: str, report_name: str) -> str:
    """Return the stable path to the current edition of a report."""
    return f"{output_dir}/{CURRENT}/{report_name}"


def publish(
    spark: SparkSession, output_dir: str, reports: Mapping[str, DataFrame]
) -> str:
    """Publish the reports as the current edition and return its path. Rolls back on failure."""
    output = Location(spark, output_dir)
    staging_dir = OwnedPath(output, "_draft")
    current_dir = output / CURRENT
    with ExitStack() as rollback:
        rollback.callback(abandon, staging_dir)
        write_csv_tables({f"{staging_dir}/{name}": df for name, df in reports.items()})
        if current_dir.exists():
            archive_dir = _get_edition_location(
                output, max(_list_edition_numbers(output), default=0) + 1
            )
            current_dir.move_to(archive_dir)
            rollback.callback(archive_dir.move_to, current_dir)
        staging_dir.move_to(current_dir)
        rollback.callback(current_dir.move_to, staging_dir)
        (current_dir / COMPLETE_MARKER).write_text("")
        rollback.pop_all()
    return str(current_dir)


def get_latest_edition_path(spark: SparkSession, output_dir: str) -> str:
    """Return the latest complete edition's path, falling back to an archive if a publish was killed."""
    output = Location(spark, output_dir)
    archive_dirs = (
        _get_edition_location(output, number)
        for number in sorted(_list_edition_numbers(output), reverse=True)
    )
    for edition in chain([output / CURRENT], archive_dirs):
        if (edition / COMPLETE_MARKER).exists():
            return str(edition)
    raise FileNotFoundError(f"nothing has been published in {output}")


def _list_edition_numbers(output: Location) -> list[int]:
    return [
        int(match[1])
        for name in output.names()
        if (match := EDITION_NAME_PATTERN.fullmatch(name))
    ]


def _get_edition_location(output: Location, number: int) -> Location:
    return output / f"edition-{number:06d}"
