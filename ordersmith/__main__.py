"""Command line: ``python -m ordersmith checks <folder>`` grades the
warehouse's data checks over the raw tables in ``folder``, writes the
report table, prints the failing checks and exits with status 1 when any
check errors, so a scheduler can stop publication."""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from .jobs.warehouse import warehouse_check_report
from .operators.quality import ChecksFailed, raise_on_errors
from .session import builder_defaults


def main(argv: list[str]) -> int:
    if len(argv) != 2 or argv[0] != "checks":
        print("usage: python -m ordersmith checks <folder>", file=sys.stderr)
        return 2
    spark = builder_defaults(SparkSession.builder.appName("ordersmith-checks")).getOrCreate()
    try:
        raise_on_errors(warehouse_check_report(spark, argv[1]))
    except ChecksFailed as failed:
        print(failed, file=sys.stderr)
        return 1
    finally:
        spark.stop()
    print("all checks pass")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
