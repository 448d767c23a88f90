"""Command line: run the incremental ELT (or a full refresh) over a catalog folder.

    python -m tallyforge --tables /path/to/tables --store /shared/warehouse [--reset]

``--tables`` holds ``report_files``, ``report_pages``, ``report_headings`` and
``platform_labels`` as ``<name>.parquet``; ``--store`` is the layer store root on
storage every executor can reach. The stage row counts and the quality results are
printed; the exit code is 1 when a quality rule fails.
"""

from __future__ import annotations

import argparse
import sys

from tallyforge.operators.quality import QualityGateError
from tallyforge.plans import elt
from tallyforge.session import apply_required_conf
from tallyforge.sources.layers import LayerStore
from tallyforge.sources.tables import TableFolder


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyforge", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder of input tables")
    parser.add_argument("--store", required=True, help="layer store root")
    parser.add_argument("--inbox", default=None, help="report folder the file catalog describes")
    parser.add_argument("--reset", action="store_true", help="discard every layer and re-ingest the folder")
    parser.add_argument("--strict-names", action="store_true", help="fail on report names without a yymmdd date")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("tallyforge").getOrCreate()
    apply_required_conf(spark)
    tables = TableFolder(spark, args.tables)
    inputs = elt.ReportInputs(tables.read("report_files"), tables.read("report_pages"), tables.profile())
    if args.inbox:
        inputs = elt.ReportInputs(inputs.files, inputs.pages, inputs.profile, args.inbox)
    store = LayerStore(spark, args.store)
    try:
        if args.reset:
            rows = elt.full_refresh(store, inputs, permissive=not args.strict_names)
            print(f"raw layer replaced: {rows.count()} rows")
        else:
            report = elt.elt_run(store, inputs, permissive=not args.strict_names)
            report.counts.show()
            report.quality.show(20, truncate=False)
    except QualityGateError as err:
        print(err, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
