"""Command-line entry for the file pipelines, for ``spark-submit`` or ``python -m sheaf``.

    python -m sheaf csv-to-json STAFF_CSV DEPT_CSV OUT [--overwrite]
    python -m sheaf word-count TEXT_IN COUNTS_OUT
    python -m sheaf regress STAFF_CSV [--predictions OUT] [--key emp_id] [--seed 42]

Each subcommand is one Spark application whose input and output locations are
arguments; any URI Hadoop resolves (local, ``hdfs://``, an object store) works.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from sheaf.plans import export, models, words


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sheaf")
    sub = parser.add_subparsers(dest="command", required=True)

    c = sub.add_parser("csv-to-json", help="staff CSV through the department lookup to JSON Lines")
    c.add_argument("staff")
    c.add_argument("departments")
    c.add_argument("out")
    c.add_argument("--overwrite", action="store_true", help="replace an existing output folder")

    w = sub.add_parser("word-count", help="count space-separated tokens of text files")
    w.add_argument("source")
    w.add_argument("out")

    r = sub.add_parser("regress", help="fit Salary on Age and Experience from staff CSV")
    r.add_argument("staff")
    r.add_argument("--predictions", default=None, help="folder for the test predictions")
    r.add_argument("--key", default="emp_id", help="column whose hash splits train/test; "
                                                   "'' for a random split")
    r.add_argument("--seed", type=int, default=models.SPLIT_SEED)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"sheaf-{args.command}").getOrCreate()
    if args.command == "csv-to-json":
        records = export.enrich_csv_to_json(spark, args.staff, args.departments, args.out,
                                            overwrite=args.overwrite)
        print(f"wrote {records.count()} records to {args.out}")
    elif args.command == "word-count":
        result = words.count_words_in_files(spark, args.source, args.out)
        print(f"Number of elements: {result.vocabulary_size}")
    else:
        metrics = models.regress(spark, args.staff, key=args.key or None, seed=args.seed,
                                 predictions_uri=args.predictions).first()
        print(" ".join(f"{k}={v}" for k, v in metrics.asDict().items()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
