"""Command line: evaluate on a holdout or classify candidates.

    python -m starsieve DATA_DIR -test -report   # holdout report rows
    python -m starsieve DATA_DIR -test           # holdout predictions
    python -m starsieve DATA_DIR                 # verdicts for every accepted candidate
    python -m starsieve CSV_DIR --csv            # holdout report from catalogue CSV exports
    python -m starsieve CSV_DIR --csv --candidates DATA_DIR   # train on the exports, verdicts for the candidates there

Results are printed as tables; ``--output`` also writes them as Parquet.
"""

from __future__ import annotations

import argparse

from starsieve.plans.catalog import HOLDOUT_FRACTION, HOLDOUT_SEED
from starsieve.plans.classifier import classify_from_csv_exports, evaluate_csv_exports, evaluate_holdout
from starsieve.session import build_session
from starsieve.sources.sinks import write_table


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="starsieve", description="Catalogue classifier on Spark")
    parser.add_argument("data_dir", help="folder holding the catalogue and candidate tables")
    parser.add_argument("-test", action="store_true", help="evaluate on a 20%% holdout instead of scoring candidates")
    parser.add_argument("-report", action="store_true", help="with -test, return the classification report")
    parser.add_argument("--early-stopping", action="store_true",
                        help="hold back 10%% for validation and stop once the validation loss no longer falls")
    parser.add_argument("--test-share", type=float, default=HOLDOUT_FRACTION, help="with -test, share of the planets to hold out")
    parser.add_argument("--seed", type=int, default=HOLDOUT_SEED, help="with -test, chooses which planets are held out")
    parser.add_argument("--csv", action="store_true", help="DATA_DIR holds catalogue CSV exports: train on them and report on a holdout")
    parser.add_argument("--candidates", metavar="DATA_DIR", help="with --csv, classify the candidates of this folder instead")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--output", help="also write the result to this Parquet folder")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.csv and args.candidates:
        result = classify_from_csv_exports(spark, args.data_dir, args.candidates)
    elif args.csv:
        result = evaluate_csv_exports(spark, args.data_dir, test_share=args.test_share, seed=args.seed)
    else:
        result = evaluate_holdout(spark, args.data_dir, test=args.test, report=args.report,
                                  early_stopping=args.early_stopping, test_share=args.test_share, seed=args.seed)
    if args.output:
        write_table(result, args.output)
    result.show(50, truncate=False)


if __name__ == "__main__":
    main()
