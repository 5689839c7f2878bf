"""Run the main jobs on a folder of Parquet tables, or single jobs on delivered files, and time them."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from crosscut.plans import genes, profiling, staff, suite, trees
from crosscut.session import build_session
from crosscut.storage import new_scratch_path


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command line. Unknown arguments are reported and ignored, since schedulers often add their own."""
    parser = argparse.ArgumentParser(
        prog="crosscut", description=__doc__, allow_abbrev=False
    )
    inputs = parser.add_argument_group("input, at least one")
    inputs.add_argument(
        "--path", help="folder of <table>.parquet tables: run all main jobs on it"
    )
    inputs.add_argument(
        "--staff", help="folder of comma-separated staff files: check and load them"
    )
    inputs.add_argument(
        "--libsvm", help="LIBSVM file or folder: train and test a decision tree"
    )
    inputs.add_argument(
        "--genes",
        help="headerless id,name,password,gene file or folder: find shared substrings",
    )
    inputs.add_argument(
        "--export",
        help="folder of semicolon-separated files: find inclusion dependencies",
    )
    parser.add_argument(
        "--output",
        help="folder for the results (default: a new one under spark.checkpoint.dir)",
    )
    parser.add_argument(
        "--master",
        help="Spark master (default: that of spark-submit, else all local cores)",
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run locally on this many cores, unless --master is given",
    )
    parser.add_argument("--partitions", type=int, help="number of shuffle partitions")
    args, unknown_args = parser.parse_known_args(argv)
    if unknown_args:
        print("Ignoring unknown arguments:", *unknown_args, file=sys.stderr)
    if not (args.path or args.staff or args.libsvm or args.genes or args.export):
        parser.error("no input given")
    if args.cores and not args.master:
        args.master = f"local[{args.cores}]"
    return args


def _get_file_jobs(
    spark: SparkSession, args: argparse.Namespace, output_dir: str
) -> dict[str, Callable[[], DataFrame]]:
    jobs = {
        "staff": lambda: staff.load_staff_files(
            spark, args.staff, f"{output_dir}/staff_lines"
        ),
        "libsvm": lambda: trees.classify_libsvm_files(
            spark, args.libsvm, f"{output_dir}/libsvm_tree"
        ),
        "genes": lambda: genes.best_match_in_files(spark, args.genes),
        "export": lambda: profiling.discover_inds_in_folder(spark, args.export),
    }
    return {name: job for name, job in jobs.items() if getattr(args, name)}


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the jobs selected by ``args`` and print each job's row count and elapsed time."""
    output_dir = args.output or new_scratch_path(spark, "results")
    if args.path:
        suite.run_all_jobs(spark, args.path, output_dir).show(truncate=False)
    if jobs := _get_file_jobs(spark, args, output_dir):
        suite.run_timed(spark, jobs, output_dir).show(truncate=False)
    print(f"The results are in {output_dir}")


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    with build_session(args.master, args.partitions) as spark:
        run(spark, args)
