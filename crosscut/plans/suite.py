"""Run the main jobs sequentially, writing their results and timing each one."""

import time
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crosscut.plans import genes, profiling, staff, trees
from crosscut.sources.tables import from_records, store_table
from crosscut.storage import new_scratch_path

MAIN_JOBS = (
    staff.senior_top_salaries,
    staff.company_top_earners,
    staff.name_list_screening,
    staff.company_counters,
    trees.tree_classify_libsvm,
    genes.lcs_best_match,
    profiling.ind_discover_folder,
)


def run_timed(
    spark: SparkSession, jobs: Mapping[str, Callable[[], DataFrame]], output_dir: str
) -> DataFrame:
    """Write each job's full result to ``<output_dir>/<name>``; return row counts and wall times, including reads."""
    job_metrics = []
    for run_order, (name, job) in enumerate(jobs.items(), 1):
        start_time = time.monotonic()
        result_df = store_table(job(), f"{output_dir}/{name}")
        elapsed_ms = int(1000 * (time.monotonic() - start_time))
        job_metrics.append((name, run_order, result_df.count(), elapsed_ms))
    return from_records(
        spark,
        job_metrics,
        "job string, run_order int, result_rows bigint, elapsed_ms bigint",
    )


def run_all_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the staff reports, tree classification, substring search and dependency discovery with ``run_timed``."""
    jobs = {job.__name__: partial(job, spark, data_dir) for job in MAIN_JOBS}
    return run_timed(spark, jobs, output_dir or new_scratch_path(spark, "results"))
