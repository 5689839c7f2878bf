"""Decision tree split thresholds for each feature in the ``features`` array column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscut.functions.numbers import numeric_array_literal
from crosscut.operators.ranking import with_running_totals
from crosscut.operators.trees.features import MAX_CATEGORIES, MAX_CLASSES
from crosscut.operators.trees.model import MAX_BINS
from crosscut.storage import materialize


def find_best_splits(df: DataFrame) -> DataFrame:
    """Find the exact threshold that minimizes Gini impurity for each feature.

    Returns ``(slot, distinct_values, threshold, impurity_after)``. Labels must be valid class labels.
    Every distinct feature value is evaluated using cumulative class counts.
    """
    labels = [
        row[0] for row in df.select("label").distinct().limit(MAX_CLASSES + 1).collect()
    ] or [0]
    if len(labels) > MAX_CLASSES:
        raise ValueError(f"More than {MAX_CLASSES} classes")
    class_cols = [f"class_{i}" for i in range(len(labels))]
    counts = materialize(
        df.select("label", F.posexplode("features").alias("slot", "value"))
        .groupBy("slot", "value")
        .agg(
            *(
                F.count_if(F.col("label") == label).alias(name)
                for label, name in zip(labels, class_cols)
            )
        )
    )

    def purity_sql(count_exprs: list[str]) -> str:
        """Build SQL for a child node's row count times its sum of squared class proportions (null if it is empty)."""
        return f"try_divide({' + '.join(f'pow({count}, 2)' for count in count_exprs)}, {' + '.join(count_exprs)})"

    left = [f"{name}_through" for name in class_cols]
    right = [f"({name}_total - {name}_through)" for name in class_cols]
    impurity = f"1 - ({purity_sql(left)} + {purity_sql(right)}) / ({' + '.join(f'{name}_total' for name in class_cols)})"
    return (
        with_running_totals(counts, ["slot"], "value", class_cols)
        .selectExpr("slot", f"{impurity} AS impurity_after", "value AS threshold")
        .filter("impurity_after IS NOT NULL")
        .groupBy("slot")
        .agg(
            (F.count("*") + 1).alias("distinct_values"),
            F.min(F.struct("impurity_after", "threshold")).alias("best"),
        )
        .select("slot", "distinct_values", "best.threshold", "best.impurity_after")
    )


def compute_split_candidates(
    df: DataFrame, num_bins: int = MAX_BINS, relative_error: float = 0.001
) -> DataFrame:
    """Return approximate equal-frequency bin boundaries for each continuous feature as ``(slot, cut_no, cut_value)``.

    Uses a single scan and shuffles only sketches. A theta sketch's distinct count is exact until it reaches capacity.
    """
    probabilities = numeric_array_literal(
        (i / num_bins for i in range(1, num_bins)), "double"
    )
    quantiles = F.percentile_approx(
        "value", probabilities, accuracy=int(1 / relative_error)
    )
    return (
        df.select(F.posexplode("features").alias("slot", "value"))
        .groupBy("slot")
        .agg(
            F.theta_sketch_estimate(F.theta_sketch_agg("value")).alias(
                "distinct_values"
            ),
            quantiles.alias("cuts"),
        )
        .filter(F.col("distinct_values") > MAX_CATEGORIES)
        .select("slot", F.posexplode("cuts").alias("index", "cut_value"))
        .select("slot", (F.col("index") + 1).alias("cut_no"), "cut_value")
    )
