"""Writer for forecast error reports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from shelfcast.operators import accuracy
from shelfcast.session import run_concurrently
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.files import write_table


def write_error_report(
    predictions: DataFrame,
    output_dir: str,
    keys: Sequence[str] = (),
    top_n: int = accuracy.DEFAULT_TOP_N,
) -> DataFrame:
    """Write the ranked segments, plus CSV exports of the worst and best in each dimension."""
    segments = accuracy.error_by_segment(predictions, keys, top_n)
    report = write_table(segments, f"{output_dir}/segments")

    def write_ranking(name: str) -> None:
        selected = report.filter(f"in_{name}").drop("in_worst", "in_best")
        partitioned = selected.repartition(*keys, "dimension")
        write_csv(
            partitioned.sortWithinPartitions(*keys, "dimension", "worst_rank"),
            f"{output_dir}/{name}",
        )

    run_concurrently(
        report.sparkSession,
        [partial(write_ranking, name) for name in ("worst", "best")],
    )
    return report
