"""Test the output of the matrix jobs. Malformed input lines are synthetic."""

import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    approx_rows,
    frame,
    read_lines,
    rows,
    to_coo_df,
    write_lines,
    written_plans,
)
from ticklab.jobs import matrices
from ticklab.jobs.completion import complete_matrix
from ticklab.sources.archive import restore_matrices


def folder(path: Path, size_line: str | None, *cell_lines: str) -> str:
    """Write a matrix folder, replacing spaces in each line with tabs, and return its path."""
    write_lines(path / "data/part-0", (line.replace(" ", "\t") for line in cell_lines))
    if size_line:
        write_lines(path / "size", [size_line.replace(" ", "\t")])
    return str(path)


@pytest.mark.parametrize(
    ("inner", "groups", "partitions"), [(3, 1, None), (3, 12, 2), (900, 5, 1)]
)
def test_multiply_writes_same_output_for_dense_and_sparse_inputs(
    spark, tmp_path, inner, groups, partitions
):
    left_lines = [
        "A 0 0 0.25",
        "A 0 0 0.125",
        "A 1 1 1",
        "A 1 2 1",
        "",
        "A 2 0 1",
        "B 0 1 9",
        "A x",
    ]
    right_lines = ["B 0 0 0.25", "B 0 3 -0.0004", "B 1 1 1", "B 2 1 -1", "B 2 2 1234.5"]
    a = folder(tmp_path / "a", f"2 {inner}", *left_lines)
    b = folder(tmp_path / "b", f"{inner} 4", *right_lines)
    result = matrices.multiply(
        spark, a, b, f"{tmp_path}/c", groups=groups, partitions=partitions
    )
    expected = ["C\t0\t0\t0.063", "C\t0\t3\t-0.000", "C\t1\t2\t1234.500"]
    assert sorted(read_lines(tmp_path / "c/data")) == expected
    assert (tmp_path / "c/size").read_text() == "2\t4\n"
    reasons = rows(spark.read.parquet(f"{tmp_path}/c/rejects"), "reason")
    assert result.rejected == 3 and reasons == [
        ("malformed",),
        ("out_of_range",),
        ("wrong_tag",),
    ]


@pytest.mark.parametrize(("groups", "tasks"), [(1, "3"), (4, "16")])
def test_partitions_and_groups_set_task_count_without_replicating_rows(
    spark, tmp_path, groups, tasks
):
    a = folder(tmp_path / "a", "9 9", "A 0 0 1")
    b = folder(tmp_path / "b", "9 9", "B 0 0 1")
    with written_plans() as plans:
        matrices.multiply(spark, a, b, f"{tmp_path}/c", groups=groups, partitions=3)
    (product_plan,) = (
        plan_text for plan in plans if "left_v" in (plan_text := plan.toString())
    )
    assert re.findall(r"hashpartitioning\(.*, (\d+)\)", product_plan) == [tasks]
    assert "Generate" not in product_plan


def test_tags_and_value_format_are_configurable(spark, tmp_path):
    x = folder(tmp_path / "x", "1 1", "X 0 0 3")
    y = folder(tmp_path / "y", "1 1", "Y 0 0 50")
    matrices.multiply(spark, x, y, f"{tmp_path}/z", tags="XYZ", value_format="%.1e")
    with pytest.raises(ValueError, match="Java format"):
        matrices.multiply(spark, x, y, f"{tmp_path}/z", tags="XYZ", value_format="%d")
    assert read_lines(tmp_path / "z/data") == ["Z\t0\t0\t1.5e+02"]


@pytest.mark.parametrize(
    ("size", "complaint"),
    [("4 2", "cannot multiply"), ("3x2", "two positive"), (None, "no size")],
)
def test_dimensions_are_validated_before_writing(spark, tmp_path, size, complaint):
    a = folder(tmp_path / "a", "2 3")
    b = folder(tmp_path / "b", size)
    with pytest.raises(ValueError, match=complaint):
        matrices.multiply(spark, a, b, f"{tmp_path}/c")
    assert not (tmp_path / "c").exists()


def test_rejects_output_path_that_overwrites_input(spark, tmp_path):
    a = folder(tmp_path / "a", "1 1", "A 0 0 1")
    with pytest.raises(ValueError, match="also an input"):
        matrices.transpose_folder(spark, a, f"{a}/")


def test_transpose_round_trips_without_precision_loss(spark, tmp_path):
    a = folder(
        tmp_path / "a", "2 3", "A 0 2 0.1234567890123456", "A 1 0 -1e-300", "A 1 1 0"
    )
    matrices.transpose_folder(spark, a, f"{tmp_path}/b")
    assert (tmp_path / "b/size").read_text() == "3\t2\n"
    round_trip_df = matrices.transpose_folder(
        spark, f"{tmp_path}/b", f"{tmp_path}/c", "BA"
    ).output
    assert rows(round_trip_df) == [
        ("A", 0, 2, 0.1234567890123456),
        ("A", 1, 0, -1e-300),
    ]


def test_ingest_overwrites_table_and_preserves_special_folder_names(spark, tmp_path):
    folder(tmp_path / "first/plain 1%", None, "A 5 5 1")
    first_run = matrices.ingest(spark, f"{tmp_path}/first", f"{tmp_path}/out")
    assert rows(first_run.output) == [("plain 1%", "A", 5, 5, 1.0, 1)]

    names = ["../up", "007", "_hidden", "a*[b]"]
    cells = [(name, f"A\t{row}\t0\t1") for name in names for row in (0, 1)]
    lines_df = frame(spark, cells, "folder string, line_text string")
    sizes_df = frame(
        spark, [(name, "1\t1") for name in names], "folder string, size_line string"
    )
    root = restore_matrices(lines_df, sizes_df, f"{tmp_path}/second")
    second_run = matrices.ingest(spark, root, f"{tmp_path}/out")
    assert rows(second_run.output, "folder", "i") == [(name, 0) for name in names]
    assert second_run.rejected == len(names)


def test_held_out_values_do_not_leak_into_predictions(spark, tmp_path):
    cells_df = to_coo_df(spark, np.random.default_rng(0).random((30, 6)))
    is_held_out = F.expr("i = j")
    perturbed_df = cells_df.withColumn(
        "v", F.when(is_held_out, 1e6).otherwise(F.col("v"))
    )
    baseline_run = complete_matrix(cells_df, is_held_out, 2, f"{tmp_path}/plain")
    perturbed_run = complete_matrix(perturbed_df, is_held_out, 2, f"{tmp_path}/other")
    expected = approx_rows(rows(baseline_run.predictions, "i", "predicted"))
    assert rows(perturbed_run.predictions, "i", "predicted") == expected
    assert baseline_run.rmse < 1 < perturbed_run.rmse
    assert spark.read.parquet(f"{tmp_path}/plain/row_factors").count() == 30
    assert spark.read.parquet(f"{tmp_path}/plain/column_factors").count() == 6
