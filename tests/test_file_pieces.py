"""Test how sensor files are partitioned across tasks. The files and their malformed fields are synthetic."""

import re

import pytest
from pyspark.sql.functions import col

from tests.odd_tables import make_csv_export, make_reading
from tests.support import write_tables
from wearlens.functions import csv_text
from wearlens.sources import sensor_files
from wearlens.sources.tables import read_table


def export(file_id, line_count):
    """Build a ``sensor_files`` row in which each reading ID equals its line number."""
    body = make_csv_export(
        [make_reading(line_no) for line_no in range(1, line_count + 1)]
    )
    return {"file_id": file_id, "file_name": f"{file_id}.csv", "body": body}


def judged(spark, data_dir):
    return sensor_files.validate_files(read_table(spark, data_dir, "sensor_files"))


def test_layout_is_shuffled_per_chunk_not_per_line(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(sensor_files, "materialize", lambda df: df)
    judged(spark, write_tables(tmp_path, sensor_files=[export(1, 3)])).explain(
        "formatted"
    )
    [shuffled_cols] = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert "line_no" not in shuffled_cols and "body" not in shuffled_cols


def test_parse_task_count_scales_with_input(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for part in range(cores):
        write_tables(
            tmp_path, sensor_files=[export(50 * part + index, 2) for index in range(50)]
        )
    lines = judged(spark, tmp_path)
    assert len(lines.inputFiles()) > 2 * cores
    assert sensor_files.loaded_lines(lines).count() == 100 * cores


@pytest.mark.usefixtures("many_partitions")
def test_large_file_is_parsed_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sensor_files, "LINES_PER_PIECE", 5)
    assert (
        len(
            judged(
                spark, write_tables(tmp_path, sensor_files=[export(1, 200)])
            ).inputFiles()
        )
        > 4
    )


def test_line_numbers_are_preserved_across_chunk_boundaries(spark, tmp_path):
    chunk_size = sensor_files.LINES_PER_PIECE
    sizes = [
        0,
        1,
        chunk_size - 1,
        chunk_size,
        chunk_size + 1,
        2 * chunk_size,
        2 * chunk_size + 1,
    ]
    lines = judged(
        spark,
        write_tables(tmp_path, sensor_files=[export(size, size) for size in sizes]),
    )
    expected_loaded = [
        (size, line_no, line_no, None)
        for size in sizes
        for line_no in range(1, size + 1)
    ]
    actual = lines.select("file_id", "line_no", "reading_id", "reason").collect()
    assert sorted(actual) == [(0, 0, None, "empty"), *expected_loaded]


def test_single_character_flags_accept_only_ascii_digits(spark):
    characters = [*map(chr, range(256)), "٣", "１"]
    fields = spark.createDataFrame(
        [(character,) for character in characters], "field string"
    )
    flags = fields.select(
        "field", csv_text.cast_field(col("field"), "int").alias("flag")
    ).filter("flag IS NOT NULL")
    assert sorted(flags.collect()) == [(str(digit), digit) for digit in range(10)]
