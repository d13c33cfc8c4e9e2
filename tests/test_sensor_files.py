"""Test sensor file ingestion against Python's CSV parser. The malformed inputs are synthetic."""

import csv
import math
import os
import re
from datetime import datetime

import pytest

from tests import brute_force
from tests.odd_tables import make_csv_export, make_reading
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_reference_sql,
    write_tables,
)
from wearlens.domain import FEATURES
from wearlens.errors import InputError
from wearlens.models.registry import ModelRegistry
from wearlens.plans.modelling.scoring import predict_from_files
from wearlens.plans.readings.ingest import (
    load_sensor_files,
    sensor_file_quarantine,
    upsert_readings,
    validate_sensor_files,
)
from wearlens.sources.export_folder import validate_export_folder
from wearlens.sources.outputs import read_output
from wearlens.sources.sensor_files import (
    EXPORT_COLUMNS,
    REQUIRED_COLUMNS,
    validate_files,
    loaded_lines,
    get_quarantine_records,
)
from wearlens.streaming.ingest import stream_load_sensor_files


def parse_field(field, dtype):
    if field in (None, "", "NA", "N/A", "NaN", "null"):
        return None
    if dtype == "string":
        return field
    if not field.isascii() or field != field.strip():
        return None
    try:
        if dtype == "double":
            return float(field) if math.isfinite(float(field)) else None
        if dtype == "timestamp_ntz":
            return datetime.strptime(field, "%Y-%m-%d %H:%M:%S")
        return (
            int(field)
            if abs(int(field)) < 2 ** (31 if dtype == "int" else 63)
            else None
        )
    except ValueError:
        return None


def parse_file(file):
    """Return the file's expected validation result and parsed rows."""
    lines = [
        line
        for line in re.split(r"\r?\n", (file["body"] or "").removeprefix("\ufeff"))
        if line
    ]
    header = next(csv.reader(lines[:1]), [])
    missing = [csv_col for _, csv_col, _ in REQUIRED_COLUMNS if csv_col not in header]
    size = len(lines[1:])
    status = (
        "not_found"
        if file["body"] is None
        else "empty" if not size else "missing_columns" if missing else "ok"
    )
    size_tier = "unstable" if size < 20 else "small" if size < 100 else "adequate"
    parsed_rows = []
    for line_no, line in enumerate(lines[1:] if status == "ok" else [], 1):
        # Append a sentinel line to detect an unclosed quote, which would consume it as part of the field.
        fields, *remaining_rows = csv.reader([line, "next"])
        if remaining_rows and len(fields) <= len(header):
            raw_record = dict(
                reversed(list(zip(header, fields + [None] * len(header))))
            )
            values = {
                name: parse_field(raw_record.get(csv_col), dtype)
                for name, csv_col, dtype in EXPORT_COLUMNS
            }
            parsed_rows.append(
                {"file_id": file["file_id"], "line_no": line_no} | values
            )
    validation = {
        "file_id": file["file_id"],
        "status": status,
        "missing_columns": missing,
        "data_lines": size,
    }
    return validation | {"size_tier": size_tier}, parsed_rows


def parse_files(data_dir):
    return [
        parse_file(file)
        for file in sorted(
            read_rows(data_dir, "sensor_files"), key=lambda f: f["file_id"]
        )
    ]


def test_validation(spark, data_dir):
    assert_same_rows(
        validate_sensor_files(spark, data_dir),
        [validation for validation, _ in parse_files(data_dir)],
    )


def test_every_line_is_loaded_or_quarantined_and_rerun_is_idempotent(
    spark, data_dir, tmp_path
):
    parsed = parse_files(data_dir)
    load_sensor_files(spark, data_dir, str(tmp_path))
    assert_same_rows(
        load_sensor_files(spark, data_dir, str(tmp_path)),
        [row for _, rows in parsed for row in rows],
    )

    quarantined = []
    for validation, rows in parsed:
        malformed = set(range(1, validation["data_lines"] + 1)) - {
            row["line_no"] for row in rows
        }
        line_nos = malformed if validation["status"] == "ok" else [0]
        line_count = 1 if validation["status"] == "ok" else validation["data_lines"]
        quarantined += [
            {
                "file_id": validation["file_id"],
                "line_no": n,
                "rejected_lines": line_count,
            }
            for n in line_nos
        ]
    assert_same_rows(
        read_output(spark, f"{tmp_path}/quarantine").select(*quarantined[0]),
        quarantined,
    )


def test_quarantine_records_and_logs_rejection_reasons(spark, tmp_path, caplog):
    valid_csv = make_csv_export([make_reading(1)])
    required_cols = [csv_col for _, csv_col, _ in REQUIRED_COLUMNS]
    bodies = [
        None,
        "",
        valid_csv.replace("TWF,HDF", "twf,hdf"),
        valid_csv + '1,"öpen \r\n' + "," * 15,
    ]
    files = [
        {"file_id": file_id, "file_name": "a.csv", "body": body}
        for file_id, body in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path, sensor_files=files)
    sensor_file_quarantine(spark, data_dir, str(tmp_path))
    assert sorted(sensor_file_quarantine(spark, data_dir, str(tmp_path)).collect()) == [
        (0, 0, "a.csv", "not_found", required_cols, 0, None),
        (1, 0, "a.csv", "empty", required_cols, 0, None),
        (2, 0, "a.csv", "missing_columns", ["TWF", "HDF"], 1, None),
        (3, 2, "a.csv", "unclosed_quote", [], 1, '1,"öpen '),
        (3, 3, "a.csv", "too_many_fields", [], 1, "," * 15),
    ]
    assert "1 file(s) refused as missing_columns: TWF, HDF" in caplog.text
    assert "1 line(s) refused as unclosed_quote" in caplog.text


def test_scoring_imputes_missing_features_from_stored_readings(
    spark, data_dir, tmp_path
):
    lines = [line for _, lines in parse_files(data_dir) for line in lines]
    readings_dir = write_tables(
        tmp_path,
        sensor_readings=[line | {"reading_id": n} for n, line in enumerate(lines)],
    )
    raw_rows = sorted(
        run_reference_sql("features_before_filling", readings_dir),
        key=lambda row: row["reading_id"],
    )
    fill_values = brute_force.fill_values(
        run_reference_sql("features_before_filling", data_dir)
    )
    imputed = [
        {
            name: fill_values[name] if row[name] is None else row[name]
            for name in FEATURES
        }
        for row in raw_rows
    ]
    scores = brute_force.expected_forest_value(
        brute_force.load_current_trees(data_dir), brute_force.to_feature_arrays(imputed)
    )
    model_id = max(tree["model_id"] for tree in read_rows(data_dir, "forest_trees"))
    expected = [
        {
            name: line[name]
            for name in ("file_id", "line_no", "reading_id", "machine_id", "ts")
        }
        | {
            "model_id": model_id,
            "filled_features": sum(row[name] is None for name in FEATURES),
        }
        | {"failure_prob": score, "predicted": int(score > 0.5)}
        for line, row, score in zip(lines, raw_rows, scores)
    ]
    predict_from_files(spark, data_dir, str(tmp_path))
    assert_same_rows(predict_from_files(spark, data_dir, str(tmp_path)), expected)
    assert len(ModelRegistry(spark, f"{tmp_path}/scoring_model").saved_paths()) == 1


def test_streaming_load_reports_per_file_stats(spark, data_dir):
    expected = [
        {
            "file_id": validation["file_id"],
            "status": validation["status"],
            "loaded_lines": len(rows),
            "rejected_lines": validation["data_lines"] - len(rows),
            "failures": sum(row["machine_failure"] == 1 for row in rows),
            "first_ts": min((row["ts"] for row in rows if row["ts"]), default=None),
            "last_ts": max((row["ts"] for row in rows if row["ts"]), default=None),
        }
        for validation, rows in parse_files(data_dir)
    ]
    assert_same_rows(stream_load_sensor_files(spark, data_dir), expected)


def merged_readings(data_dir):
    merged = {}
    for row in read_rows(data_dir, "sensor_readings"):
        values = {
            name: None if value != value else value
            for name, value in row.items()
            if name != "received_at"
        }
        merged[row["reading_id"]] = values | {"origin": "kept", "file_id": None}
    existing_by_id = dict(merged)
    for line in (
        line
        for _, lines in parse_files(data_dir)
        for line in lines
        if line["reading_id"] is not None
    ):
        existing = existing_by_id.get(line["reading_id"])
        del line["line_no"]
        origin = "updated" if existing else "inserted"
        merged[line["reading_id"]] = line | {
            "plant_id": existing and existing["plant_id"],
            "origin": origin,
        }
    return list(merged.values())


def test_upsert(spark, data_dir, tmp_path):
    assert_same_rows(
        upsert_readings(spark, data_dir, str(tmp_path)), merged_readings(data_dir)
    )
    null_id_count = sum(
        line["reading_id"] is None
        for _, lines in parse_files(data_dir)
        for line in lines
    )
    assert (
        read_output(spark, f"{tmp_path}/merge_quarantine")
        .filter("reason = 'no_reading_id'")
        .count()
        == null_id_count
    )


def test_upsert_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    files = read_rows(odd_dir, "sensor_files")
    readings = read_rows(odd_dir, "sensor_readings")
    for batch_id, batch in enumerate([files[20:], files[:20], files[10:25]]):
        data_dir = write_tables(
            tmp_path / str(batch_id), sensor_files=batch, sensor_readings=readings
        )
        result_df = upsert_readings(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(result_df, merged_readings(odd_dir))


def test_export_folder_assigns_ids_in_arrival_order_including_empty_files(
    spark, tmp_path
):
    file_contents = {
        "cooling 50% #2.csv": "Type\nL\nM\n",
        "a.CSV": "",
        "blank.csv": "\r\n\n",
        "b.txt": "x",
        "_c.csv": "x",
    }
    for index, (name, text) in enumerate(file_contents.items()):
        (tmp_path / name).write_bytes(text.encode())
        os.utime(tmp_path / name, (index + 1, index + 1))
    quarantine_df = get_quarantine_records(validate_export_folder(spark, str(tmp_path)))
    assert sorted(
        quarantine_df.select(
            "file_id", "file_name", "reason", "rejected_lines"
        ).collect()
    ) == [
        (1, "cooling 50% #2.csv", "missing_columns", 2),
        (2, "a.CSV", "empty", 0),
        (3, "blank.csv", "empty", 0),
    ]
    with pytest.raises(InputError):
        validate_export_folder(spark, str(tmp_path / "absent"))


def test_split_file_reads_match_whole_file_reads(spark, odd_dir, tmp_path):
    files = [
        file for file in read_rows(odd_dir, "sensor_files") if file["body"] is not None
    ]
    for file_id, file in enumerate(files, 1):
        file |= {"file_id": file_id, "file_name": f"{file_id}.csv"}
        (tmp_path / f"{file_id}.csv").write_bytes(file["body"].encode())
        os.utime(tmp_path / f"{file_id}.csv", (file_id, file_id))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        splits_df = validate_export_folder(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert max(len(file["body"]) for file in files) > 20 * 9000
    assert_same_rows(
        loaded_lines(splits_df), [row for file in files for row in parse_file(file)[1]]
    )
    whole_files_df = spark.read.parquet(
        write_tables(tmp_path / "whole", sensor_files=files) + "/sensor_files.parquet"
    )
    assert_same_rows(
        get_quarantine_records(splits_df),
        collect_rows(get_quarantine_records(validate_files(whole_files_df))),
    )
