"""Small edge-case input tables: skewed keys, ties, duplicates, nulls, outliers and malformed files.

All data is synthetic, including the deliberately corrupted file contents.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from math import inf, nan

from wearlens.domain import FAILURE_MODES
from wearlens.sources.sensor_files import EXPORT_COLUMNS

NUM_READINGS = 1500
NUM_RUNS = 40
CSV_HEADERS = [header for _, header, _ in EXPORT_COLUMNS]

# Baseline boundaries, a leap day, and hours that DST skips or repeats in the tests' time zone.
EDGE_CASE_TIMESTAMPS = [
    datetime(2025, 4, 1),
    datetime(2025, 3, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 29, 12),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 10, 1),
]

# Candidate split thresholds; some exactly equal feature values in the readings.
THRESHOLDS = {
    "type_code": [0.5, 1.0],
    "air_temp_k": [299.0, 300.05],
    "temp_diff": [8.6, 10.0],
    "rpm": [1380.0, 1500.0, 1600.5],
    "torque_nm": [30.0, 40.0, 55.5],
    "tool_wear_min": [100.0, 200.0],
    "power_w": [3500.0, 6000.0, 9000.0],
    "tool_wear_torque": [4000.0, 11000.0],
    "osf_risk": [0.0, 0.5, 1.0],
}


def _maybe_edge_case(rng, default, *edge_cases, chance=0.08):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _random_timestamp(rng):
    timestamp = datetime(2025, 1, 1) + timedelta(hours=6 * rng.randrange(4 * 600))
    return _maybe_edge_case(rng, timestamp, *EDGE_CASE_TIMESTAMPS, chance=0.15)


def _skewed_id(rng, max_id):
    return 1 if rng.random() < 1 / 3 else rng.randint(1, max_id)


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 20) + rows[:1] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def make_reading(reading_id, **overrides):
    """Build a valid sensor reading with optional field overrides."""
    timestamp = datetime(2025, 1, 1) + timedelta(minutes=reading_id)
    defaults = {
        "reading_id": reading_id,
        "machine_id": 1,
        "plant_id": 1,
        "ts": timestamp,
        "received_at": timestamp,
    }
    defaults |= {
        "machine_type": "L",
        "air_temp_k": 300.0,
        "process_temp_k": 310.0,
        "rpm": 1500,
        "torque_nm": 40.0,
    }
    return (
        defaults
        | {"tool_wear_min": 100, "machine_failure": 0}
        | dict.fromkeys(FAILURE_MODES, 0)
        | overrides
    )


def sensor_readings(rng):
    rows = []
    for reading_id in range(-5, NUM_READINGS):
        machine_id = _skewed_id(rng, 40)
        timestamp = _random_timestamp(rng)
        torque = round(rng.gauss(62 if timestamp.month in (6, 7) else 40, 10))
        failed = int(torque > 62 or rng.random() < 0.03)
        rows.append(
            make_reading(
                reading_id,
                machine_id=machine_id,
                plant_id=machine_id % 3 if machine_id < 39 else machine_id,
                ts=_maybe_edge_case(rng, timestamp, None),
                received_at=timestamp,
                machine_type=_maybe_edge_case(
                    rng,
                    "LMH"[machine_id % 3],
                    None,
                    "l",
                    "M ",
                    "",
                    "X",
                    "Ｌ",
                    "\U0001f527",
                ),
                air_temp_k=(
                    _maybe_edge_case(
                        rng, round(rng.gauss(300, 2), 1), None, nan, inf, 25.0
                    )
                    if machine_id != 2
                    else None
                ),
                process_temp_k=_maybe_edge_case(
                    rng, round(rng.gauss(309, 1), 1), None, nan, -inf, 0.0
                ),
                rpm=_maybe_edge_case(rng, 10 * rng.randint(125, 180), None, 0, 9999),
                torque_nm=_maybe_edge_case(
                    rng, float(torque), None, nan, -40.0, -0.0, 1e9
                ),
                tool_wear_min=_maybe_edge_case(rng, 10 * rng.randint(0, 25), None),
                machine_failure=(
                    _maybe_edge_case(rng, failed, None, 2) if reading_id != 1 else 1
                ),
                **{
                    mode: _maybe_edge_case(rng, failed * rng.randint(0, 1), None, 1, -1)
                    for mode in FAILURE_MODES
                },
            )
        )
    return _with_duplicates(rng, rows)


def leaf(weight_ok, weight_failure):
    return {
        "samples": 1 + int(weight_ok),
        "weight_ok": weight_ok,
        "weight_failure": weight_failure,
    }


def split(feature, threshold, left, right):
    totals = {
        name: left[name] + right[name]
        for name in ("samples", "weight_ok", "weight_failure")
    }
    return {
        "feature": feature,
        "threshold": threshold,
        "children": (left, right),
        **totals,
    }


def make_tree_row(tree_id, model_id, root, rng=None):
    """Flatten a nested tree into a ``forest_trees`` row, shuffling the non-root nodes if ``rng`` is given."""
    nodes = [root]
    for node in nodes:
        nodes.extend(node.get("children", ()))
    if rng:
        nodes[1:] = rng.sample(nodes[1:], len(nodes) - 1)
    node_indices = {id(node): index for index, node in enumerate(nodes)}
    child_fields = ("left_child", "right_child")
    for node in nodes:
        node.update(
            {
                field: node_indices[id(child)]
                for field, child in zip(child_fields, node.get("children", ()))
            }
        )
    return {"tree_id": tree_id, "model_id": model_id, "nodes": nodes}


def forest_trees(rng):
    def grow_tree(depth, chance):
        if depth == 0 or rng.random() > chance:
            return leaf(
                *rng.sample(
                    [rng.uniform(1, 50), rng.choice([0.0, rng.uniform(1, 50)])], 2
                )
            )
        feature = rng.choice(list(THRESHOLDS))
        return split(
            feature,
            rng.choice(THRESHOLDS[feature]),
            grow_tree(depth - 1, chance),
            grow_tree(depth - 1, chance),
        )

    skewed_tree = grow_tree(0, 0)
    for feature in [*THRESHOLDS, *THRESHOLDS]:
        skewed_tree = split(
            feature, max(THRESHOLDS[feature]), skewed_tree, grow_tree(0, 0)
        )
    forests = {
        2: [grow_tree(0, 0)],
        5: [grow_tree(4, 0.8) for _ in range(4)],
        9: [
            grow_tree(0, 0),
            skewed_tree,
            grow_tree(7, 1),
            *(grow_tree(5, 0.8) for _ in range(4)),
        ],
    }
    trees = [(model_id, root) for model_id, roots in forests.items() for root in roots]
    rng.shuffle(trees)
    return [make_tree_row(100 - index, *tree, rng) for index, tree in enumerate(trees)]


def prediction_log(rng):
    rows = [
        {
            "prediction_id": prediction_id,
            "reading_id": _skewed_id(rng, NUM_READINGS + 50),
            "model_tag": _maybe_edge_case(
                rng, rng.choice(["edge", "shadow"]), "Edge", "edge ", chance=0.02
            ),
            "scored_at": _random_timestamp(rng),
            "failure_prob": _maybe_edge_case(
                rng,
                round(rng.random(), 2),
                None,
                nan,
                0.0,
                0.5,
                1.0,
                1.5,
                -0.1,
                chance=0.2,
            ),
        }
        for prediction_id in range(1200)
    ]
    return _with_duplicates(rng, rows)


def oversight_log(rng):
    def noisy_label(*labels):
        label = rng.choice(labels)
        return _maybe_edge_case(
            rng, label, label.lower(), f" {label} ", "UNSURE", "", None, chance=0.3
        )

    rows = [
        {
            "entry_id": entry_id,
            "reading_id": _maybe_edge_case(
                rng, _skewed_id(rng, NUM_READINGS + 50), None
            ),
            "logged_at": min(_random_timestamp(rng), datetime(2026, 5, 1)),
            "review_action": noisy_label("APPROVED", "OVERRIDE"),
            "reason": "made up",
            "model_prediction": noisy_label("FAILURE", "NO_FAILURE"),
            "human_decision": noisy_label("FAILURE", "NO_FAILURE"),
        }
        for entry_id in range(400)
    ]
    return _with_duplicates(rng, rows)


def make_csv_export(readings, headers=CSV_HEADERS):
    """Serialize readings as a well-formed CSV export."""
    column_by_header = {header: name for name, header, _ in EXPORT_COLUMNS}
    return _csv_text(
        [
            headers,
            *(
                [row.get(column_by_header.get(header)) for header in headers]
                for row in readings
            ),
        ]
    )


def _csv_text(rows, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def sensor_files(rng):
    edge_cases = [
        "",
        "NA",
        "N/A",
        "NaN",
        "null",
        '"NA"',
        '""',
        "ERR",
        " 7",
        "7 ",
        "+7",
        "-0",
        "1.",
        ".5",
    ]
    edge_cases += ["1e3", "1e999", "inf"]
    edge_cases += [
        "0x10",
        "1d",
        "99999999999",
        "9" * 25,
        '"4,5"',
        '"12"',
        '"a ""b"""',
        'a"b',
        '"open',
        "Kühlung",
        "٣",
    ]
    edge_cases += [
        "2025-02-30 00:00:00",
        "2025-03-09 02:30:00",
        "2025-01-01",
        "2025-01-01T00:00:00",
        "2025-01-01 24:00:00",
    ]
    valid_csv = make_csv_export([make_reading(1)])
    bodies = [
        None,
        "",
        "\n\r\n",
        "\ufeff",
        valid_csv.splitlines()[0],
        "\ufeff\n\n" + valid_csv + " \n",
        valid_csv.lower(),
    ]
    bodies += [
        valid_csv.replace("Type,", " Type,"),
        make_csv_export([make_reading(reading_id) for reading_id in range(4500)]),
    ]
    for _ in range(25):
        columns = rng.sample(
            CSV_HEADERS, len(CSV_HEADERS) - rng.choice([0, 0, 0, 1])
        ) + rng.sample(["Remark", "TWF"], 1)
        num_rows = rng.choice([5, 19, 20])
        readings = [
            make_reading(_skewed_id(rng, 2 * NUM_READINGS), rpm=rng.randint(1, 999))
            for _ in range(num_rows)
        ]
        header, *lines = (
            line.split(",") for line in make_csv_export(readings, columns).splitlines()
        )
        lines = [
            [_maybe_edge_case(rng, field, *edge_cases) for field in line]
            for line in lines
        ]
        lines = [
            _maybe_edge_case(rng, line, line[:4], [*line, ""], [], chance=0.2)
            for line in lines
        ]
        header = [
            _maybe_edge_case(rng, column, f'"{column}"', chance=0.3)
            for column in header
        ]
        bodies.append(
            rng.choice(["", "\ufeff"])
            + rng.choice(["\n", "\r\n"]).join(map(",".join, [header, *lines]))
        )
    return [
        {
            "file_id": file_id,
            "file_name": "export.csv",
            "arrived_at": _random_timestamp(rng),
            "body": body,
        }
        for file_id, body in enumerate(bodies)
    ]


def training_runs(rng):
    return [
        {
            "run_id": run_id,
            "plant_id": _skewed_id(rng, 9),
            "started_at": _random_timestamp(rng),
        }
        for run_id in range(NUM_RUNS)
    ]


def _drop_random_fields(rng, value):
    """Recursively drop random object fields from a JSON value."""
    if isinstance(value, dict):
        drop_prob = _maybe_edge_case(rng, 0.12, 1, chance=0.05)
        return {
            key: _drop_random_fields(rng, child)
            for key, child in value.items()
            if rng.random() > drop_prob
        }
    return (
        [_drop_random_fields(rng, item) for item in value]
        if isinstance(value, list)
        else value
    )


def _artifact_texts(rng):
    def random_metrics(*names):
        return {name: rng.random() for name in names}

    def random_importances():
        names = [
            "Type_encoded",
            "Type (L/M/H)",
            "Temp_diff",
            "OSF_risk",
            "Tool_wear_Torque",
        ]
        names += ["Torque [Nm]", "a.b", "Öl"]
        return {
            name: rng.choice([0.125, 0.125, 0.25, 0])
            for name in rng.sample(names, rng.randint(2, 8))
        }

    def make_explainer_metadata(terms_key, weight_key, **extra_fields):
        def make_case():
            terms = [
                {"feature": f"term {n}", weight_key: rng.randint(-3, 3) / 10}
                for n in range(rng.randint(0, 8))
            ]
            base_value = rng.choice([0.25, 1, [0.3, 0.7], [0.4], []])
            prediction = random_metrics("no_failure_prob", "failure_prob")
            return {
                "sample_type": "failure",
                "prediction": prediction,
                "base_value": base_value,
                terms_key: terms,
            }

        cases = [make_case() for _ in range(rng.randint(0, 3))]
        names = {
            "feature_names": ["a", "b", "a"],
            "class_names": ["No Failure", "Failure"],
        }
        return names | {"explanations": cases} | extra_fields

    rates = (
        "accuracy",
        "precision",
        "recall",
        "f1_score",
        "actual_failure_rate",
        "predicted_failure_rate",
    )
    rates += ("false_positive_rate", "false_negative_rate")
    documents = {
        "model_metrics.json": random_metrics("accuracy")
        | {
            "train_size": 80,
            "test_size": 20,
            "dataset_size": 100,
            "feature_importance": random_importances(),
        },
        "fairness_report.json": random_metrics(
            "overall_accuracy", "overall_precision", "overall_recall", "overall_f1"
        )
        | {
            "demographic_parity": rng.choice([0, 0.00125, 0.125]),
            "bias_detected": rng.random() < 0.5,
            "timestamp": "2025-01-01T00:00:00 UTC",
            "by_type": {
                name: random_metrics(*rates) | {"sample_size": rng.randint(0, 9)}
                for name in rng.sample("LMHlX", 4)
            },
            "fnr_analysis": random_metrics("min_fnr", "max_fnr", "fnr_difference")
            | {
                "fnr_ratio": rng.choice([inf, 2.5]),
                "fnr_by_type": random_metrics(*"LMH"),
                "warning": "made up",
            },
        },
        "lime_meta.json": make_explainer_metadata("explanations", "importance"),
        "shap_meta.json": make_explainer_metadata(
            "feature_contributions",
            "shap_value",
            shap_available=rng.random() < 0.5,
            global_importance=random_importances(),
        ),
    }
    texts = {
        name: json.dumps(_drop_random_fields(rng, document), indent=2)
        for name, document in documents.items()
    }

    numbers = ["0.03125", "1e-07", "12", "", "n/a", "0.99996"]
    drift = {
        "feature": ["Temp_diff", "a,b", ""],
        "drift_detected": ["True", "False", "False", "true", ""],
    }
    drift |= {
        "p_value": numbers,
        "train_mean": numbers,
        "test_mean": numbers,
        "note": ["", 'two\n\n"lines"'],
    }
    decisions = {
        "timestamp": ["2025-01-01 10:00:00", ""],
        "action": ["APPROVED", " override"],
    }
    decisions |= {
        "reason": ['said "no",\r\nthen left', "主軸", '"x", ' * 3000, "NA"],
        "model_prediction": ["FAILURE"],
    }
    for name, columns in (
        ("drift_report.csv", drift),
        ("alert_logs.csv", decisions | {"human_decision": ["FAILURE"]}),
    ):
        header = rng.sample(list(columns), len(columns) - rng.randint(0, 1))
        records = [
            [rng.choice(columns[column]) for column in header]
            for _ in range(rng.choice([0, 2, 10, 10, 12]))
        ]
        records = [
            _maybe_edge_case(
                rng, record, record[:2], record[:3], [], [*record, "x"], chance=0.06
            )
            for record in records
        ]
        texts[name] = _csv_text([header, *records], rng.choice(["\n", "\r\n"]))
    return texts | dict.fromkeys(
        ["rf_model.pkl", "model_decision_tree.dot", "rf_model_backup_1.pkl"]
    )


def run_artifacts(rng):
    rows = []
    for run_id in [
        *range(2, NUM_RUNS + 3),
        *(_skewed_id(rng, NUM_RUNS) for _ in range(30)),
    ]:
        for file_name, text in _artifact_texts(rng).items():
            if text is not None:
                corrupted = [
                    text[: rng.randrange(len(text))],
                    text[:-1],
                    text + " x",
                    f"[{text}]",
                    "",
                    "{}",
                    None,
                ]
                text = _maybe_edge_case(rng, text, *corrupted, chance=0.2)
            if rng.random() < 0.85:
                rows.append(
                    {
                        "run_id": run_id,
                        "file_name": file_name,
                        "written_at": _random_timestamp(rng),
                        "body": text,
                    }
                )
    return [
        row | {"artifact_id": artifact_id}
        for row, artifact_id in zip(rows, rng.sample(range(9999), len(rows)))
    ]


def generate_tables(seed=7):
    factories = (
        sensor_readings,
        sensor_files,
        forest_trees,
        prediction_log,
        oversight_log,
        training_runs,
        run_artifacts,
    )
    return {
        factory.__name__: factory(random.Random(f"{seed} {factory.__name__}"))
        for factory in factories
    }
