"""Small input tables covering edge cases. All values, including corrupted text, are synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from foldwise.exams import CSV_HEADER, FEATURES, MEASUREMENT_COLUMNS

LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
TIMESTAMP = pa.timestamp("us", "UTC")
PARAMS = pa.list_(pa.struct({"param": TEXT, "setting": TEXT}))
NODE = pa.struct(
    {"feature": TEXT, "cut": DOUBLE, "low": INT, "high": INT, "leaf": DOUBLE}
)
VECTOR = pa.list_(DOUBLE)

SCHEMAS = {
    "exams": {
        "exam_id": LONG,
        "site_id": LONG,
        "taken_at": TIMESTAMP,
        "received_at": TIMESTAMP,
    }
    | {
        name: DOUBLE if name == "st_depression" else INT for name in MEASUREMENT_COLUMNS
    },
    "exam_lines": {
        "line_id": LONG,
        "file_id": LONG,
        "line_no": INT,
        "received_at": TIMESTAMP,
        "line_text": TEXT,
    },
    "runs": {
        "run_id": LONG,
        "experiment": TEXT,
        "model_name": TEXT,
        "kind": TEXT,
        "started_at": TIMESTAMP,
        "params": PARAMS,
    },
    "predictions": {
        "run_id": LONG,
        "exam_id": LONG,
        "fold": INT,
        "risk": INT,
        "score": DOUBLE,
        "margin": DOUBLE,
        "scored_at": TIMESTAMP,
    },
    "trials": {
        "trial_id": LONG,
        "search_id": LONG,
        "fold": INT,
        "started_at": TIMESTAMP,
        "params": PARAMS,
    },
    "epoch_logs": {
        "trial_id": LONG,
        "execution": INT,
        "epoch_no": INT,
        "val_loss": DOUBLE,
        "logged_at": TIMESTAMP,
    },
    "experiments": {"experiment_id": LONG, "experiment": TEXT, "created_at": TIMESTAMP},
    "model_configs": {"config_name": TEXT, "saved_at": TIMESTAMP, "config_json": TEXT},
    "saved_models": {
        "model_id": LONG,
        "kind": TEXT,
        "saved_at": TIMESTAMP,
        "inputs": pa.list_(
            pa.struct({"feature": TEXT, "center": DOUBLE, "spread": DOUBLE})
        ),
        "intercept": DOUBLE,
        "weights": VECTOR,
        "platt": VECTOR,
        "trees": pa.list_(pa.list_(NODE)),
        "layers": pa.list_(pa.struct({"kernel": pa.list_(VECTOR), "bias": VECTOR})),
    },
}

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)
EDGE_CASE_NAMES = [
    "svm",
    "SVM",
    "svm ",
    "a/b=50%",
    "caf\u00e9",
    "cafe\u0301",
    "",
    "_" * 400,
    "007",
]
VALID_CSV_LINE = "52,1,2,128,205,0,1,171,0,0.4,2,1,2,1"


def write(data_dir, name, rows, part=None):
    """Write a table as a single Parquet file or an additional part file, and return `data_dir`."""
    schema = pa.schema(SCHEMAS[name])
    path = data_dir / f"{name}.parquet"
    if part is not None:
        path.mkdir(exist_ok=True)
        path /= f"part-{part}.parquet"
    records = [dict(zip(schema.names, row)) for row in rows]
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(path)
    return str(data_dir)


def write_all_tables(data_dir):
    for name, rows in tables().items():
        write(data_dir, name, rows)
    return str(data_dir)


def tables():
    rng = np.random.default_rng(7)
    return {
        "exams": _make_exams(rng),
        "exam_lines": _make_exam_lines(rng),
        "runs": _make_runs(),
        "predictions": _make_predictions(rng),
        "trials": _make_trials(rng),
        "epoch_logs": _make_epoch_logs(rng),
        "experiments": [
            (3, "svm", BASE_TIMESTAMP),
            (40, "unused", None),
            (-2, "caf\u00e9", BASE_TIMESTAMP),
        ],
        "model_configs": [
            (name, BASE_TIMESTAMP, text) for name, text in _make_configs().items()
        ],
        "saved_models": _make_saved_models(rng),
    }


def make_exam_measures(rng):
    """Generate plausible measurements for one exam, with a label that depends on its features."""
    upper_bounds = (80, 2, 4, 190, 400, 2, 3, 200, 2, 50, 3, 4, 4)
    lower_bounds = (30, 0, 0, 90, 120, 0, 0, 70, 0, 0, 0, 0, 1)
    exam = dict(zip(FEATURES, rng.integers(lower_bounds, upper_bounds).tolist()))
    exam["st_depression"] = round(rng.exponential(), 1)
    logit = (
        (exam["age"] - 58) / 12 + exam["chest_pain_type"] - exam["num_major_vessels"]
    )
    return exam | {"risk": int(logit + rng.logistic() > 0)}


def _make_exams(rng):
    invalid_overrides = [
        {"num_major_vessels": 4},
        {"num_major_vessels": None, "thalassemia": None},
        {"num_major_vessels": -1, "thalassemia": 7},
        {"thalassemia": 0, "age": None, "risk": 2},
        {"st_depression": math.nan},
        {"st_depression": math.inf},
        {"st_depression": -math.inf, "risk": None},
        {"cholesterol": 999, "resting_blood_pressure": 0},
        {"risk": 2},
    ]
    sites = [
        [{}] * 160,
        [{}] * 70,
        invalid_overrides,
        [{"thalassemia": 0}] * 3,
        [{"risk": 1}] * 20,
    ]
    sites += [[{"sex": 1, "st_depression": 0.1}] * 60, [{"cholesterol": None}] * 10]
    sites += [
        [make_exam_measures(rng)] * 8,
        *([{}] * size for size in (1, 2, 3, 4, 5, 6, 11, 12)),
    ]
    exams = [
        (site, override)
        for site, overrides in enumerate(sites)
        for override in overrides
    ]
    delays = [
        timedelta(hours=1),
        timedelta(days=1),
        timedelta(days=1, microseconds=1),
        None,
    ]
    delays += [timedelta(days=30), timedelta(hours=-5)]
    rows = []
    for i in rng.permutation(len(exams)).tolist():
        (site, override), delay = exams[i], delays[i % len(delays)]
        received_at = datetime(2024, 10, 1, tzinfo=UTC) + timedelta(
            hours=len(rows) - 250
        )
        taken_at = None if delay is None else received_at - delay
        exam = make_exam_measures(rng) | override
        rows.append((len(rows) * 3 - 20, site, taken_at, received_at, *exam.values()))
    return rows


def _make_exam_lines(rng):
    records = [",".join(map(str, make_exam_measures(rng).values())) for _ in range(200)]
    first_fields = [
        "52.0",
        "-0",
        " 52\t",
        "",
        "\f",
        "5 2",
        "+52",
        "52.",
        ".5",
        "1e2",
        "NaN",
        "5,2",
    ]
    first_fields += ["\uff15\uff12", "\u00a052", '"52"', "5\r2"]
    edge_case_lines = [field + VALID_CSV_LINE[2:] for field in first_fields]
    edge_case_lines += [
        None,
        "",
        " \t\r",
        "," * 13,
        VALID_CSV_LINE[:20],
        "note " * 2000,
        CSV_HEADER,
    ]
    edge_case_lines += [
        VALID_CSV_LINE[:-5] + "4,2,1",
        VALID_CSV_LINE[:-3] + "0,1",
        VALID_CSV_LINE[:-1] + "2",
    ]
    files = [
        [CSV_HEADER, *records],
        [CSV_HEADER, VALID_CSV_LINE, VALID_CSV_LINE, *edge_case_lines],
        [
            "\ufeff" + CSV_HEADER.upper().replace(",", " ,") + "\r",
            VALID_CSV_LINE + "\r",
        ],
        [CSV_HEADER],
        [VALID_CSV_LINE, VALID_CSV_LINE],
        [None],
        [CSV_HEADER.replace(",", ";"), VALID_CSV_LINE.replace(",", ";")],
    ]
    return [
        (file_id * 1000 + line_no, file_id, line_no, BASE_TIMESTAMP, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]


def _make_runs():
    quoted_params = [("note", 'a "b"\n\\c'), ("C", "1")]
    params = [[("C", "0.1"), ("class_weight", None)], None, [], quoted_params]
    experiments = [*EDGE_CASE_NAMES, None]
    return [
        (
            run_id,
            experiments[run_id % len(experiments)],
            EDGE_CASE_NAMES[run_id % len(EDGE_CASE_NAMES)],
            ["logistic", "svm", "SVM"][run_id % 3],
            datetime(2025, 2, 14 + run_id % 3, tzinfo=UTC),
            params[run_id % len(params)],
        )
        for run_id in range(1, 25)
    ]


def _make_predictions(rng):
    def make_noisy_run(size, scale=1.0, digits=15):
        margins = rng.normal(size=size)
        scores = np.round(0.5 + scale * np.tanh(margins) / 2, digits)
        labels = margins + rng.logistic(size=size) > 0
        return list(
            zip(labels.astype(int).tolist(), scores.tolist(), (margins - 0.2).tolist())
        )

    edge_values = [0.0, -0.0, 0.5, 0.15, 1.0, -1.0, 1.5, None, math.nan]
    runs = {
        1: make_noisy_run(700),
        2: make_noisy_run(500, scale=1e-6),
        3: make_noisy_run(300, digits=1),
        4: [(label, score, None) for label in (0, 1, 2, None) for score in edge_values],
        5: [
            (i % 2, 0.7, margin)
            for i, margin in enumerate([*edge_values, math.inf, -math.inf])
        ],
        6: [(1, score, margin) for _, score, margin in make_noisy_run(12)],
        7: [(i % 2, 0.3, 0.1) for i in range(9)],
        8: [(0, 0.9, 2.0)],
        9: [(1, math.nan, math.nan)] * 3,
        10: [(int(i > 5), i / 12, i - 5.5) for i in range(12)],
        99: make_noisy_run(20),
    }
    rows = [
        (run_id, 3 * i - 20, i % 5 if run_id != 10 else i % 2, *values, BASE_TIMESTAMP)
        for run_id, predictions in runs.items()
        for i, values in enumerate(predictions)
    ]
    rows += rows[::17] + [rows[0]] * 100
    return [rows[i] for i in rng.permutation(len(rows))]


def _make_trials(rng):
    depths = ["2", "3", "3", "2", "1", "02", "0", None, " 2", "2\n", "\u0662", "9" * 30]
    names = [
        "units_0",
        "dropout_1",
        "units_2",
        "units_10",
        "units_002",
        "Units_3",
        "units_3\n",
    ]
    names += ["units_", "my_units_3", "dropout_" + "9" * 31, "batch_size"]
    rows = []
    for trial_id in range(1, 121):
        sampled_names = (name for name in names if rng.random() < 0.8)
        params = [(name, rng.choice(["16", "32", None])) for name in sampled_names]
        params += [("num_layers", depths[trial_id % len(depths)])] * (trial_id % 13 > 0)
        search_fold = (0, 0) if trial_id % 3 else (trial_id // 30, trial_id % 5)
        rows.append(
            (
                trial_id,
                *search_fold,
                BASE_TIMESTAMP,
                {3: None, 6: []}.get(trial_id, params),
            )
        )
    return rows


def _make_epoch_logs(rng):
    curves = [
        enumerate([0.5] * 11 + [0.1], 1),
        enumerate([0.5] * 10 + [0.1], 1),
        enumerate([None, math.nan, math.inf, -math.inf] * 3, 1),
        enumerate([math.nan, None], 1),
        [(epoch, 1 / epoch) for epoch in range(1, 204)],
        [(3, 0.5), (50, 0.6), (207, 0.4), (300, 0.1)],
    ]
    logs = {(1 + i // 4, i % 4): list(curve) for i, curve in enumerate(curves)}
    for trial_id in [*range(3, 115), 999]:
        for execution in range(rng.integers(1, 4)):
            losses = rng.integers(3, 9, rng.integers(1, 18)) / 10
            logs[trial_id, execution] = list(enumerate(losses.tolist(), 1))
    rows = [
        (*key, *epoch, BASE_TIMESTAMP) for key, curve in logs.items() for epoch in curve
    ]
    rows += rows[::11]
    return [rows[i] for i in rng.permutation(len(rows))]


def _make_configs():
    def make_entry(kind, **params):
        return {"model": kind, "params": params}

    accented_params = {"\u00e9 .": ["1", "", "[x"]}
    parseable_configs = {
        "main": {
            "logistic": make_entry("logistic", C=[0.001, 1], l1_ratio=[0.5]),
            "trees/v2": make_entry("boosted_trees", n_estimators=[4], max_depth=[1, 2]),
            "svm": make_entry("svm"),
        },
        "tree_sweep": {
            "trees": make_entry(
                "boosted_trees", n_estimators=[1, 3], max_depth=[2, 1], subsample=[0.7]
            )
        },
        "scalars": {
            "": make_entry(
                "svm", b=[1, 1, -2.5e-7, 1e300], B=[True, None], **accented_params
            ),
            "texts": make_entry(
                "logistic", a=["null", "NaN", 'q"\\\n', "\U0001f600", False]
            ),
            "wide": make_entry("svm", x=list(range(40)), y=list(range(30))),
        },
        "faults": {
            "unknown": make_entry("SVM", C=[1]),
            "number": make_entry(7),
            "no kind": {"params": {"C": [1]}},
            "no params": {"model": "svm"},
            "null params": {"model": "svm", "params": None},
            "listed params": {"model": "svm", "params": []},
            "empty": make_entry("svm", C=[]),
            "bare": make_entry("svm", C=1),
            "null list": make_entry("svm", C=None),
            "quoted list": make_entry("svm", C="[1]"),
            "nested": make_entry("svm", C=[[1]], D=[1]),
            "object": make_entry("svm", C=[{}]),
            "null entry": None,
            "text entry": '{"model": "svm", "params": {}}',
        },
        "cleared": {},
    }
    malformed_texts = ["", " \n", "null", "[]", "7", '"{}"', '{"a": {', "{'a': 1}"]
    malformed_texts += ["{} x", "{} {}", "{}, {}", '{}, "x"] y']
    texts = {
        name: json.dumps(config, indent=1) for name, config in parseable_configs.items()
    }
    return texts | {f"broken {i}": text for i, text in enumerate(malformed_texts)}


def _make_saved_models(rng):
    def make_split(feature, threshold, low_child, high_child):
        return feature, threshold, low_child, high_child, None

    def make_leaf(value):
        return None, None, None, None, value

    def make_layers(*widths):
        shapes = pairwise((len(FEATURES), *widths))
        return [(rng.normal(size=shape).tolist(), [0.1] * shape[1]) for shape in shapes]

    trees = [
        [make_leaf(0.25)],
        [make_split("sex", 0.0, 2, 1), make_leaf(-0.5), make_leaf(0.5)],
        [
            make_split("age", 14.0, 3, 1),
            make_leaf(1.0),
            make_leaf(-1.0),
            make_split("st_slope", 0.25, 1, 2),
        ],
    ]
    model_specs = [
        ("logistic", rng.normal(size=13) / 20, [], [], []),
        ("logistic", rng.normal(size=13) / 20, [], [], []),
        ("svm", rng.normal(size=13) / 20, [-1.5, 0.4], [], []),
        ("boosted_trees", [], [], trees, []),
        ("boosted_trees", [], [], [], []),
        ("network", [], [], [], make_layers(6, 3, 1)),
        ("network", [], [], [], make_layers(1)),
    ]
    inputs = (
        [(name, 1.0, 4.0) for name in rng.permutation(FEATURES)] for _ in model_specs
    )
    return [
        (model_id, kind, BASE_TIMESTAMP, next(inputs), 0.25, *model_params)
        for model_id, (kind, *model_params) in enumerate(model_specs)
    ]
