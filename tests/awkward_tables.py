"""Small test tables that cover edge cases. All rows, files and defects are synthetic."""

import json
import math
import random
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from rarelens.schema import FEATURES
from tests.deliveries import (
    HEADER,
    csv_text,
    quote_fields,
    record,
    zip_with_bad_checksum,
    zip_bytes,
)

# 02:30 on this date falls in the daylight saving gap of the test session's time zone.
DST_TRANSITION = datetime(2025, 3, 9, 2, 30)

EDGE_CASE_LINES = [
    record(1, label=1),
    record(1, label=1),
    quote_fields(record(2)),
    record("+3", label="", amount="", v1="-1.5E+02"),
    record(-(2**63), label=-1, amount='""', v1=".5"),
    record(2**63),
    record(""),
    record("row-7"),
    record(4, label="1.0"),
    record(5, label=2**31),
    record(6, v1="NaN"),
    record(7, v1="1e999"),
    record(8, v1=" 1"),
    record(9, v1="1d"),
    record(10, v1="٣"),
    record(11, amount='"12,50"'),
    record(12) + ",0",
    record(13) + "\u2028",
    record(14, label='"0'),
    "15,1.0",
    "   ",
    "",
    HEADER,
    "junk " * 20_000,
]

CSV_CONTENTS = [
    csv_text(*EDGE_CASE_LINES),
    "\ufeff\r\n" + csv_text(record(20), "", record(21, label=1), end="\r\n"),
    csv_text(record(22), header=quote_fields(HEADER)).rstrip(),
    None,
    "",
    "\n\n",
    HEADER,
    csv_text(record(23), header=HEADER.lower()),
    csv_text(record(24) + ',"checked, ok"', header=HEADER + ",Note"),
    csv_text('1,"a,b",7,2.5,9', "x", header='Class,Note,id,"Amount",id'),
    csv_text(HEADER, record(26), header=record(25)),
    csv_text(record(27)).replace(",", ";"),
]

ARCHIVES = [
    zip_with_bad_checksum(csv_text(record(30)), csv_text(record(31))),
    zip_bytes(("odd.csv", csv_text(*EDGE_CASE_LINES))),
    zip_bytes(
        ("März/取引.CSV", CSV_CONTENTS[1]),
        ("more/", ""),
        ("empty.csv", ""),
        compression=zipfile.ZIP_STORED,
    ),
    None,
    zip_bytes(
        ("same.csv", csv_text(record(32))),
        ("same.csv", csv_text(record(33))),
        ("../../escape.txt", "text"),
    ),
    zip_bytes(
        ("inner.zip", zip_bytes(("deep.csv", csv_text(record(34))))),
        ("old.csv", CSV_CONTENTS[7]),
    ),
    zip_bytes(
        (
            "bytes.csv",
            csv_text(record(35), record(36, v1="?")).encode().replace(b"?", b"\xff"),
        )
    ),
    zip_bytes(),
    zip_bytes(("cut.csv", csv_text(record(37))))[:-9],
    csv_text(record(38)).encode(),
    b"",
]

_METRIC_ENTRY = {"name": "rows", "subject": "table", "value": 3, "passed": False}
_REPORT = json.dumps(
    {
        "run": "r1",
        "stage": "eda",
        "metrics": [_METRIC_ENTRY, _METRIC_ENTRY, {"subject": "Table"}],
    },
    indent=4,
)
_REPORT_LINE = json.dumps(
    {
        "metrics": [_METRIC_ENTRY | {"subject": 'a "NaN" é', "value": math.nan}],
        "extra": [math.nan],
    }
)

REPORTS = [
    ("a.json", _REPORT),
    (
        "b.jsonl",
        f"{_REPORT_LINE}\r\n  \n{_REPORT_LINE}\n"
        + '{"metrics": []}\n{"run": "r2", "metrics": null}',
    ),
    ("c.json", _REPORT[:-5]),
    ("d.jsonl", f"{_REPORT_LINE}\n{_REPORT_LINE[:-1]}"),
    ("e.json", f"{_REPORT_LINE}\n{_REPORT_LINE}"),
    ("f.json", f"[{_REPORT_LINE}]"),
    ("g.json", _REPORT_LINE + "}"),
    ("h.json", _REPORT.replace('"', "'")),
    ("i.jsonl", f"{_REPORT_LINE}\nnull"),
    ("j.jsonl", _REPORT),
    ("k.json", " "),
    ("l.json", None),
]


def _make_features(rng):
    """Generate features with constant, empty and anticorrelated columns, many ties, a large offset and missing values."""
    row = {feature: round(rng.gauss(0, 1), 3) for feature in FEATURES}
    row |= {
        "v3": 0.1,
        "v5": -2 * row["v4"],
        "v6": float(rng.choice([0, 0, 0, 0, 1])),
        "v7": 1e6 + row["v7"],
    }
    row["amount"] = round(rng.choice([1, 1, 1, -1, 0, 500]) * rng.expovariate(0.1), 2)
    if rng.random() < 0.2:
        row[rng.choice(["v1", "v2", "v28", "amount"])] = rng.choice(
            [None, math.nan, math.inf, -math.inf]
        )
    return row


def _add_duplicates(rows, rng):
    """Add duplicate rows and shuffle, skewing the table so that the first row makes up about a third of it."""
    with_duplicates = rows + rng.sample(rows, 10) + [rows[0]] * (len(rows) // 2)
    return rng.sample(with_duplicates, len(with_duplicates))


def _make_timestamp(rng):
    return DST_TRANSITION + timedelta(
        days=rng.choice([-40, -9, -8, 0, 0, 1, 23, 90]),
        minutes=rng.choice([0, 45, 1289]),
    )


def _make_transactions(rng):
    ids = [2**63 - 1, -5, *range(150)]
    labels = [0] * 8 + [1] * 4 + [None, 2, -1]
    return [
        {
            "id": id_,
            **_make_features(rng),
            "class": rng.choice(labels),
            "source_id": rng.choice([1, 1, 2, 99]),
        }
        | {"landed_at": _make_timestamp(rng)}
        for id_ in ids
    ]


def _make_incoming(rng):
    return [
        {"id": id_, **_make_features(rng), "source_id": rng.choice([1, 2, 3])}
        | {
            "occurred_at": _make_timestamp(rng) if id_ % 9 else None,
            "landed_at": _make_timestamp(rng),
        }
        for id_ in range(1000, 1060)
    ]


def _make_scores(rng, transactions):
    tied_scores = [
        0.0,
        -0.0,
        0.3,
        0.5,
        0.5,
        0.9,
        1.0,
        None,
        math.nan,
        math.inf,
        1.5,
        -0.1,
    ]
    amounts = [
        None,
        Decimal("-4.00"),
        Decimal("3.00"),
        Decimal("3.00"),
        Decimal("9999999999.99"),
    ]
    return [
        {
            "id": row["id"],
            "model": model,
            "score": rng.choice(tied_scores) if rng.random() < 0.6 else rng.random(),
        }
        | {
            "amount": rng.choice(amounts),
            "class": row["class"],
            "scored_at": _make_timestamp(rng) + timedelta(microseconds=7),
        }
        for model in ("a", "A", "ä 模型", "no frauds")
        for row in rng.sample([*transactions, {"id": 777, "class": 1}], 110)
        if model != "no frauds" or row["class"] != 1
    ]


def _make_delivery_log(id_col, contents, timestamp_col="delivered_at"):
    """Build a delivery log with tied timestamps and file names that repeat across folders and sources."""
    return [
        {
            id_col: id_,
            "source_id": [1, 2, 1, 3, 1, 2, 99][id_ % 7],
            "file_path": f"in {id_ % 2}/é {id_ % 5}",
        }
        | {
            timestamp_col: DST_TRANSITION + timedelta(days=id_ * 7 % 4),
            "content": content,
        }
        for id_, content in enumerate(contents * 3, -2)
    ]


def _make_models(rng):
    dense = {f"w_{feature}": rng.gauss(0, 0.3) for feature in FEATURES} | {
        "w_v3": 0.0,
        "w_v7": 0.0,
    }
    zeros = dict.fromkeys(dense, 0.0)
    models = {
        "dense": dense,
        "sparse": zeros | {"w_v6": 1.0},
        "zero": zeros,
        "broken": dense | {"w_v2": math.nan},
    }
    return [
        {"model": name, "intercept": -0.5 if name != "zero" else 0.0, **weights}
        for name, weights in models.items()
    ]


def make_edge_case_tables():
    rng = random.Random(7)
    transactions = _make_transactions(rng)
    reports = _make_delivery_log(
        "report_id", [content for _, content in REPORTS], "written_at"
    )
    source_kinds = {
        1: "csv",
        2: "zip",
        3: "CSV",
        4: "zip ",
        5: None,
        6: "csv",
        7: "zip",
    }
    tables = {
        "transactions": _add_duplicates(transactions, rng),
        "incoming": _add_duplicates(_make_incoming(rng), rng),
        "model_scores": _add_duplicates(_make_scores(rng, transactions), rng),
        "csv_files": _make_delivery_log("file_id", CSV_CONTENTS),
        "zip_archives": _make_delivery_log("archive_id", ARCHIVES),
        "report_files": [
            row | {"file_path": name}
            for row, (name, _) in zip(reports, REPORTS * 3, strict=True)
        ],
        "sources": [
            {"source_id": id_, "source_name": kind and f"made/up{id_}", "kind": kind}
            for id_, kind in source_kinds.items()
        ],
        "saved_models": _make_models(rng),
    }
    return {
        name: _cast_class_to_int(pa.Table.from_pylist(rows))
        for name, rows in tables.items()
    }


def _cast_class_to_int(table):
    fields = (
        field.with_type(pa.int32()) if field.name == "class" else field
        for field in table.schema
    )
    return table.cast(pa.schema(fields))


def write_edge_case_tables(folder):
    for name, table in make_edge_case_tables().items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_empty_tables(folder):
    for name, table in make_edge_case_tables().items():
        pq.write_table(
            table if name in ("sources", "saved_models") else table.slice(0, 0),
            folder / f"{name}.parquet",
        )
    return str(folder)
