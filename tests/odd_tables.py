"""Copy the tables and inject edge cases. All injected data, including the malformed CSV lines, is synthetic."""

import shutil
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from pricewright.houses.schema import (
    CODE_COLUMNS,
    ORDINAL_COLUMNS,
    MEASURE_COLUMNS,
    NOMINAL_COLUMNS,
    YEAR_COLUMNS,
)
from tests.support import INF, NAN

EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, -3.0, -1.0, -0.5, -0.0, 2.5]
EDGE_CASE_STRINGS = [
    None,
    "",
    " RL",
    "rl",
    "NA",
    "a.b`c",
    'it\'s "so" \\',
    "${env:HOME}",
    "x=y",
    "é",
    "é",
    "\U0001f3e0",
    "～",
]
EDGE_CASE_FIELDS = [
    "+7",
    "1e3",
    ".5",
    "5.",
    "1.5",
    " 1",
    "None",
    "inf",
    "1d",
    "0x1",
    "9" * 19,
]
EDGE_CASE_QUOTING = ['"12"', '""', '"NA"', '1"', '"1"2', '"a\nb"']

# Consecutive keys of this magnitude collide when cast to double.
HUGE_KEY = 2**60


def _inject_house_edge_cases(rows: list[dict], random: Random) -> list[dict]:
    for row in rows:
        row["kitchen_abv_gr"] = 0.1
        if random.random() < 1 / 3:
            row["neighborhood"] = "Quorramere"
    for columns, values in [
        ([*MEASURE_COLUMNS, "sale_price"], EDGE_CASE_NUMBERS),
        ([*YEAR_COLUMNS, *CODE_COLUMNS], [None, -1]),
        (ORDINAL_COLUMNS, EDGE_CASE_STRINGS[:5]),
        ([*NOMINAL_COLUMNS[:2], "garage_type", "sale_type"], EDGE_CASE_STRINGS),
    ]:
        for column in (name for name in columns if name in rows[0]):
            for value in random.sample(values, len(values) - 1):
                random.choice(rows)[column] = value
    rows[0] = dict.fromkeys(rows[0]) | {"house_id": rows[0]["house_id"]}
    for offset, row in enumerate(rows[-len(rows) // 3 :]):
        row["house_id"] = HUGE_KEY + offset
    return [*rows, rows[1] | {"house_id": -5}]


def _inject_line_edge_cases(rows: list[dict], random: Random) -> list[dict]:
    well_formed_rows = [
        row
        for row in rows
        if row["line_text"].count(",") == 80 and row["line_text"][0].isdigit()
    ]
    lines = [
        "",
        ",",
        "," * 80,
        "house_id,",
        well_formed_rows[0]["line_text"] + "\n",
        well_formed_rows[0]["line_text"] + ",",
    ]
    for position in (0, 1, 32, 57, 80):
        for field in (*EDGE_CASE_FIELDS, *EDGE_CASE_QUOTING):
            fields = random.choice(well_formed_rows)["line_text"].split(",")
            lines.append(",".join([*fields[:position], field, *fields[position + 1 :]]))
    lines += ["77," + row["line_text"].partition(",")[2] for row in well_formed_rows]
    return [
        *rows,
        *(
            random.choice(well_formed_rows) | {"line_id": 10**6 + n, "line_text": line}
            for n, line in enumerate(lines)
        ),
    ]


def _inject_estimate_edge_cases(rows: list[dict], random: Random) -> list[dict]:
    hot_key = rows[10]["house_id"]
    overrides = [{"estimate": value} for value in EDGE_CASE_NUMBERS]
    overrides += [
        {"house_id": None, "estimator": "no pairs"},
        *[{"house_id": hot_key}] * (len(rows) // 2),
    ]
    new_rows = [
        random.choice(rows) | override | {"estimate_id": 10**6 + n}
        for n, override in enumerate(overrides)
    ]
    return [*rows, *new_rows, *[new_rows[-1]] * 100, *rows[:20]]


def _inject_image_edge_cases(rows: list[dict], random: Random) -> list[dict]:
    saturated_line = ",".join(["999"] * 785)
    lines = [
        "",
        saturated_line,
        saturated_line + "\n",
        saturated_line + ",",
        saturated_line + "9",
        " " + saturated_line,
        saturated_line.replace("999", "007"),
    ]
    return [
        *rows,
        *({"image_id": 10**6 + n, "line_text": line} for n, line in enumerate(lines)),
    ]


def _inject_token_edge_cases(rows: list[dict], random: Random) -> list[dict]:
    for row in rows[5:]:
        row["source_set"] = random.choice(["test", "Train"])
    token_lists = [None, [], [None], [9999, 0, 10_000, -1, 0, None]]
    return [
        *rows,
        *(
            {"list_id": -n, "source_set": "train", "token_ids": ids}
            for n, ids in enumerate(token_lists)
        ),
    ]


def write_edge_case_tables(source: Path, target: Path) -> str:
    """Write each fact table as a directory of three Parquet files with edge-case values, large keys and key skew."""
    random = Random(7)
    for name, inject_edge_cases in {
        "house_train": _inject_house_edge_cases,
        "house_score": _inject_house_edge_cases,
        "sale_file_lines": _inject_line_edge_cases,
        "price_estimates": _inject_estimate_edge_cases,
        "image_lines": _inject_image_edge_cases,
        "token_lists": _inject_token_edge_cases,
    }.items():
        table = pq.read_table(source / f"{name}.parquet")
        rows = inject_edge_cases(table.to_pylist(), random)
        random.shuffle(rows)
        table_dir = target / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"{part}.parquet",
            )
    for name in ("rank_maps", "model_recipes", "net_weights"):
        shutil.copyfile(source / f"{name}.parquet", target / f"{name}.parquet")
    return str(target)
