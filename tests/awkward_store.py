"""Build a copy of a sample store with edge cases that production data may contain. All injected values are synthetic."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from caseloom.plans.inputs_sql import FILES, columns

EDGE_CASE_DATES = [
    "0001-01-01",
    "9999-12-31",
    "1582-10-10",
    "0000-01-01",
    "2023-01-01\n",
    "２０２３-01-01",
    "2023-13-01",
    "",
]
EDGE_CASE_TEXTS = [
    "None",
    "",
    " ",
    "a\r",
    "a\r\nb",
    "\n",
    '"',
    "\\",
    "${x}",
    "\U0001d40e",
    "￮",
    "it's, so",
]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, -0.0, 65504.0, -800.0, None]


def _inject_values(rows: list[dict], column: str, values: list, offset: int) -> None:
    for i, value in enumerate(values):
        rows[(offset + 3 * i) % len(rows)][column] = value


def _make_edge_case_rows(table: pa.Table, table_name: str) -> list[dict]:
    keys = ["case_id", *columns(table_name, "indexes")]
    rows = list(
        {tuple(row[key] for key in keys): row for row in table.to_pylist()}.values()
    )
    for row in rows:
        row["case_id"] += 2**60 * (row["case_id"] % 7 == 0)
    for offset, column in enumerate(table.column_names):
        if column in columns(table_name, "dates"):
            _inject_values(
                rows,
                column,
                EDGE_CASE_DATES[3:] if table_name == "case_base" else EDGE_CASE_DATES,
                offset,
            )
        elif pa.types.is_string(table[column].type) and len(table[column].unique()) > 2:
            _inject_values(rows, column, EDGE_CASE_TEXTS, offset)
        elif pa.types.is_floating(table[column].type) and offset % 2 == 0:
            _inject_values(rows, column, EDGE_CASE_NUMBERS, offset)
        elif column in keys[1:]:
            _inject_values(rows, column, [-1 - offset, 70_000 + offset], offset)
    # Add skew: duplicates of a single row make up a third of each history table.
    return rows + [rows[5]] * (len(rows) // 2 if keys[1:] else 0)


def _make_edge_case_trees(table: pa.Table) -> list[dict]:
    trees = [
        tree
        for tree in table.to_pylist()
        if (tree["model_group"], tree["fold"]) != ("a2", 4)
    ]
    edge_case_splits = [
        None,
        {"feature": None, "threshold": 0.0},
        {"feature": "eir_270l"},
        {"feature": "EIR_270L", "threshold": 0.0},
        {"feature": "eir_270l", "threshold": -1.0, "category": "0.0"},
        {"feature": "credtype_322l", "threshold": -1.0},
        {"feature": "credtype_322l", "category": ""},
    ]
    for tree in trees:
        if 0 < tree["tree_num"] <= len(edge_case_splits):
            tree["splits"][0] = edge_case_splits[tree["tree_num"] - 1]
        elif tree["tree_num"] == 10:
            tree["leaf_values"] = [None, *tree["leaf_values"][1:3]]
        elif tree["tree_num"] == 12:
            tree["tree_num"] = 11
    return trees


def write_edge_case_store(source: Path, target: Path) -> None:
    """Write each table as a folder of three files, distributing each case's rows across them."""
    for table_name in [*FILES, "saved_trees"]:
        table = pq.read_table(source / f"{table_name}.parquet")
        rows = (
            _make_edge_case_trees(table)
            if table_name == "saved_trees"
            else _make_edge_case_rows(table, table_name)
        )
        folder = target / f"{table_name}.parquet"
        folder.mkdir()
        for i in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[i::3][::-1], table.schema),
                folder / f"part-{i}.parquet",
            )
