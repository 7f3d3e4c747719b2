"""File sources on files the tests write themselves (made-up content)."""

from __future__ import annotations

import json
import os

from tidepool.sources import files, tables


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_inventory_skips_hidden_files_and_recurses(spark, scratch):
    folder = f"{scratch}/feed"
    write(f"{folder}/a-01.json", '{"x": 1}\n')
    write(f"{folder}/sub/b-02.json", '{"x": 2}\n{"x": 3}\n')
    write(f"{folder}/_SUCCESS", "")
    write(f"{folder}/.hidden", "x")
    rows = files.file_inventory(spark, folder).collect()
    assert sorted(os.path.basename(r.path) for r in rows) == ["a-01.json", "b-02.json"]
    assert {os.path.basename(r.path): r.length for r in rows} == {"a-01.json": 9, "b-02.json": 18}


def test_contents_are_exact_bytes(spark, scratch):
    folder = f"{scratch}/feed"
    write(f"{folder}/a.txt", "héllo\n")
    write(f"{folder}/_meta", "skip me")
    (row,) = files.file_contents(spark, folder).collect()
    assert bytes(row.content) == "héllo\n".encode() and row.length == len("héllo\n".encode())


def test_text_lines_and_lineage(spark, scratch):
    folder = f"{scratch}/events"
    write(f"{folder}/events-01.json", '{"time": 1, "action": "Open"}\n{"time": 2, "action": null}\n')
    write(f"{folder}/events-02.json", '{"time": 3, "action": "Close"}\n')
    lines = [json.loads(r.value) for r in files.text_lines(spark, folder).collect()]
    assert sorted(d["time"] for d in lines) == [1, 2, 3]
    counts = {r.landing: r.rows for r in files.rows_per_source_file(spark, folder, fmt="json").collect()}
    assert counts == {1: 2, 2: 1}


def test_raw_csv_keeps_header_and_does_not_split_semicolons(spark, scratch):
    path = f"{scratch}/books.csv"
    write(path, "book_id;title\nB01;Sea, Sky\n")
    rows = files.csv_raw(spark, path).collect()
    assert rows[0][0] == "book_id;title"
    assert tuple(rows[1]) == ("B01;Sea",)  # one column, as many as the first line has
