"""Types of CSV columns found from their values, on files made up for the tests."""

import random

import pytest

from tabml.sources import inference

HEADER = "id,big,share,when,note,none"
LINES = [
    "1,1,0.5,2024-01-31 10:00:00,\"a, b\",",
    "-2147483648,+9223372036854775807,2,2024-02-29 00:00:00,NA",
    "2147483647,7,-3.25,,12,,extra",
    ",,,,,",
    HEADER,
    "",
    "3\r",
]


def types_of(spark, folder, files):
    for i, lines in enumerate(files):
        (folder / f"{i}.csv").write_text("\n".join([HEADER, *lines]), newline="")
    names, fields = inference.read_fields(spark, str(folder))
    types = inference.column_types(fields, names)
    return [tuple(r) for r in types.collect()], inference.typed_rows(fields, types)


def test_narrowest_types_and_typed_rows_in_any_order(spark, tmp_path):
    want = [(1, "id", "int", 4, 4), (2, "big", "bigint", 3, 3), (3, "share", "double", 3, 3), (4, "when", "timestamp", 2, 0), (5, "note", "string", 3, 1), (6, "none", "string", 0, 0)]
    results = []
    for seed in range(3):
        lines = random.Random(seed).sample(LINES, len(LINES))
        folder = tmp_path / str(seed)
        folder.mkdir()
        types, table = types_of(spark, folder, [lines[:seed], lines[seed:]])
        assert types == want
        assert [f.dataType.simpleString() for f in table.schema] == [t[2] for t in want]
        results.append(sorted(map(str, table.collect())))
    assert results[0] == results[1] == results[2] and len(results[0]) == 5
    assert any("note='a, b'" in row for row in results[0])


@pytest.mark.parametrize("value,data_type,numeric", [("2147483648", "bigint", 1), ("9223372036854775808", "double", 1), (" 5", "string", 0), ("5.", "string", 0), ("2024-13-01 00:00:00", "string", 0), ("1e5", "string", 0), ("NaN", "string", 0), ("0.7d", "string", 0)])
def test_borders_between_types(spark, tmp_path, value, data_type, numeric):
    types, _ = types_of(spark, tmp_path, [[f"1,{value}"]])
    assert types[1] == (2, "big", data_type, 1, numeric)


def test_files_without_data(spark, tmp_path):
    types, table = types_of(spark, tmp_path, [[], []])
    assert [t[1:] for t in types] == [(name, "string", 0, 0) for name in HEADER.split(",")] and table.collect() == []
    empty = tmp_path / "empty"
    empty.mkdir()
    (empty / "a.csv").write_text("")
    assert inference.load_csv(spark, str(empty), str(tmp_path / "table")).collect() == []
