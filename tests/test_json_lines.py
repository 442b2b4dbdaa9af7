"""Test strict JSON Lines parsing. The corrupt lines here are synthetic test data."""

import json
import random

import pyarrow.parquet as pq
import pytest

from linkweave.plans import components, formats, links
from linkweave.sources import json_export
from linkweave.sources.inputs import MissingDatasetError
from linkweave.sources.schemas import DUMP_TABLES, LINKTARGET
from linkweave.sources.workspace import Workspace
from tests.support import collect_sorted_rows, write_inputs

NULL_FIELDS = (None, None, None)
# Maps each input line to its expected (lt_id, lt_title, lt_namespace, status).
EXPECTED_BY_LINE = {
    '{"lt_id": 1, "lt_title": " A ", "lt_namespace": 0}': (1, " A ", 0, "loaded"),
    '\t{"lt_namespace": -2, "more": [{"lt_id": 5}], "lt_id": null} ': (
        None,
        None,
        -2,
        "loaded",
    ),
    r'{"lt_id": 2, "lt_title": "\"é🙂\\"}': (2, '"é🙂\\', None, "loaded"),
    '{"lt_id": 9223372036854775807, "lt_title": false}': (
        2**63 - 1,
        "false",
        None,
        "loaded",
    ),
    '{"LT_ID": 3, "lt_title": 12}': (None, "12", None, "loaded"),
    '{"lt_id": "x", "lt_id": 4, "lt_title": "a", "lt_title": "b"}': (
        4,
        "b",
        None,
        "loaded",
    ),
    '{"lt_id": 5, "_end_of_line": "a field like any other"}': (5, None, None, "loaded"),
    "{}": (*NULL_FIELDS, "loaded"),
    '{"lt_id": 4, "lt_id": "4", "lt_title": "A"}': (None, "A", None, "mistyped"),
    '{"lt_id": 1.0, "lt_namespace": 1e1}': (*NULL_FIELDS, "mistyped"),
    '{"lt_id": 6, "lt_namespace": 2147483648}': (6, None, None, "mistyped"),
    '{"lt_id": 9223372036854775808}': (*NULL_FIELDS, "mistyped"),
    '{"lt_id": [7], "lt_namespace": true, "lt_title": "A"}': (
        None,
        "A",
        None,
        "mistyped",
    ),
    '{"lt_id": ""}': (*NULL_FIELDS, "mistyped"),
    '{"lt_id": 1, "lt_title": "cut': (*NULL_FIELDS, "malformed"),
    '{"lt_id": 1': (*NULL_FIELDS, "malformed"),
    '{"lt_id": 1, "more": [2': (*NULL_FIELDS, "malformed"),
    '{"lt_id": 1} trailing': (*NULL_FIELDS, "malformed"),
    '{"lt_id": 1}{"lt_id": 2}': (*NULL_FIELDS, "malformed"),
    '{"lt_id": 1}, {"lt_id": 2}': (*NULL_FIELDS, "malformed"),
    '{"lt_id": 1}, {}]': (*NULL_FIELDS, "malformed"),
    '[{"lt_id": 1}]': (*NULL_FIELDS, "malformed"),
    '{"lt_id": 1,}': (*NULL_FIELDS, "malformed"),
    '{"lt_id": NaN}': (*NULL_FIELDS, "malformed"),
    '{"lt_id": 01}': (*NULL_FIELDS, "malformed"),
    r'{"lt_title": "bad \q escape", "lt_id": 1}': (*NULL_FIELDS, "malformed"),
    "{'lt_id': 1}": (*NULL_FIELDS, "malformed"),
    "null": (*NULL_FIELDS, "malformed"),
    '""': (*NULL_FIELDS, "malformed"),
    "7": (*NULL_FIELDS, "malformed"),
    "": (*NULL_FIELDS, "blank"),
    " \t ": (*NULL_FIELDS, "blank"),
}


def write_export(root, *lines):
    return write_inputs(
        root, dump_lines=[(n, "linktarget", line) for n, line in enumerate(lines)]
    )


def corrupt_line(line, rng):
    """Apply one to three random character insertions, replacements or deletions to the line."""
    for _ in range(rng.randint(1, 3)):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", *'{}[]",:\\ \t-.e0x'])
            + line[pos + rng.randrange(2) :]
        )
    return line


def parse_with_python(line):
    """Return ``lt_id``, ``lt_namespace`` and the parse status using Python's JSON parser."""
    try:
        fields = json.loads(line, parse_constant=int)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return None, None, "malformed" if line.strip(" \t") else "blank"
    raw_values = fields.get("lt_id"), fields.get("lt_namespace")
    typed_values = tuple(
        value if type(value) is int and -limit <= value < limit else None
        for value, limit in zip(raw_values, (2**63, 2**31))
    )
    return *typed_values, "loaded" if typed_values == raw_values else "mistyped"


def test_randomly_corrupted_lines_match_python_parser(spark):
    rng = random.Random(8)
    corrupted_lines = {
        corrupt_line(line, rng) for line in EXPECTED_BY_LINE for _ in range(2000)
    }
    lines_df = spark.createDataFrame(zip(corrupted_lines), "raw_line string")
    rows = collect_sorted_rows(
        json_export.parse_lines(lines_df, LINKTARGET).drop("lt_title")
    )
    assert len(rows) == len(corrupted_lines)
    assert [row for row in rows if row[1:] != parse_with_python(row[0])] == []


def test_parses_fields_and_status_for_each_line(spark):
    lines_df = spark.createDataFrame(zip(EXPECTED_BY_LINE), "raw_line string")
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(json_export.parse_lines(lines_df, LINKTARGET))
    } == EXPECTED_BY_LINE


def test_schema_inference_reports_source_field_names_and_types(spark, tmp_path):
    root = write_export(
        tmp_path,
        '{"id": 1, "ID": 1, "ratio": 1, "huge": 1, "mixed": "", "none": null, "empty": {}}',
        '{"id": 2, "ratio": 1.0, "huge": 9999999999999999999, "mixed": 3, "flag": true, "a.b": []}',
        '{"id": "first", "id": 3, "ID": 1, "ID": null, "empty": {"x": 1, "x": 2}, "quoted": "4"}',
        '{"ghost": 1} trailing',
        '[{"ghost": 1}]',
    )
    inferred_fields = {
        row[1]: row[2:]
        for row in collect_sorted_rows(formats.scan_json_inferred(spark, root))
    }
    assert inferred_fields == {
        "id": ("bigint", 3),
        "ID": ("bigint", 1),
        "ratio": ("double", 2),
        "huge": ("double", 2),
        "mixed": ("string", 2),
        "none": ("string", 0),
        "empty": ("struct", 2),
        "flag": ("boolean", 1),
        "a.b": ("array", 1),
        "quoted": ("string", 1),
    }


def test_schema_inference_on_empty_input_returns_no_fields(spark, tmp_path):
    assert formats.scan_json_inferred(spark, write_export(tmp_path)).isEmpty()


def test_ingest_writes_valid_rows_and_quarantines_invalid_lines(spark, tmp_path):
    root = write_export(tmp_path / "in", *EXPECTED_BY_LINE)
    workspace = Workspace(spark, tmp_path / "out")
    for _ in range(2):
        formats.json_to_parquet_ingest(spark, root, workspace.root.uri)
    valid_rows = [
        expected[:3]
        for expected in EXPECTED_BY_LINE.values()
        if expected[3] == "loaded"
    ]
    assert sorted(
        collect_sorted_rows(workspace.read("wiki_linktarget")), key=str
    ) == sorted(valid_rows, key=str)
    assert collect_sorted_rows(workspace.read("quarantine")) == [
        (line_number, line, expected[3], "linktarget")
        for line_number, (line, expected) in enumerate(EXPECTED_BY_LINE.items())
        if expected[3] in ("malformed", "mistyped")
    ]
    assert links.mutual_links(spark, workspace.root.uri).isEmpty()


def test_missing_dataset_error_includes_dataset_name(spark, tmp_path):
    with pytest.raises(MissingDatasetError, match="dataset page is missing"):
        components.json_link_graph_job(spark, write_export(tmp_path, "{}"))


def test_reads_export_with_one_file_per_table(spark, tmp_path):
    tables = {
        "page": [(4, "D", 0), (5, "E", 0)],
        "linktarget": [(1, "D", 0), (2, "E", 0)],
        "pagelinks": [(4, 0, 2), (5, 0, 1)],
        "redirect": [],
    }
    for name, rows in tables.items():
        lines = (json.dumps(dict(zip(DUMP_TABLES[name].names, row))) for row in rows)
        (tmp_path / f"{name}.jsonl").write_text("\r\n".join(lines))
    assert collect_sorted_rows(components.json_link_graph_job(spark, tmp_path)) == [
        (4, 4),
        (5, 4),
    ]
    assert ("page", "page_id", "bigint", 2) in collect_sorted_rows(
        formats.scan_json_inferred(spark, tmp_path)
    )
    loaded_counts = formats.json_to_parquet_ingest(spark, tmp_path).select(
        "dataset", "n_loaded"
    )
    assert dict(collect_sorted_rows(loaded_counts)) == {
        name: len(rows) for name, rows in tables.items()
    }


def test_jsonl_folder_ingest_preserves_all_fields(spark, tmp_path):
    lines = [
        '{"id": "first", "id": 1, "ID": 2.5, "a.b": 7, "deep": {"x": [1.5], "OBJECT<": null}}',
        '{"id": 2, "ID": 1, "a.b": "7", "empty": {}, "list": [1, "x"], "_corrupt_record": true}',
        '{"id": 3} damaged',
    ]
    (tmp_path / "odd.jsonl").write_text("\n".join(lines))
    (tmp_path / "blank.jsonl").write_text("{}")
    profile = collect_sorted_rows(
        formats.jsonl_folder_ingest(spark, tmp_path, tmp_path / "out")
    )
    assert {row[1]: row[2:] for row in profile} == {
        "id": (2, 0, 2, 1.0, 2.0, None, None),
        "ID": (2, 0, 2, 1.0, 2.5, None, None),
        "a.b": (2, 0, 1, None, None, "7", "7"),
        "_corrupt_record": (2, 1, 1, None, None, None, None),
        **dict.fromkeys(
            ["deep", "empty", "list"], (2, 1, None, None, None, None, None)
        ),
    }
    output_columns = (
        pq.read_table(tmp_path / "out/tables/odd").sort_by("id").to_pydict()
    )
    assert output_columns["deep"] == [{"OBJECT<": None, "x": [1.5]}, None]
    assert output_columns["list"] == [None, ["1", "x"]]
