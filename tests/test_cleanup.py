"""Test that dump cleanup classifies every row with few table scans and shuffles."""

import pytest

from linkweave.operators import cleanup
from linkweave.sources.inputs import Dump
from tests.support import stages_run, collect_sorted_rows, write_inputs


def test_only_non_identical_duplicates_are_compared_again(spark, tmp_path):
    unique_rows = [(source, 0, 1) for source in range(3, 500)]
    dirty_rows = [
        (None, 0, 1),
        (None, 0, 1),
        (1, 0, 1),
        (1, 0, 1),
        (2, None, 1),
        (2, 4, 1),
        (2, 4, 1),
    ]
    dump = Dump.read(
        spark, write_inputs(tmp_path, wiki_pagelinks=dirty_rows + unique_rows)
    )
    classified = cleanup.classify_rows(dump)
    with stages_run(spark) as stages:
        actual = collect_sorted_rows(
            cleanup.get_rejected_rows(dump.pagelinks, classified.pagelinks)
        )
    outcomes = [
        "incomplete",
        "incomplete",
        "dangling",
        "repeat",
        "dangling",
        "repeat",
        "repeat",
    ]
    outcomes += ["dangling"] * len(unique_rows)
    assert actual == [
        (*row, outcome) for row, outcome in zip(dirty_rows + unique_rows, outcomes)
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < len(unique_rows) / 10


# Synthetic bad records, each with its expected outcome.
ROWS_WITH_OUTCOMES = {
    "wiki_page": [
        (1, "A", 0, None, "false", "kept"),
        (1, "A", 0, "markup", "false", "repeat"),
        (1, None, 0, "markup", "false", "incomplete"),
        (1, None, 0, "markup", "true", "incomplete"),
        (None, "A", 0, None, None, "incomplete"),
        (2, "", 0, None, None, "kept"),
        (3, "C", 0, None, None, "conflict"),
        (3, "C", None, None, None, "incomplete"),
        (3, "D", 0, None, None, "conflict"),
        (4, "D", 0, None, None, "conflict"),
        (4, "D", 0, None, None, "repeat"),
        (5, "D", 1, None, None, "kept"),
    ],
    "wiki_linktarget": [
        (1, "A", 0, "kept"),
        *[(1, None, 0, "incomplete")] * 2,
        (2, "B", 0, "conflict"),
        (2, "B", 1, "conflict"),
    ],
    "wiki_redirect": [
        (1, 0, "Gone", None, "conflict"),
        (1, 0, "", None, "conflict"),
        (2, 0, "A", None, "kept"),
        (2, 0, "A", "Top", "repeat"),
        (2, None, "A", None, "incomplete"),
        (3, 0, "A", None, "dangling"),
        (5, 0, "C", None, "dangling"),
    ],
    "wiki_pagelinks": [
        (1, 0, 1, "kept"),
        *[(1, 0, 1, "repeat")] * 30,
        (2, None, 1, "kept"),
        (2, 4, 1, "repeat"),
        (2, 0, 2, "dangling"),
        (3, 0, 1, "dangling"),
        (3, 0, 1, "repeat"),
        *[(None, 0, 1, "incomplete")] * 20,
        (None, 4, 1, "incomplete"),
        (None, None, 1, "incomplete"),
        (None, None, None, "incomplete"),
    ],
}
