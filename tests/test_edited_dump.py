"""Applying change logs to a dump shuffles the link table as little as possible."""

from datetime import UTC, datetime

from linkweave.operators import changes
from linkweave.sources.inputs import Dump, read_input
from tests.support import (
    LARGE_INPUT_CONFIG,
    settings,
    stages_run,
    collect_sorted_rows,
    write_inputs,
)

NO_BROADCAST_CONFIG = {
    **LARGE_INPUT_CONFIG,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def test_deduplicates_links_and_applies_changes_in_one_shuffle(spark, tmp_path):
    timestamp = datetime(2024, 3, 5, 12, tzinfo=UTC)
    link_changes = [
        (1, timestamp, timestamp, "remove", 0, 0, 0),
        (2, timestamp, timestamp, "add", 1, 0, 1),
    ]
    link_changes.append((3, timestamp, timestamp, "add", 1000, 0, 1000))
    links = [(n, 0, n) for n in range(1000)] * 2
    wiki = write_inputs(tmp_path, wiki_pagelinks=links, link_changes=link_changes)
    change_logs = [
        read_input(spark, wiki, name) for name in ("page_changes", "link_changes")
    ]
    with settings(spark, NO_BROADCAST_CONFIG), stages_run(spark) as stages:
        updated_dump = changes.apply_change_logs(Dump.read(spark, wiki), *change_logs)
    assert collect_sorted_rows(updated_dump.pagelinks) == [
        (n, n) for n in range(1, 1001)
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1500
