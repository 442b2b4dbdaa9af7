"""Tests that the timeline stores pairs per date range rather than per day."""

from datetime import UTC, datetime, timedelta

from linkweave.operators import history
from linkweave.plans import updates, updates_sql
from linkweave.sources.inputs import Dump, read_input
from tests.messy_wiki import generate_messy_tables
from tests.support import assert_matches_sql, collect_sorted_rows, write_inputs


def test_three_date_ranges_produce_at_most_three_rows_per_pair(spark, tmp_path):
    tables = generate_messy_tables(seed=3)
    start_time = datetime(2024, 1, 1, tzinfo=UTC)
    tables["link_changes"] = [
        (change_id, start_time + timedelta(days=change_id % 130), *rest)
        for change_id, _, *rest in tables["link_changes"]
    ]
    wiki = write_inputs(tmp_path, **tables)
    changes_df = read_input(spark, wiki, "link_changes")
    days = history.get_change_dates(changes_df)
    pairs = collect_sorted_rows(
        history.compute_daily_pairs(Dump.read(spark, wiki), changes_df, days).select(
            "src", "dst"
        )
    )
    assert len(days) == 130
    assert 0 < len(pairs) <= 3 * len(set(pairs))
    timeline_df = updates.component_timeline(spark, wiki)
    assert_matches_sql(timeline_df, wiki, updates_sql.COMPONENT_TIMELINE)
