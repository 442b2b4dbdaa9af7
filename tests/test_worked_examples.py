"""Job tests on two small wikis, with hand-computed results for every status, outcome and tie."""

from datetime import UTC, date, datetime, timedelta

import pytest

from linkweave.cli import get_all_jobs
from linkweave.operators import changes
from tests.support import create_materialized_df, collect_sorted_rows

NEAR_MATCH_TITLE = "_CAFÉ__au lait"

DIRTY_TABLES = {
    "wiki_page": [
        (page_id, title, namespace, "markup", is_redirect)
        for page_id, title, namespace, is_redirect in [
            (1, "A", 0, "false"),
            (1, "A", 0, "false"),
            (2, "B", 0, "false"),
            (3, "Twin", 0, "false"),
            (4, "Twin", 0, "false"),
            (5, "To_A", 0, "true"),
            (6, "A", 1, "false"),
            (7, "Flagged", 0, "true"),
            (7, "Café au_lait", 0, "false"),
            (None, "No_id", 0, "false"),
        ]
    ],
    "wiki_redirect": [
        *(
            (2, 0, "B", None),
            (5, 0, "A", None),
            (8, 0, "Gone", None),
            (8, 0, "Lost", None),
        ),
        *(
            (9, 0, "Twin", None),
            (10, 1, "A", None),
            (11, 0, "To_A", None),
            (12, 0, "No_id", None),
        ),
        (None, 0, "B", None),
    ],
    "wiki_linktarget": [
        *(
            (101, "A", 0),
            (102, "B", 0),
            (103, "Twin", 0),
            (105, "To_A", 0),
            (106, "A", 1),
        ),
        *((108, NEAR_MATCH_TITLE, 0), (108, "Red", 0), (109, None, 0)),
    ],
    "wiki_pagelinks": [
        *((2, 0, 101), (2, 0, 105), (3, 0, 105), (3, 0, 105), (1, 0, 103), (5, 0, 102)),
        *((6, 1, 106), (1, 0, 108), (2, 0, 108), (1, 0, 109), (1, 0, 999)),
        *((None, 0, 102), (1, 0, None)),
    ],
}


def at(offset_minutes):
    """Return the timestamp ``offset_minutes`` minutes after 2024-03-04 23:00 UTC."""
    return datetime(2024, 3, 4, 23, tzinfo=UTC) + timedelta(minutes=offset_minutes)


def epoch_micros_at(offset_minutes):
    return int(at(offset_minutes).timestamp()) * 1_000_000


def page(page_id, title=None):
    return page_id, title or f"P{page_id}", 0, "markup", "false"


# The link target ID for page n is n + 100.
MUTUAL_PAIRS = [(1, 2), (2, 3), (2, 4), (5, 6), (7, 8)]
ONE_WAY_EDGES = [(1, 3), (1, 5), (1, 6), (3, 5), (9, 1), (2, 10)]
LINKS = sorted(
    (a, b + 100)
    for a, b in [*MUTUAL_PAIRS, *(pair[::-1] for pair in MUTUAL_PAIRS), *ONE_WAY_EDGES]
)
UNEDITED_LINKS = [link for link in LINKS if link not in [(1, 102), (4, 102)]]
COMPONENTS = {
    n: (ids[0], len(ids)) for ids in ([1, 2, 3, 4], [5, 6], [7, 8]) for n in ids
}

CLEAN_TABLES = {
    "wiki_page": list(map(page, range(1, 12))),
    "wiki_linktarget": [(n + 100, f"P{n}", 0) for n in range(1, 12)],
    "wiki_pagelinks": [(source, 0, target) for source, target in LINKS],
    "link_changes": [
        (1, at(0), at(0), "remove", 4, 0, 102),
        (2, at(10), at(71), "add", 5, 0, 101),
        (2, at(10), at(71), "add", 5, 0, 101),
        (4, at(70), at(70), "remove", 10, 0, 102),
        (3, at(70), at(130), "add", 10, 0, 102),
        (5, at(75), at(75), "Add", 11, 0, 101),
        (6, at(80), at(80), "add", 1, None, 102),
    ],
    "page_changes": [
        (1, at(0), at(0), "move", *page(3, "Moved")),
        (2, at(0), at(0), "delete", 6, None, None, None, None),
        (4, at(0), at(0), "delete", 12, None, None, None, None),
        (3, at(0), at(9), "create", *page(12)),
        (5, at(5), at(5), "move", *page(7, "Later")),
        (6, at(1), at(9), "move", *page(7, "Earlier")),
    ],
}

EXPECTED_ON_CLEAN = {
    "degree_distribution": [
        *(
            ("in", 0, 2, 1.0),
            ("in", 1, 4, 9 / 11),
            ("in", 2, 3, 5 / 11),
            ("in", 3, 2, 2 / 11),
        ),
        *(("mutual", 0, 3, 1.0), ("mutual", 1, 7, 8 / 11), ("mutual", 3, 1, 1 / 11)),
        *(
            ("out", 0, 2, 1.0),
            ("out", 1, 6, 9 / 11),
            ("out", 2, 1, 3 / 11),
            ("out", 4, 2, 2 / 11),
        ),
    ],
    "orphans_and_dead_ends": [
        (9, "P9", "orphan"),
        (10, "P10", "dead_end"),
        (11, "P11", "isolated"),
    ],
    "most_linked_articles": [(1, 2, "P2", 3), (2, 5, "P5", 3), (3, 1, "P1", 2)],
    "graph_summary": [(11, 16, 5, 0.625, 3, pytest.approx(-3 / 7))],
    "missing_backlinks": [(1, 3, 1)],
    "largest_components": [(1, 4), (5, 2)],
    "component_profiles": [
        (1, 4, 3, 0.5, 2, 3, "P2"),
        (5, 2, 1, 1.0, 5, 1, "P5"),
        (7, 2, 1, 1.0, 7, 1, "P7"),
    ],
    "component_directory": [
        (n, f"P{n}", *COMPONENTS.get(n, (None, 0))) for n in range(1, 12)
    ],
    "component_link_graph": [(1, 5, 3, 2)],
    "components_without_hubs": [
        *((1, 1, 1), (3, 3, 1), (4, 4, 1)),
        *((5, 5, 5), (6, 5, 5), (7, 7, 7), (8, 7, 7)),
    ],
    "pagelinks_merge": sorted(
        [
            (1, 102, None, 6),
            (5, 101, 0, 2),
            *((*link, 0, None) for link in UNEDITED_LINKS),
        ]
    ),
    "page_upsert": sorted(
        [
            *((*page(n), None) for n in (1, 2, 4, 5, 8, 9, 10, 11)),
            *((*page(3, "Moved"), 1), (*page(7, "Later"), 5)),
        ]
    ),
    "component_merges_and_splits": [(1, 1, 3, "merge"), (5, 1, 2, "merge")],
    "links_broken_by_page_edits": [
        (0, "P3", 3, "Moved", 2),
        (0, "P6", 6, None, 2),
        (0, "P7", 7, "Later", 1),
    ],
    "link_graph_refresh_job": [
        (1, 2, 1, False),
        (1, 5, 1, True),
        (2, 3, 1, False),
        (7, 8, 7, False),
    ],
    "link_history": sorted(
        [
            *(
                (*link, 1, None, None, None, None)
                for link in [(1, 102), *UNEDITED_LINKS]
            ),
            (4, 102, 1, None, epoch_micros_at(0), None, 1),
            (5, 101, 1, epoch_micros_at(10), None, 2, None),
            (10, 102, 1, epoch_micros_at(70), epoch_micros_at(70), 3, 4),
        ]
    ),
    "component_timeline": [
        (date(2024, 3, 4), 5, 7, 2, 5, 1, 1),
        (date(2024, 3, 5), 5, 7, 2, 5, 0, 0),
    ],
    "stream_link_activity": [
        (epoch_micros_at(0), 0, 1, 1, 1),
        (epoch_micros_at(60), None, 1, 0, 0),
        (epoch_micros_at(60), 0, 1, 1, 0),
    ],
    "stream_trending_targets": [
        (epoch_micros_at(-300), 1, 101, 1),
        *(
            (epoch_micros_at(60 * hour), *row)
            for hour in range(-4, 1)
            for row in [(1, 102, 2), (2, 101, 1)]
        ),
        (epoch_micros_at(60), 1, 102, 2),
    ],
}

JOB_OPTIONS = {
    "heavy_link_targets": {"min_share": 0.16},
    "most_linked_articles": {"top": 3},
    "largest_components": {"top": 2},
}


def test_classifies_component_splits_and_merges(spark):
    transitions = [(1, 1), (1, 1), (1, 3), (5, 3), (7, 7), (7, None), (None, 7)]
    schema = "old_component_id long, component_id long"
    result_df = changes.classify_component_changes(
        create_materialized_df(spark, transitions, schema)
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, "split"),
        (1, 3, 1, "split_and_merge"),
        (5, 3, 1, "merge"),
    ]
