"""Test that the backlink index deduplicates links and resolves each title only once."""

from linkweave.plans.links import backlink_index
from tests.support import collect_sorted_rows, write_inputs, written_plans

# Synthetic bad records: nulls, duplicates, and a redirect with multiple targets.
PAGES = [(1, "A"), (1, "A"), (None, "A"), (2, ""), (3, "R"), (4, None), (None, "Lost")]
TARGETS = [
    (10, "A"),
    (11, "A"),
    (None, "A"),
    (20, ""),
    (30, "R"),
    (40, None),
    (50, "Lost"),
]
REDIRECTS = [(3, "A"), (3, "A"), (3, ""), (3, "R"), (3, None), (2, "Lost"), (None, "A")]
LINKS = [
    (2, 10),
    (2, 11),
    (1, 30),
    (1, 30),
    (4, 20),
    (None, 10),
    (1, None),
    (1, 40),
    (1, 50),
]


def write_wiki(root):
    return write_inputs(
        root,
        wiki_page=[(*page, 0, None, None) for page in PAGES],
        wiki_linktarget=[(*target, 0) for target in TARGETS],
        wiki_redirect=[(source, 0, title, None) for source, title in REDIRECTS],
        wiki_pagelinks=[(source, 0, target) for source, target in LINKS],
    )


def test_direct_and_redirected_backlinks_share_one_title_join(spark, tmp_path):
    with written_plans() as plans:
        backlink_index(spark, write_wiki(tmp_path))
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert sum("lt_title" in scan for scan in scans) == 1


def test_backlinks_are_unique_despite_nulls_duplicates_and_ambiguous_redirects(
    spark, as_if_large, tmp_path
):
    assert collect_sorted_rows(backlink_index(spark, write_wiki(tmp_path))) == [
        (1, 1, 2, "", None),
        (1, 2, 1, "A", 3),
        (2, 1, 1, "A", 3),
        (2, 2, 4, None, None),
        (3, 1, 1, "A", None),
    ]
