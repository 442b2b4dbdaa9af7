"""Generate a small random wiki with frequent data quality issues of every kind.

All data is synthetic, including the intentionally malformed JSON lines.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from linkweave.sources.schemas import DUMP_TABLES

_START = datetime(2024, 3, 10, 21, tzinfo=UTC)
_EDGE_CASE_IDS = [-7, 0, 2**40, 2**63 - 1]
_EDGE_CASE_TITLES = [
    "",
    "_",
    'say "hi", \\ 🙂',
    "Café",
    "Café",
    "CAFÉ",
    "a b",
    "_A__b ",
    "ｚ",
    "𝒜",
]
_MALFORMED_LINES = [
    "",
    " \t",
    "{",
    "retrying",
    "[]",
    "null",
    '{"page_id": 1} more',
    "{'lt_id': 1}",
]


def generate_messy_tables(seed: int, n_pages: int = 70) -> dict[str, list[tuple]]:
    """Generate rows for every input dataset, keyed by dataset name."""
    rng = random.Random(seed)
    ids = [*_EDGE_CASE_IDS, *rng.sample(range(1, 5 * n_pages), n_pages)]
    titles = [*_EDGE_CASE_TITLES, *(f"Page_{n}" for n in range(n_pages - 6))]

    def choose_namespace() -> int:
        return rng.choice([0, 0, 0, 0, 0, 0, 0, 0, 1, 4])

    def corrupt_rows(rows: list[tuple], n_protected: int = 0) -> list[tuple]:
        """Inject nulls after the first ``n_protected`` columns, then add duplicates and shuffle."""
        rows = [
            (
                *row[:n_protected],
                *(
                    None if rng.random() < 0.03 else value
                    for value in row[n_protected:]
                ),
            )
            for row in rows
        ]
        rows += rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    names = [(title, choose_namespace()) for title in titles]
    id_name_pairs = [
        *zip(ids, names),
        *((rng.choice(ids), rng.choice(names)) for _ in range(5)),
    ]
    pages = [
        (id_, *name, "markup", rng.choice(["true", "false", "False"]))
        for id_, name in id_name_pairs
    ]
    targets = [(n, *name) for n, name in enumerate(names)]
    targets += [
        (rng.randrange(len(names) + 5), rng.choice(titles).lower(), 0)
        for _ in range(12)
    ]
    redirects = [
        (id_, *rng.choice(names)[::-1], None) for id_ in rng.choices(ids, k=14)
    ]
    redirects += [(ids[n], 0, titles[rng.randrange(20, 26)], "") for n in range(18, 26)]

    def generate_link() -> tuple:
        source = rng.randrange(len(ids))
        nearby = source - source % 9 + rng.randrange(9)
        target = rng.choices([nearby, 12, rng.randrange(len(ids) + 8)], [20, 2, 1])[0]
        return ids[source], choose_namespace(), target

    def generate_change(change_id: int, actions: list[str]) -> tuple:
        event_time = _START + timedelta(
            seconds=1200 * rng.randrange(18) + rng.choice([0, 0, 0.5])
        )
        log_time = event_time + timedelta(
            seconds=rng.choice([0, 5, 3600, 3601, 90_000])
        )
        return change_id, event_time, log_time, rng.choice(actions)

    def generate_change_log(
        n_changes: int, actions: list[str], payloads: list[tuple]
    ) -> list[tuple]:
        rows = [
            (*generate_change(change_id, actions), *rng.choice(payloads))
            for change_id in range(n_changes)
        ]
        return corrupt_rows(rows, n_protected=4)

    links = [generate_link() for _ in range(7 * n_pages)]
    changed_links = [*rng.sample(links, 25), *(generate_link() for _ in range(35))]
    dump = dict(zip(DUMP_TABLES, map(corrupt_rows, [pages, links, redirects, targets])))
    return {
        **{f"wiki_{name}": rows for name, rows in dump.items()},
        "link_changes": generate_change_log(
            250, ["add", "add", "remove", "Add"], changed_links
        ),
        "page_changes": generate_change_log(
            60, ["create", "move", "delete", "ping"], pages
        ),
        "related_pairs": corrupt_rows(
            [(rng.choice(ids), rng.choice(ids)) for _ in range(n_pages)]
        ),
        "page_topics": [
            (id_, rng.choice(["sport", "arts", None]), rng.random() < 0.2)
            for id_ in ids[::2]
        ],
        "dump_lines": [
            (n, *line) for n, line in enumerate(_generate_export_lines(dump, rng))
        ],
    }


def _generate_export_lines(
    dump: dict[str, list[tuple]], rng: random.Random
) -> list[tuple[str, str]]:
    lines = [("notes/2024 =", '{"text": "another dataset"}')]
    for name, rows in dump.items():
        lines += [(name, line) for line in _MALFORMED_LINES]
        for row in rows:
            fields = dict(zip(DUMP_TABLES[name].names, row))
            if rng.random() < 0.05:
                fields[rng.choice(list(fields))] = rng.choice(["12", False, 2**35, 7])
            if rng.random() < 0.1:
                fields |= rng.choice(
                    [{"size": 1.5}, {"size": 2}, {"Size": [1]}, {"more": {}}]
                )
            text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
            lines.append((name, text[:-3] if rng.random() < 0.02 else text))
    return lines
