"""Tests that materializing the link lookups joins each table on title only once."""

from linkweave.operators.links import LinkResolver
from linkweave.sources.inputs import Dump
from tests.messy_wiki import generate_messy_tables
from tests.support import collect_sorted_rows, write_inputs, written_plans


def test_materializing_both_lookups_joins_on_title_once(spark, tmp_path):
    resolver = LinkResolver.of(
        Dump.read(spark, write_inputs(tmp_path, **generate_messy_tables(seed=1)))
    )
    with written_plans() as plans:
        materialized_resolver = resolver.stored()
    assert (
        collect_sorted_rows(materialized_resolver.targets)
        == collect_sorted_rows(resolver.targets)
        != []
    )
    assert (
        collect_sorted_rows(materialized_resolver.hops)
        == collect_sorted_rows(resolver.hops)
        != []
    )
    assert sum("rd_title" in plan for plan in plans) == 1
