"""Running aggregates split only hot groups across partitions."""

from linkweave.operators.skew import running_row_count, add_running_aggregates
from tests.support import stages_run, create_materialized_df, collect_sorted_rows

ROW_SCHEMA = "key long, value long"


def test_small_groups_are_shuffled_once(spark):
    rows = [(key, value) for key in range(100) for value in range(5)]
    input_df = create_materialized_df(spark, rows, ROW_SCHEMA)
    with stages_run(spark) as stages:
        numbered_rows = collect_sorted_rows(
            add_running_aggregates(
                input_df, ["key"], ["value"], place=running_row_count()
            )
        )
    assert numbered_rows == [(key, value, value + 1) for key, value in rows]
    assert sum(stage.shuffleWriteRecords() for stage in stages) == len(rows)


def test_hot_group_detection_does_not_recount_rows(spark, as_if_large):
    rows = [(key, value) for key in range(100) for value in range(5)]
    input_df = create_materialized_df(spark, rows, ROW_SCHEMA)
    with stages_run(spark) as stages:
        add_running_aggregates(input_df, ["key"], ["value"], place=running_row_count())
    assert sum(stage.inputRecords() for stage in stages) == 2 * len(rows)


def test_assigns_row_numbers_in_hot_null_and_small_groups(spark, as_if_large):
    group_sizes = {None: 200, 1: 200, 2: 3, 3: 1}
    rows = [(key, value) for key, size in group_sizes.items() for value in range(size)]
    numbered_df = add_running_aggregates(
        create_materialized_df(spark, rows, ROW_SCHEMA),
        ["key"],
        ["value"],
        place=running_row_count(),
    )
    assert collect_sorted_rows(numbered_df) == [
        (key, value, value + 1) for key, value in rows
    ]


def test_supports_hot_group_with_struct_key(spark, as_if_large):
    input_df = spark.range(200).selectExpr("struct(1 AS a, 2 AS b) AS key", "id")
    numbered_df = add_running_aggregates(
        input_df, ["key"], ["id"], place=running_row_count()
    )
    assert collect_sorted_rows(numbered_df.drop("key")) == [
        (value, value + 1) for value in range(200)
    ]
