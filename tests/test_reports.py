"""Edge-case tests for audits, sketches and the payment failure model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace.audit.delivery import find_lifecycle_violations
from millrace.audit.reconcile import (
    audit_stage_table,
    reconcile_rows_by_date,
    find_schema_mismatches,
)
from millrace.inference.json_payloads import merge_value_types, count_value_types
from millrace.monitor.sketches import profile_columns, find_hot_keys
from millrace.operators.frames import create_local_df
from millrace.plans.spec import ColumnSpec, TableSpec
from millrace.serve.payment_risk import FailureModel
from millrace.serve.queries import payment_failure_model
from millrace.stage.transform import build_stage_rows
from millrace.storefront import stage_spec
from tests.support import event, make_events_df, make_message, make_messages_df, values

SPEC = stage_spec("orders", "unused", "avro")


def test_schema_mismatches_list_missing_columns_first_and_ignore_type_formatting():
    declared_types = {"id": " BIGINT ", "city": "string", "total": "Decimal(7, 2)"}
    spec = TableSpec(
        "t",
        "unused",
        "avro",
        tuple(
            ColumnSpec(name, data_type, name)
            for name, data_type in declared_types.items()
        ),
    )
    stored_types = {
        "id": "int",
        "total": "decimal(7,2)",
        "event_date": "date",
        "extra": "string",
    }
    assert find_schema_mismatches(spec, stored_types) == [
        "city",
        "id: expected bigint, got int",
    ]


@pytest.mark.parametrize(
    ("damage", "flags"),
    [
        (lambda df: df, (True, True, True)),
        (lambda df: df.union(df), (False, True, True)),
        (
            lambda df: df.withColumn("event_date", F.lit(None).cast("date")),
            (True, True, False),
        ),
        (lambda df: df.drop("event_date"), (True, False, False)),
    ],
)
def test_each_data_defect_fails_corresponding_audit_checks(spark, damage, flags):
    events_df = make_events_df(
        spark, [event(0, "c", 1, created_at=0), event(1, "u", 1), event(2, "d", 1)]
    )
    report_df = audit_stage_table(
        SPEC, events_df, damage(build_stage_rows(events_df, SPEC))
    )
    assert values(report_df, "counts_match", "schema_match", "event_date_non_null") == [
        flags
    ]


def test_reconciliation_detects_missing_and_duplicate_rows_when_counts_match(spark):
    def make_stage_df(*ids):
        return build_stage_rows(
            make_events_df(spark, (event(0, "c", key) for key in ids)), SPEC
        )

    report_df = reconcile_rows_by_date(
        make_stage_df(1, 2, None), make_stage_df(1, 1, None)
    )
    assert values(report_df, *report_df.columns) == [(None, 3, 3, 1, 1, False)]


def test_out_of_order_high_lsn_marks_later_hot_key_events_stale(spark):
    updates = [
        event(0, "u", 1, lsn=5000),
        *(event(offset, "u", 1) for offset in range(1, 3000)),
    ]
    violation_counts_df = (
        find_lifecycle_violations({"orders": make_events_df(spark, updates)})
        .groupBy("problem")
        .count()
    )
    assert values(violation_counts_df, "problem", "count") == [
        ("no_create", 1),
        ("stale_delivery", 2999),
    ]


def test_numeric_types_are_inferred_from_json_literals_and_decimals_widen(spark):
    literals = [
        "37.50",
        "0.00",
        "-0.0710",
        "12",
        '"12.5"',
        "1.5e3",
        "null",
        "1." + "0" * 45,
    ]
    messages_df = make_messages_df(
        spark,
        (
            make_message(n, f'{{"after":{{"v":{literal}}}}}')
            for n, literal in enumerate(literals)
        ),
    )
    types_df = count_value_types(messages_df)
    assert values(types_df, "value_type", "value_count", "null_count") == [
        ("bigint", 1, 0),
        ("decimal(3,2)", 1, 0),
        ("decimal(38,38)", 1, 0),
        ("decimal(6,2)", 1, 0),
        ("decimal(7,4)", 1, 0),
        ("double", 1, 0),
        ("string", 2, 1),
    ]
    assert values(
        merge_value_types(types_df.where("value_type != 'decimal(38,38)'")),
        "merged_type",
    ) == ["decimal(8,4)"]


@pytest.mark.parametrize("hot_rows_first", [True, False])
def test_hot_key_estimates_stay_within_error_bounds_at_high_cardinality(
    spark, hot_rows_first
):
    position = F.col("id") if hot_rows_first else 399_999 - F.col("id")
    key = (
        F.when(position < 2000, -1)
        .when(position < 3599, -2)
        .when(position < 40_000, -3)
        .otherwise(position)
    )
    keys_df = spark.range(400_000, numPartitions=5).select(
        F.lit("k").alias("key_name"), key.alias("key_value")
    )
    estimates = dict(values(find_hot_keys(keys_df), "key_value", "count_estimate"))
    assert estimates == pytest.approx({-1: 2000, -3: 36_401}, abs=400)


def test_distinct_estimates_are_accurate_at_high_cardinality_and_count_empty_strings(
    spark,
):
    df = spark.range(500_000).select(
        "id", F.lit("").alias("blank"), F.lit(None).cast("string").alias("none")
    )
    estimates = dict(values(profile_columns(df), "column_name", "distinct_estimate"))
    assert estimates == pytest.approx({"id": 500_000, "blank": 1, "none": 0}, rel=0.03)


def test_payment_model_meets_minimum_auc_on_test_split(spark, data_root):
    scored_pdf = (
        payment_failure_model(spark, str(data_root / "sf0.1"))
        .where("split = 'test'")
        .toArrow()
        .to_pandas()
    )
    failed = scored_pdf.failed.to_numpy(bool)
    ranks = scored_pdf.failure_probability.rank()
    assert len(scored_pdf) >= 2000
    assert (ranks[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum() >= 0.68


@pytest.mark.parametrize("outcomes", [[], [True], [False, False], [True, False]])
def test_payment_model_scores_unseen_and_null_inputs_with_degenerate_training_data(
    spark, outcomes
):
    schema = "payment_method string, failed boolean, amount decimal(10,2), created_at timestamp_ntz"
    model = FailureModel.fit(
        create_local_df(
            spark, ((str(failed), failed, None, None) for failed in outcomes), schema
        )
    )
    unseen_df = create_local_df(
        spark, [("new", None, -5, None), (None, None, None, None)], schema
    )
    assert all(
        0 < probability < 1
        for probability in values(model.score(unseen_df), "failure_probability")
    )
