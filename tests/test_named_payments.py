"""Test looking up the payments for a set of rentals across all landed versions."""

from tests.support.compare import to_multiset, collect_multiset
from tests.support.sources import create_dataframe, write_sources
from tillhouse.model.facts import PAYMENT_COLUMNS, with_payments
from tillhouse.operators.latest import get_latest_referencing
from tillhouse.sources.landing import Landing


def test_reassigned_payments_resolve_to_current_rental_with_one_semi_join(
    spark, tmp_path
):
    versions = [(1, 1), (1, 9), (2, 9), (2, 2), (3, 2), (4, 9)]
    rows = [
        {"payment_id": payment_id, "rental_id": rental_id}
        for payment_id, rental_id in versions
    ]
    payments_df = Landing(spark, write_sources(tmp_path, raw_payment=rows)).rows(
        "raw_payment"
    )
    rentals_df = create_dataframe(spark, [(1,), (2,)], "rental_id bigint")
    latest_df = get_latest_referencing(
        lambda keys_df: payments_df.join(keys_df, keys_df.columns, "semi"),
        "payment_id",
        rentals_df,
        PAYMENT_COLUMNS,
    )
    assert collect_multiset(
        with_payments(rentals_df, latest_df), "rental_id", "amount"
    ) == to_multiset([(1, 0), (2, 2)])
    assert (
        latest_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("Join LeftSemi")
        == 1
    )
