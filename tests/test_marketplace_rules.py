"""Tests for null, tie and boundary handling in marketplace jobs, using synthetic rows and hand-computed results.

Day 0 is a Monday and the last day of a quarter.
"""

from datetime import date, datetime
from decimal import Decimal

from hubtally.functions.clock import SECONDS_PER_DAY, MICROS_PER_SECOND
from tests.support import MIDNIGHT_EPOCH, day

YESTERDAY = date(2022, 3, 31)
SEPTEMBER = date(2024, 9, 1)


def account(user_id, status=1, registered=MIDNIGHT_EPOCH, by_staff=0, reload=YESTERDAY):
    return (user_id, reload, status, registered, by_staff)


def item(buyer, seconds=0, excluded=0):
    return {
        "buyer_id": buyer,
        "create_timestamp": MIDNIGHT_EPOCH + seconds,
        "is_bi_excluded": excluded,
        "grass_date": day(1),
    }


def make_finance_fact(
    user_id, shop_id=1, number=1, second=0, microsecond=0, excluded=0
):
    create_time = datetime(2024, 10, 1, second=second, microsecond=microsecond)
    return {
        "userid": user_id,
        "shopid": shop_id,
        "grass_date": day(number),
        "create_time": create_time,
        "is_shopid_excluded": excluded,
    }


def make_digital_order(user_id, seconds=0, price=1):
    return (
        f"{user_id}{seconds}",
        user_id,
        MIDNIGHT_EPOCH + seconds,
        Decimal(price),
        "P1",
        day(1),
    )


def test_user_snapshot_filters_to_yesterday_and_flags_null_status_as_fraud(job):
    snapshots = [
        account(1),
        account(1),
        account(1, None, MIDNIGHT_EPOCH - 1),
        account(2, reload=date(2022, 4, 1)),
    ]
    assert job("user_snapshot_yesterday", user_snapshots=snapshots) == [
        (1, 1, 0, day(1), 0),
        (1, None, 1, day(0), 0),
    ]


def test_registrations_include_users_with_any_valid_row(job):
    accounts = [
        account(1),
        account(1, 2, MIDNIGHT_EPOCH - 1),
        account(2),
        account(2),
        account(3, 2),
    ]
    accounts += [
        account(4, by_staff=1),
        account(5, by_staff=None),
        account(6, registered=None),
    ]
    assert job("daily_new_registrations", user_snapshots=accounts) == [
        (day(0), 1, 1),
        (day(1), 2, 3),
    ]


def test_snapshot_diff_compares_with_previous_available_snapshot(job):
    statuses_by_day = {
        1: {1: 1, 2: 1, 3: None, 4: 2},
        3: {1: None, 3: None, 4: 2},
        4: {1: None, 2: 1, 3: None, 4: 2},
    }
    snapshots = [
        account(user_id, status, reload=day(n))
        for n, statuses in statuses_by_day.items()
        for user_id, status in statuses.items()
    ]
    snapshots += [
        account(4, 1, reload=day(3)),
        account(4, 2, MIDNIGHT_EPOCH + 1, reload=day(4)),
    ]
    assert job("user_snapshot_diff", user_snapshots=snapshots) == [
        (day(3), 1, "changed", 1, None),
        (day(3), 2, "removed", 1, None),
        (day(4), 2, "added", None, 1),
        (day(4), 4, "changed", 2, 2),
    ]


def test_cohorts_use_order_creation_month_in_local_time(job):
    items = [
        item(1, -1),
        item(1, 31 * SECONDS_PER_DAY),
        item(2),
        item(2, -1, excluded=1),
        item(None),
    ]
    assert job(
        "buyer_cohort_retention",
        order_items=items,
        digital_orders=[make_digital_order(3, -1), make_digital_order(2, -1, price=0)],
    ) == [
        (SEPTEMBER, 0, 2, 2, 1.0),
        (SEPTEMBER, 2, 1, 2, 0.5),
        (day(1), 0, 1, 1, 1.0),
    ]


def test_conversion_ignores_orders_before_registration_and_uses_inclusive_bounds(job):
    items = [
        item(1, 0),
        item(2, SECONDS_PER_DAY),
        item(3, -1),
        item(3, SECONDS_PER_DAY + 1),
        item(4, 30 * SECONDS_PER_DAY + 1),
        item(5, -1),
    ]
    accounts = [
        *map(account, range(1, 6)),
        account(1, registered=MIDNIGHT_EPOCH + 9 * SECONDS_PER_DAY),
        account(6, 2),
    ]
    assert job(
        "registration_conversion", order_items=items, user_snapshots=accounts
    ) == [(day(0), 5, 4, 2, 3, 3)]


def test_channel_overlap_counts_each_user_once_per_month(job):
    assert job(
        "buyer_channel_overlap",
        marketplace_facts=[
            make_finance_fact(1),
            make_finance_fact(2),
            make_finance_fact(2),
            make_finance_fact(4, excluded=1),
            make_finance_fact(None),
        ],
        digital_orders=[make_digital_order(1), make_digital_order(3, price=0)],
        active_users=[(1, day(0), "app"), (1, day(1), "app"), (4, day(1), "app")],
    ) == [(SEPTEMBER, 0, 0, 0, 1), (day(1), 1, 1, 1, 1)]


def test_rollup_counts_buyer_once_in_week_spanning_two_quarters(job):
    assert job(
        "dashboard_period_rollup",
        user_snapshots=[account(1), account(2, 2)],
        marketplace_facts=[
            make_finance_fact(1, number=0),
            make_finance_fact(1, None),
            make_finance_fact(2, 5),
        ],
        digital_orders=[make_digital_order(1)],
        active_users=[(1, day(7), "app"), (2, day(1), "app")],
    ) == [
        ("month", SEPTEMBER, 1, 1, 0),
        ("month", day(1), 1, 1, 1),
        ("quarter", date(2024, 7, 1), 1, 1, 0),
        ("quarter", day(1), 1, 1, 1),
        ("week", day(0), 1, 2, 0),
        ("week", day(7), 0, 0, 1),
    ]


def test_first_order_flag_requires_exact_timestamp_match(job):
    assert job(
        "purchases_first_order_marked",
        *("userid", "shopid", "create_micros", "is_first_order"),
        order_items=[item(1), item(None)],
        marketplace_facts=[
            make_finance_fact(1),
            make_finance_fact(1),
            make_finance_fact(1, microsecond=1),
            make_finance_fact(None),
        ],
        digital_orders=[make_digital_order(1, -1, price=0)],
    ) == [
        (1, 0, (MIDNIGHT_EPOCH - 1) * MICROS_PER_SECOND, 0),
        *[(1, 1, MIDNIGHT_EPOCH * MICROS_PER_SECOND, 1)] * 2,
        (1, 1, MIDNIGHT_EPOCH * MICROS_PER_SECOND + 1, 0),
        (None, 1, MIDNIGHT_EPOCH * MICROS_PER_SECOND, 0),
    ]


def test_missed_new_buyer_counts_as_precision_mismatch_only_below_one_second(job):
    assert job(
        "dashboard_missed_new_buyers",
        user_snapshots=[*map(account, range(1, 5)), account(5, 2)],
        order_items=map(item, range(1, 6)),
        marketplace_facts=[
            make_finance_fact(1),
            make_finance_fact(1, microsecond=5),
            make_finance_fact(2, microsecond=999_999),
            make_finance_fact(3, second=1),
        ],
    ) == [(day(1), 4, 1, 1, 2)]


def test_seller_is_reactivated_after_more_than_thirty_days(job):
    sales = [
        make_finance_fact(None, shop_id, day_number)
        for shop_id, day_number in ((1, 1), (1, 1), (1, 31), (2, 0), (2, 31), (None, 5))
    ]
    assert job(
        "daily_new_sellers",
        marketplace_facts=[*sales, make_finance_fact(1, 1, 0, excluded=1)],
    ) == [
        (day(0), 1, 1, 0, 1),
        (day(1), 1, 1, 0, 2),
        (day(31), 2, 0, 1, 2),
    ]


def test_new_buyer_is_attributed_to_all_shops_on_first_purchase_day(job):
    purchases = ((1, -1), (2, -1), (3, 0), (1, 1), (1, 2), (None, -5))
    assert job(
        "shop_monthly_new_buyers",
        marketplace_facts=[make_finance_fact(1, *purchase) for purchase in purchases],
    ) == [
        (1, SEPTEMBER, 1, 1, 1),
        (1, day(1), 1, 0, 0),
        (2, SEPTEMBER, 1, 1, 1),
        (3, SEPTEMBER, 1, 1, 0),
    ]


def test_daily_active_users_excludes_users_without_valid_row_and_ignores_guests(job):
    visits = [
        (1, day(1), "app"),
        (1, day(1), "desktop"),
        (2, day(1), None),
        (3, day(2), "app"),
        (None, day(3), "app"),
    ]
    counts = job(
        "daily_active_users",
        active_users=visits,
        user_snapshots=[account(1), account(1, 2), account(2, None)],
    )
    assert counts == [(day(1), 1, 1), (day(2), 0, 1)]
