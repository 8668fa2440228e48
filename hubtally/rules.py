"""Business codes and row-level rules shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from hubtally.functions.flags import exceeds, recode
from hubtally.functions.text import parse_tag_id

MARKET = "PH"
LOCAL_TZ_TYPE = "local"

# Scan status codes in the tracking log.
ASSIGNED = (2, 149)
DELIVERED = (4, 150)
FEEDING_ASSIGNED = (50,)
FED = (137,)
ARRIVED_AT_HUB = (1,)
ATTEMPT_FAILED = (5,)
SENT_BACK = (10,)
FEEDING = FEEDING_ASSIGNED + FED
DRIVER_WORK = ASSIGNED + DELIVERED + FEEDING

# Scan status codes in the return and pickup log (rts = return to seller, ros = return on the spot).
RETURN_ASSIGNED = (201,)
RETURNED = (202,)
RETURN_FAILED = (203,)
RETURN_AND_PICKUP_STEPS = {
    "rts_assigned": RETURN_ASSIGNED,
    "rts_success": RETURNED,
    "pick_up_from_seller_assigned": (211,),
    "pick_up_from_seller_success": (212,),
    "pick_up_from_buyer_assigned": (221,),
    "pick_up_from_buyer_success": (222,),
    "ros_assigned": (231,),
    "ros_success": (232,),
}

UNKNOWN_USER_ID = 0
CENTRAL_SORTING_SITE = 100
STANDARD_CHANNEL = 1

# Weight in grams above which a parcel is bulky.
BULKY_LIMIT = 3999
FORMER_BULKY_LIMIT = 4999

IN_HOUSE_AGENCY = "In-House Fleet"
INDEPENDENT_CONTRACT = "Independent Contractor (IC)"
AGENCY_CONTRACT = "Subcontractor (Agency)"

# Line-haul trucks and back-office roles, which do no last-mile work.
EXCLUDED_VEHICLES = (
    "6WF",
    "6WH",
    "8WH",
    "10WH",
    "Backroom",
    "default",
    "Inhouse Checkers (Big Sellers)",
    "Operator",
)

# Maps each reporting vehicle class to the source vehicle types it includes.
VEHICLE_CLASSES = {
    "2WH": ("2WL",),
    "3WC": ("3WH", "Tricycle"),
    "3WL": ("3WA",),
    "4WH": ("4WAUV", "4WCV", "4WL"),
}

GOOD_STANDING = 1
PAID = "P2"
DIGITAL_SHOP_ID = 0


def in_market() -> Column:
    """Match the reporting market's local time zone rows; the regional time zone rows are duplicates."""
    return (col("grass_region") == MARKET) & (col("tz_type") == LOCAL_TZ_TYPE)


def has_status(statuses: Sequence[int]) -> Column:
    """Match scans whose status is in `statuses`."""
    return col("status").isin(*statuses)


def is_signed_in() -> Column:
    """Match scans with a known user ID."""
    return col("user_id") != UNKNOWN_USER_ID


def scanner_id() -> Column:
    """Return the scan's user ID, falling back to the ID in its operator tag if the user is unknown."""
    return when(col("user_id") == UNKNOWN_USER_ID, parse_tag_id("operator")).otherwise(
        col("user_id")
    )


def is_standard_order() -> Column:
    """Match standard-channel delivery orders in the reporting market."""
    return in_market() & (col("channel_id") == STANDARD_CHANNEL)


def classify_bulky_by_weight(threshold: int = BULKY_LIMIT) -> Column:
    """Return 1 if the order's weight exceeds `threshold`, 0 if not, and null if the weight is missing."""
    return exceeds("chargeable_weight", threshold)


def classify_contract() -> Column:
    """Classify the contract as independent if recorded as such, defaulting to agency otherwise."""
    is_independent = col("contract_type") == INDEPENDENT_CONTRACT
    return when(is_independent, INDEPENDENT_CONTRACT).otherwise(AGENCY_CONTRACT)


def classify_vehicle() -> Column:
    """Map the source vehicle type to its reporting class."""
    return recode("fms_vehicle_type", VEHICLE_CLASSES)


def is_last_mile_driver() -> Column:
    """Match drivers with a non-null vehicle type, excluding line-haul trucks and back-office roles."""
    return ~col("fms_vehicle_type").isin(*EXCLUDED_VEHICLES)


def is_agency_driver() -> Column:
    """Match drivers with a non-null agency other than the in-house fleet."""
    return col("agency") != IN_HOUSE_AGENCY
