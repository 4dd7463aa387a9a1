"""Business rules, passed to every job as parameters. The defaults are specific to this marketplace."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time

# Scheduled start time of the daily refresh.
RUN_TIME = time(3, tzinfo=UTC)


def get_run_timestamp(run_date: date) -> datetime:
    """Return the scheduled start timestamp of the refresh for `run_date`."""
    return datetime.combine(run_date, RUN_TIME)


@dataclass(frozen=True)
class FunnelRules:
    """Rules that define paid traffic and filter it for reporting."""

    channels: tuple[str, ...] = ("Paid Search", "Display")
    # Business lines: property, vehicles, goods and jobs.
    verticals: tuple[str, ...] = ("pty", "veh", "gds", "jobs")
    # Lookback of the rolling window, in days. Both bounds are inclusive.
    window_days: int = 30
    min_campaign_users: int = 100
    history_start: date = date(2026, 1, 1)
    # Number of days at the start of a month during which the monthly refresh also recomputes the previous month.
    closing_days: int = 0
    # Client IDs shared by many users. Funnels count each as one user; user-level analyses exclude them.
    placeholder_clients: tuple[str, ...] = ("", "opt-out0")


@dataclass(frozen=True)
class NetworkRule:
    """Maps campaigns whose name matches `pattern` (ASCII case-insensitive) to `network`."""

    network: str
    pattern: str
    channel: str | None = None


# Campaign naming conventions for each ad network. The first matching rule takes precedence.
NETWORK_RULES = (
    NetworkRule("Google", "_gg_|pmax|dsa|demandgen|_google_"),
    NetworkRule("Facebook", "_fb_|b2s.surround"),
    NetworkRule("Google", "search"),
    NetworkRule("Facebook", "clicklink", channel="Display"),
)


@dataclass(frozen=True)
class ReviewRules:
    """Filters and thresholds for the campaign review."""

    excluded_campaigns: tuple[str, ...] = (
        "veh_search_lunarlane",
        "pty_b2s.surround_lunarloft",
    )
    # App-install campaigns don't target leads, so lead goals don't apply to them.
    excluded_text: str = "install"
    min_vertical_share: float = 0.5
    inflated_below_share: float = 0.3
    # Campaign rows with fewer users are excluded from the average cost per lead, regardless of the stored rows' minimum.
    min_average_users: int = 100
    # A result that misses its goal by up to this fraction is rated yellow rather than red.
    goal_margin: float = 0.2
    # Threshold for flagging a month-over-month change as a swing.
    swing: float = 0.15
    networks: tuple[NetworkRule, ...] = NETWORK_RULES


@dataclass(frozen=True)
class Uplift:
    """Scales the base-year price thresholds for listings approved in `year`.

    If the year defines `city_factors`, listings without a city name get no factor.
    """

    year: int
    factor: float
    city_factors: Mapping[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class SegmentRules:
    """Rules for assigning a vertical's listings to market segments."""

    vertical: str
    category_range: tuple[int, int]
    category_names: Mapping[int, str]
    regions: Mapping[str, str]
    # Domain for each ad type, with overrides for listings on the primary-market list.
    domains: Mapping[str, str]
    primary_domains: Mapping[str, str]
    # Thresholds are expressed in base-year prices; older listings use the two-band legacy thresholds.
    base_year: int
    uplifts: tuple[Uplift, ...]
    # Fallback factor for years without an uplift. If None, listings from those years get no tier.
    default_factor: float | None = None


# Property category codes, individually reported cities, market domains and yearly price growth.
PROPERTY_SEGMENT_RULES = SegmentRules(
    vertical="pty",
    category_range=(1000, 1050),
    category_names={
        1010: "Apartments",
        1020: "Houses",
        1030: "Offices",
        1040: "Land",
        1050: "Rooms",
    },
    regions={
        "Tp Hồ Chí Minh": "HCM",
        "Bình Dương": "BD",
        "Hà Nội": "HN",
        "Đà Nẵng": "DN",
    },
    domains={"sell": "secondary_sale", "let": "rental"},
    primary_domains={"sell": "primary_sale"},
    base_year=2024,
    uplifts=(
        Uplift(2024, 1.0),
        Uplift(2025, 1.10),
        Uplift(2026, 1.265, {"Hà Nội": 1.3225}),
    ),
)

# Minimum row count for a new result to overwrite the stored one, by dataset and check.
MINIMUM_ROWS = {
    "live": {"funnel": 4, "campaigns": 50, "spend": 20},
    "monthly": {"funnel": 4, "campaigns": 10},
    "segment": {"effectiveness": 10},
}

# Minimum marketplace metric values for a vertical to be considered healthy.
HEALTH_THRESHOLDS = {
    "ad_coverage": 0.70,
    "buyer_coverage": 0.70,
    "demand_balance": 0.50,
    "supply_balance": 1.0,
}

# Minimum paid share of a segment's leads for each status colour; anything lower is red.
PAID_SHARE_BANDS = {"green": 0.30, "yellow": 0.15}

FUNNEL_RULES = FunnelRules()
REVIEW_RULES = ReviewRules()
