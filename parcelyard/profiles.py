"""Configuration profiles for the three modes of the daily warehouse run.

All three use the same operators. A profile defines the batch keys, the shipping lanes and their
carriers, the validation checks and the format of the broker files.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

# Key columns for a shipping day, a sheet, an order and a tracking file.
DAY_KEYS = ["batch_date"]
SHEET_KEYS = ["batch_date", "merchant"]
ORDER_KEYS = ["batch_date", "order_id"]
FILE_KEYS = ["batch_date", "file_name"]

# The two brokers that sell labels, as they appear in sheets and tracked orders.
SPECIAL_BROKER = "水"
LABEL_BROKER = "pirateship"

# States and territories used by the routing rules.
SPECIAL_STATES = ("FL", "AK", "PR", "HI")
PRIORITY_STATES = ("AK", "PR", "HI")

DUPLICATE_ISSUES = ("duplicate_order_id", "duplicate_recipient")
ADDRESS_ISSUES = (
    "missing_address",
    "no_space",
    "no_leading_number",
    "no_space_after_number",
    "city_token",
)
ALL_ISSUES = (*DUPLICATE_ISSUES, *ADDRESS_ISSUES, "bad_quantity")


class ManualOverrideMode(Enum):
    """How a manual override in a sheet's broker column affects the special-broker routing rule."""

    REPLACE_RULE_FOR_DAY = (
        "one sheet with the column switches the rule off for the whole day"
    )
    REPLACE_RULE_FOR_SHEET = "the column switches the rule off for its own sheet"
    ADD_TO_RULE = "marked lines go to the special broker in addition to the rule's"
    IGNORED = "only the rule counts"


@dataclass(frozen=True)
class Lane:
    """A shipping lane. If ``broker`` is not set, the sheet's broker value is preserved."""

    name: str
    carrier: str
    broker: str | None = None


@dataclass(frozen=True)
class Profile:
    """Rules for a run. ``lanes`` are matched and packed in order; the last is the fallback."""

    name: str
    batch: list[str]
    lanes: tuple[Lane, ...]
    hand_marks: ManualOverrideMode
    signature_list: str = "signature_sku"
    resolves_sku_aliases: bool = True
    issues: tuple[str, ...] = ALL_ISSUES
    buys_labels: bool = True
    file_mark: str | None = None

    @property
    def shared(self) -> bool:
        """Whether merchants share a batch, including its uploads, manifest and tracking files."""
        return "merchant" not in self.batch


ALL_MERCHANTS = Profile(
    name="all",
    batch=DAY_KEYS,
    lanes=(
        Lane("special", "USPS", SPECIAL_BROKER),
        Lane("priority", "USPS", LABEL_BROKER),
        Lane("postal", "USPS", LABEL_BROKER),
        Lane("default", "USPS", LABEL_BROKER),
    ),
    hand_marks=ManualOverrideMode.REPLACE_RULE_FOR_DAY,
)

# Retry uploads for failed labels. The file name tag distinguishes them and their responses from the originals.
FOLLOW_UP_UPLOADS = replace(ALL_MERCHANTS, file_mark="follow_up")

SINGLE_MERCHANT = Profile(
    name="single",
    batch=SHEET_KEYS,
    lanes=(
        Lane("special", "USPS", SPECIAL_BROKER),
        Lane("postal", "USPS", LABEL_BROKER),
        Lane("default", "ups", LABEL_BROKER),
    ),
    hand_marks=ManualOverrideMode.ADD_TO_RULE,
    issues=(*DUPLICATE_ISSUES, "no_space"),
)

PICK_LIST_ONLY = Profile(
    name="basic",
    batch=SHEET_KEYS,
    lanes=(Lane("signature", "USPS"), Lane("postal", "USPS"), Lane("default", "UPS")),
    hand_marks=ManualOverrideMode.IGNORED,
    signature_list="basic_signature_sku",
    resolves_sku_aliases=False,
    buys_labels=False,
)

PROFILES = {
    profile.name: profile
    for profile in (ALL_MERCHANTS, SINGLE_MERCHANT, PICK_LIST_ONLY)
}
