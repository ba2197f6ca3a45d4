"""Rules for classifying and labelling wasted seats."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatlens.functions.text import fold
from seatlens.schemas import SEAT_KEY

TERMINATED = "terminated"
ZOMBIE = "zombie"
AT_RISK = "at_risk"
HEALTHY = "healthy"
USAGE_TIERS = (ZOMBIE, AT_RISK, HEALTHY)
TIERS_WORST_FIRST = (TERMINATED, *USAGE_TIERS)

# Sentinel tier for a seat that is missing from an audit.
ABSENT = "absent"

HEALTHY_LABEL = "Active & Used"

# Maps each external config key to its WasteRules field and type.
CONFIG_FIELDS = {
    "LOW_USAGE_THRESHOLD": ("low_usage_threshold", int),
    "INACTIVITY_THRESHOLD_DAYS": ("inactivity_days", int),
    "WASTE_LABEL_TERMINATED": ("terminated_label", str),
    "WASTE_LABEL_ZOMBIE": ("zombie_label", str),
    "WASTE_LABEL_AT_RISK": ("at_risk_label", str),
}


@dataclass(frozen=True)
class WasteRules:
    """Thresholds and labels for classifying paid seats into tiers.

    Reports filter and group by label, so tiers with the same label are merged, and a tier
    labelled `HEALTHY_LABEL` is not counted as waste.

    `inactivity_days` records the usage snapshot's lookback window and does not affect tiers;
    `operators.logins.build_usage_snapshot` builds a snapshot for any window.

    `lenient` rules ignore case and surrounding spaces in statuses, join usage on seat ID only,
    truncate fractional login counts and treat negative counts as zero usage.
    """

    low_usage_threshold: int = 4
    inactivity_days: int = 30
    # The tier labels that appear in published reports.
    terminated_label: str = "Terminated Employee (Wasted License)"
    zombie_label: str = "Zero Usage in 30 Days (Zombie License)"
    at_risk_label: str = "Low Usage (At-Risk License)"
    lenient: bool = False

    def __post_init__(self) -> None:
        if self.inactivity_days < 1:
            raise ValueError(
                f"inactivity_days must be at least 1, not {self.inactivity_days}"
            )

    @classmethod
    def from_settings(cls, settings: Mapping[str, str]) -> "WasteRules":
        """Build rules from string settings such as `os.environ`, using defaults for missing keys."""
        return cls().with_settings(settings)

    def with_settings(self, settings: Mapping[str, str]) -> "WasteRules":
        """Return a copy of these rules with overrides from `settings` applied."""
        return replace(
            self,
            **{
                field: parse(settings[key])
                for key, (field, parse) in CONFIG_FIELDS.items()
                if key in settings
            },
        )

    @property
    def usage_key(self) -> list[str]:
        """The join key between usage rows and seats."""
        return ["sub_id"] if self.lenient else SEAT_KEY

    def is_active(self, license_status: Column) -> Column:
        """Return whether a seat has an active (paid) license."""
        return self._spells(license_status, "Active")

    def is_terminated(self, status: Column) -> Column:
        """Return whether an employee is terminated; false for a null status."""
        return self._spells(status, "Terminated")

    def usage_tier(self, login_count: Column) -> Column:
        """Classify a login count into a usage tier. A null count is treated as healthy."""
        if self.lenient:
            login_count = login_count.cast("bigint")
        is_unused = login_count <= 0 if self.lenient else login_count == 0
        is_low_usage = login_count <= self.low_usage_threshold
        return F.when(is_unused, ZOMBIE).when(is_low_usage, AT_RISK).otherwise(HEALTHY)

    def tier(self, status: Column, login_count: Column) -> Column:
        """Classify a seat into a tier. A terminated status takes precedence over usage."""
        return F.when(self.is_terminated(status), TERMINATED).otherwise(
            self.usage_tier(login_count)
        )

    def label(self, tier: Column) -> Column:
        """Map a tier to its report label."""
        return (
            F.when(tier == TERMINATED, self.terminated_label)
            .when(tier == ZOMBIE, self.zombie_label)
            .when(tier == AT_RISK, self.at_risk_label)
            .otherwise(HEALTHY_LABEL)
        )

    def _spells(self, status: Column, expected: str) -> Column:
        return (
            fold(status).eqNullSafe(expected.lower())
            if self.lenient
            else status.eqNullSafe(expected)
        )


AUDIT = WasteRules()

# Dashboard rules, with shorter tier labels for display.
DASHBOARD = WasteRules(
    terminated_label="Terminated Employee",
    zombie_label="Zombie License",
    at_risk_label="At-Risk License",
    lenient=True,
)
