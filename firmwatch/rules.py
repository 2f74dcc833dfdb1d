"""Supervisory domain constants and trigger thresholds."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from firmwatch.functions.bands import Bands


class Indicator(NamedTuple):
    """A monitored metric with its report name, business key suffix and unit."""

    name: str
    suffix: str
    unit: str


# The five indicators.
BELOW_MINIMUM = Indicator("РСС ниже норматива", "МРСС", "-")
FUNDS = Indicator("Собственные средства", "РСС", "Руб.")
BROKERAGE = Indicator("Клиенты на БО", "КБО", "ед.")
TRUST = Indicator("Клиенты ДУ", "КДУ", "ед.")
DEPOSITORS = Indicator("Количество депонентов", "КД", "ед.")
INDICATORS = (BELOW_MINIMUM, FUNDS, BROKERAGE, TRUST, DEPOSITORS)

# Maps each activity with client counts to its indicator.
ACTIVITIES = {
    "Брокерская деятельность": BROKERAGE.name,
    "Доверительное управление": TRUST.name,
    "Депозитарная деятельность": DEPOSITORS.name,
}

# License types: broker, depository and manager serve clients; a dealer does not.
CLIENT_LICENSES = ("PT_BR", "PT_DP", "PT_SC")
DEALER_LICENSE = "PT_DL"
SUPERVISED_LICENSES = (*CLIENT_LICENSES, DEALER_LICENSE)

# The license type required for each client indicator.
LICENSE_FOR = {BROKERAGE.name: "PT_BR", TRUST.name: "PT_SC", DEPOSITORS.name: "PT_DP"}

# The label of the form line that holds total own funds.
TOTAL_LINE = "Размер собственных средств"

# Labels printed in the report.
PERIOD = "месяц"
FIRM_KIND = "ПУРЦБ"
HEAD_OFFICE = "ДИФР"
REFERRAL_OFFICE = "ВВГУ"
LARGE, SMALL = "Крупные", "Малые"
CREDIT_ORG, NON_CREDIT_ORG = "КО", "НФО"
KEY_PREFIX = "ТР"
NOT_APPLICABLE = "-"
FUNDS_ZERO_BASE_RANGE = "0"
CLIENTS_ZERO_BASE_RANGE = "(-10;10)"

# Exclusive bounds, in days, on the gap between two reporting dates that count as a month apart.
MONTH_GAP_DAYS = (27, 32)

# Monthly change thresholds by size band. Own funds between 350 and 1,000 million use 0.4, like the
# smallest firms, because that is the rule under which reports have been issued.
STANDARD_BANDS = {
    BELOW_MINIMUM.name: Bands({}, otherwise=0),
    FUNDS.name: Bands(
        {
            7_000_000_000: 0.2,
            1_000_000_000: 0.25,
            350_000_000: 0.4,
            100_000_000: 0.3,
            50_000_000: 0.35,
        },
        otherwise=0.4,
    ),
    BROKERAGE.name: Bands(
        {
            100_000: 0.05,
            30_000: 0.07,
            10_000: 0.1,
            3_000: 0.15,
            1_000: 0.2,
            400: 0.25,
            100: 0.3,
            10: 0.7,
        },
        otherwise=3,
        otherwise_falling=1,
    ),
    TRUST.name: Bands(
        {5_000: 0.1, 1_000: 0.15, 500: 0.2, 100: 0.25, 30: 0.3, 10: 0.35},
        otherwise=3,
        otherwise_falling=1,
    ),
    DEPOSITORS.name: Bands(
        {
            100_000: 0.05,
            30_000: 0.1,
            10_000: 0.15,
            5_000: 0.2,
            1_000: 0.25,
            500: 0.3,
            100: 0.35,
            50: 0.4,
            10: 0.45,
        },
        otherwise=3,
        otherwise_falling=1,
    ),
}


@dataclass(frozen=True)
class Rules:
    """User-configurable report settings.

    The report covers dates strictly after ``cut_off``. ``zero_base_clients`` is the client count
    that raises a trigger for a firm that previously had none; if ``None``, the band's threshold is
    used as that count.
    """

    bands: Mapping[str, Bands] = field(default_factory=STANDARD_BANDS.copy)
    cut_off: datetime = datetime(2021, 12, 31)
    zero_base_clients: int | None = None

    def __post_init__(self) -> None:
        mismatched = set(self.bands) ^ {indicator.name for indicator in INDICATORS}
        if mismatched:
            raise ValueError(f"bands are missing or unknown for {sorted(mismatched)}")

    def with_bands(self, bands: Mapping[str, Bands]) -> "Rules":
        """Return a copy with the bands of the given indicators overridden."""
        return replace(self, bands={**self.bands, **bands})

    def to_json(self) -> str:
        """Serialize the rules to the JSON format that ``from_json`` accepts."""
        settings = asdict(self)
        for bands in settings["bands"].values():
            bands["above"] = {
                str(limit): value for limit, value in bands["above"].items()
            }
        return json.dumps(settings, default=str)

    @classmethod
    def from_json(cls, text: str) -> "Rules":
        """Parse rules from a JSON object, using defaults for omitted settings."""
        settings = json.loads(text)
        bands = {
            name: Bands(**config) for name, config in settings.pop("bands", {}).items()
        }
        if "cut_off" in settings:
            settings["cut_off"] = datetime.fromisoformat(settings["cut_off"])
        return cls(**settings).with_bands(bands)


STANDARD_RULES = Rules()
