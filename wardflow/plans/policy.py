"""Hospital business rules as configuration: capacity limits, treatments and visit types."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from wardflow.functions.dates import REPORTING_QUARTER, Period

POSITIVE = "Positive"
NEGATIVE = "Negative"
MAX_AGE = 100

# Phrases used to tag visit notes, in tag output order.
VISIT_TYPES = ("General Consultation", "Routine Checkup", "Emergency Visit")


@dataclass(frozen=True)
class Treatment:
    """The drug prescribed for a positive test, matched exactly on `test_name`. The price is per prescription."""

    test_name: str
    drug_name: str
    ndc_code: str
    price: int


# The five treatable tests by their LOINC names, each with its drug, NDC package code and price.
TREATMENTS = (
    Treatment(
        "HIV 1+2 Ab [Presence] in Serum Plasma or Blood by Rapid Immunoassay",
        "Tenofovir",
        "16714-0534-01",
        120,
    ),
    Treatment(
        "Hepatitis B virus surface Ag [Presence] in Serum Plasma or Blood by Rapid Immunoassay",
        "Tenofovir",
        "16714-0534-01",
        120,
    ),
    Treatment(
        "Influenza virus A RNA [Presence] in Upper Respiratory Specimen by NAA with Probe Detection",
        "Tamiflu",
        "00004-0800-07",
        95,
    ),
    Treatment(
        "Amphetamines [Presence] in Urine by Screen Method",
        "Lorazepam",
        "00641-6000-10",
        70,
    ),
    Treatment(
        "Ethanol [Presence] in Serum or Plasma by Screen Method",
        "Naltrexone",
        "65757-0300-01",
        110,
    ),
)


@dataclass(frozen=True)
class CarePolicy:
    """Assignment constraints and the sampling weights for randomly generated values."""

    patients_per_doctor: int = 5
    patients_per_nurse: int = 5
    stays_per_room: int = 3
    max_stay_days: int = 6
    max_quantity: int = 3
    period: Period = REPORTING_QUARTER
    treatments: tuple[Treatment, ...] = TREATMENTS
    result_odds: Mapping[str, int] = field(
        default_factory=lambda: {POSITIVE: 1, NEGATIVE: 1}
    )
    stay_days_odds: Mapping[int, int] = field(
        default_factory=lambda: {0: 1, 1: 3, 2: 2, 3: 2, 4: 1, 5: 1}
    )
    visit_odds: Mapping[str, int] = field(
        default_factory=lambda: {
            "Routine Checkup": 3,
            "General Consultation": 2,
            "Emergency Visit": 4,
        }
    )


DEFAULT_POLICY = CarePolicy()
