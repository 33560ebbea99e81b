"""Per-facility screening configuration. Adding a facility only requires a new profile."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

from careroster import layouts


@dataclass(frozen=True)
class Gate:
    """An eligibility rule on one roster column. Comparisons are exact and case-sensitive.

    A row is rejected if its value matches none of `like`, is not in `one_of`, or matches any
    of `not_like`. Nulls pass these checks; `required` rejects nulls and empty strings.
    """

    column: str
    like: tuple[str, ...] = ()
    one_of: tuple[str, ...] = ()
    not_like: tuple[str, ...] = ()
    required: bool = False


@dataclass(frozen=True)
class Provider:
    """The signing provider for all of a practice's patients."""

    name: str
    email: str


@dataclass(frozen=True)
class Profile:
    """Configuration for reading, screening and cleaning one facility's export.

    Attributes:
        name: Facility name used in the lookup tables. Its roster table is `roster_<name>`.
        layout: Export headers in file order, each mapped to its standard name or None.
        primary, secondary, site: Gates for primary insurance, secondary insurance and visit site.
        diagnosis_table: Whether a patient's codes come from the `patient_diagnoses` table.
        code_columns: Roster columns to read each row's codes from instead. If neither source is
            set, the facility enrolls by insurance alone.
        rules_name_data_point: Whether device rules specify a data point rather than a device.
        capitalized: Name columns to capitalize.
        phone_columns, phone_punctuation: Phone columns to clean and the characters to strip.
        directory_columns: Columns to look up in the provider directory: `email`, `signature`.
        fixed_provider: Provider assigned to every row, for a practice without a directory.
        email_prefix: Optional facility-specific prefix for placeholder email addresses.
        code_list_width: Maximum length of `combined_diagnoses` in the downstream system.
        lists_rejected: Whether the delivered list includes rejected rows.
        clears_flags: Whether the stored flags are cleared once the list is delivered.
    """

    name: str
    layout: Mapping[str, str | None] = field(hash=False)
    primary: Gate | None = None
    secondary: Gate | None = None
    site: Gate | None = None
    diagnosis_table: bool = False
    code_columns: tuple[str, ...] = ()
    rules_name_data_point: bool = False
    capitalized: tuple[str, ...] = ("first_name", "last_name")
    phone_columns: tuple[str, ...] = ("home_phone",)
    phone_punctuation: str = "()- "
    directory_columns: tuple[str, ...] = ()
    fixed_provider: Provider | None = None
    email_prefix: str | None = None
    code_list_width: int = 10000
    lists_rejected: bool = False
    clears_flags: bool = False

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(
                f"A facility name holds only letters, digits and '_': {self.name!r}"
            )
        if self.diagnosis_table and self.code_columns:
            raise ValueError(
                f"{self.name}: choose diagnosis_table or code_columns, not both"
            )
        if self.directory_columns and self.fixed_provider:
            raise ValueError(
                f"{self.name}: choose directory_columns or fixed_provider, not both"
            )

    @property
    def roster_table(self) -> str:
        return f"roster_{self.name}"

    @property
    def gates(self) -> list[Gate]:
        return [gate for gate in (self.primary, self.secondary, self.site) if gate]

    @property
    def has_programs(self) -> bool:
        return self.diagnosis_table or bool(self.code_columns)

    @property
    def standard_names(self) -> dict[str, str]:
        """Mapping of export headers to standard column names, excluding unmapped headers."""
        return {header: name for header, name in self.layout.items() if name}

    @property
    def columns(self) -> list[str]:
        """The export's conformed column names, in file order."""
        return [
            name or layouts.table_column(header) for header, name in self.layout.items()
        ]

    @property
    def renames(self) -> list[tuple[str, str]]:
        """(source, conformed) name pairs for both file headers and loaded table columns."""
        table_columns = [layouts.table_column(header) for header in self.layout]
        return [*zip(self.layout, self.columns), *zip(table_columns, self.columns)]


@dataclass(frozen=True)
class RunSettings:
    """Per-run settings. The default date is fixed to keep results reproducible."""

    run_date: date = date(2024, 1, 31)
    email_prefix: str = "clinic"
    email_domain: str = "example.org"


# The payer patterns below are the plan names that each facility accepts or denies, in the
# spelling and case of its own billing system.
_DENIED_SECONDARY_PLANS = (
    "%TRICARE%",
    "%ChampVA%",
    "%MEDICAID%",
    "%BLUE CROSS BLUE SHIELD SC%",
)

PAYER_ONLY = Profile(
    name="payer_only",
    layout=layouts.PAYER_ONLY_LAYOUT,
    primary=Gate("primary_insurance", like=("MEDICARE A AND B",)),
    secondary=Gate(
        "secondary_insurance", not_like=_DENIED_SECONDARY_PLANS, required=True
    ),
    directory_columns=("email",),
)

OFFICE_VISIT = Profile(
    name="office_visit",
    layout=layouts.OFFICE_VISIT_LAYOUT,
    primary=Gate("primary_insurance", like=("Medicare%",)),
    secondary=Gate(
        "secondary_insurance",
        not_like=(
            "%Tricare%",
            "ChampVA%",
            "Medicaid%",
            "MEDICAID%",
            "%BLUE CROSS BLUE SHIELD SC%",
        ),
        required=True,
    ),
    site=Gate("appointment_facility_pos", like=("11",)),
    diagnosis_table=True,
    clears_flags=True,
)

SINGLE_PROVIDER = Profile(
    name="single_provider",
    layout=layouts.SINGLE_PROVIDER_LAYOUT,
    primary=Gate("primary_insurance", like=("MCR MEDICARE%",)),
    secondary=Gate("secondary_insurance", required=True),
    diagnosis_table=True,
    capitalized=(),
    fixed_provider=Provider("Dr Example", "provider@example.org"),
    code_list_width=2000,
)

NAMED_SITE = Profile(
    name="named_site",
    layout=layouts.NAMED_SITE_LAYOUT,
    primary=Gate("primary_insurance", one_of=("MEDICARE", "Medicare Railroad")),
    site=Gate("appointment_facility_name", one_of=("Main Clinic",)),
    diagnosis_table=True,
    phone_columns=("home_phone", "cell_phone"),
    phone_punctuation="-",
    clears_flags=True,
)

WIDE_CODES = Profile(
    name="wide_codes",
    layout=layouts.WIDE_CODES_LAYOUT,
    primary=Gate("primary_insurance", like=("MEDICARE%",)),
    secondary=Gate(
        "secondary_insurance", not_like=_DENIED_SECONDARY_PLANS, required=True
    ),
    code_columns=(
        "pat_def_diag_1_code",
        "pat_def_diag_2_code",
        "pat_def_diag_3_code",
        "pat_def_diag_4_code",
        "pat_last_vst_diagnosis_codes",
    ),
    rules_name_data_point=True,
    directory_columns=("email", "signature"),
    code_list_width=255,
    lists_rejected=True,
)

PROFILES = (PAYER_ONLY, OFFICE_VISIT, SINGLE_PROVIDER, NAMED_SITE, WIDE_CODES)


def roster_columns(profiles: Iterable[Profile]) -> list[str]:
    """Return the combined roster columns: standard columns first, then facility-specific ones."""
    profile_columns = [column for profile in profiles for column in profile.columns]
    return list(dict.fromkeys([*layouts.STANDARD_COLUMNS, *profile_columns]))


def filter_profiles_by_columns(
    profiles: Iterable[Profile], *columns: str
) -> list[Profile]:
    """Return the profiles whose exports contain all the given columns."""
    return [profile for profile in profiles if set(columns) <= set(profile.columns)]


def load_profiles(path: str) -> tuple[Profile, ...]:
    """Read profiles from a JSON list of objects whose keys are the attributes of `Profile`."""
    return tuple(
        _build_from_settings(Profile, entry)
        for entry in json.loads(Path(path).read_text("utf-8"))
    )


_NESTED_SETTINGS = {
    "primary": Gate,
    "secondary": Gate,
    "site": Gate,
    "fixed_provider": Provider,
}


def _build_from_settings(config_cls: type, settings: dict):
    kwargs = {}
    for key, value in settings.items():
        if key in _NESTED_SETTINGS and value is not None:
            value = _build_from_settings(_NESTED_SETTINGS[key], value)
        kwargs[key] = tuple(value) if isinstance(value, list) else value
    return config_cls(**kwargs)
