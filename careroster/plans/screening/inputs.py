"""Validation of required tables and columns before a run starts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from careroster.profiles import Profile
from careroster.sources.tables import Tables, open_concurrently, roster


class MissingInputError(ValueError):
    """Raised when required tables or columns are missing. `problems` lists each one."""

    def __init__(self, problems: Iterable[str]):
        self.problems = list(dict.fromkeys(problems))
        super().__init__("Cannot screen: " + "; ".join(self.problems))


def get_required_inputs(profile: Profile, devices: bool = True) -> dict[str, list[str]]:
    """Return the columns that a facility's rules require, keyed by table name."""
    gate_columns = [gate.column for gate in profile.gates]
    roster_columns = [
        "row_id",
        "mrn",
        "home_phone",
        "cell_phone",
        "email",
        *gate_columns,
    ]
    roster_columns += [
        *profile.code_columns,
        *profile.capitalized,
        *profile.phone_columns,
    ]
    required = {profile.roster_table: roster_columns, "exclusions": ["facility", "mrn"]}
    if profile.diagnosis_table:
        required["patient_diagnoses"] = ["facility", "mrn", "code"]
    if profile.has_programs:
        required["ccm_codes"] = ["diagnoses"]
        required["rpm_codes"] = ["facility", "diagnoses"]
    if profile.has_programs and devices:
        rule_target_column = (
            "data_point" if profile.rules_name_data_point else "devices"
        )
        required["device_rules"] = [
            "row_id",
            "facility",
            "diagnoses",
            rule_target_column,
        ]
    if profile.directory_columns:
        roster_columns += ["provider_first_name", "provider_last_name"]
        required["providers"] = [
            "row_id",
            "facility",
            "provider_name",
            *profile.directory_columns,
        ]
    return required


def check_inputs(
    tables: Tables, profiles: Sequence[Profile], *, devices: bool = True
) -> None:
    """Raise a single `MissingInputError` listing any missing inputs across all facilities."""
    open_concurrently(
        tables, (name for p in profiles for name in get_required_inputs(p, devices))
    )
    problems = []
    for profile in profiles:
        for name, columns in get_required_inputs(profile, devices).items():
            if name not in tables:
                problems.append(f"table {name} is missing")
                continue
            table = (
                roster(tables, profile)
                if name == profile.roster_table
                else tables[name]
            )
            actual_columns = table.columns
            problems += [
                f"{name} lacks column {c}" for c in columns if c not in actual_columns
            ]
    if problems:
        raise MissingInputError(problems)
