"""Screen healthcare facilities' patient exports for care programs using Spark."""

from careroster.plans.screening.inputs import MissingInputError
from careroster.plans.screening.screen import enrollment_list, screen
from careroster.profiles import (
    PROFILES,
    Gate,
    Profile,
    Provider,
    RunSettings,
    load_profiles,
)
from careroster.session import build_session
from careroster.sources.tables import InputFolder

__all__ = [
    "PROFILES",
    "Gate",
    "InputFolder",
    "MissingInputError",
    "Profile",
    "Provider",
    "RunSettings",
    "build_session",
    "enrollment_list",
    "load_profiles",
    "screen",
]
