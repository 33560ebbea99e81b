"""Staging helpers for the corpus operators' intermediate tables; see `careroster.staging`."""

from careroster.staging import Scratch, settings, stored

__all__ = ["Scratch", "settings", "stored"]
