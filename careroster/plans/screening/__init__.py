"""Pipelines that screen rosters and persist the resulting enrollment lists."""
