"""Analysis of patients' diagnosis codes, before insurance or site rules are applied."""
