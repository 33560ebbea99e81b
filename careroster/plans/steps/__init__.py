"""Individual screening steps, each run in isolation on a facility's full export.

Use them to inspect the effect of a single step when writing a new profile or debugging an
unexpected result. Each takes a `profile`, which defaults to a facility that uses the step.
"""
