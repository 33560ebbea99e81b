"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        row = [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


def find_component_roots(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    roots = {}
    for start in sorted(neighbors):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = start
                stack.extend(neighbors[node])
    return roots


def parse_csv(text: str) -> list[list[str | None]] | None:
    """Parse CSV text into records character by character. Return None if the quoting is invalid."""
    records = []
    record = []
    value = None
    state = "start"
    for i, character in enumerate(text):
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                value += character
        elif character == '"':
            if state == "plain":
                return None
            value = "" if state == "start" else value + '"'
            state = "quoted"
        elif character == ",":
            record = [*record, value]
            value = None
            state = "start"
        elif character == "\n":
            if record or value is not None:
                records.append([*record, value])
            record, value, state = [], None, "start"
        elif character == "\r":
            if text[i + 1 : i + 2] != "\n":
                return None
        elif state == "closed":
            return None
        else:
            value, state = (value or "") + character, "plain"
    if state == "quoted":
        return None
    return [*records, [*record, value]] if record or value is not None else records
