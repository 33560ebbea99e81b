"""Edge-case test data generators. All people, contact details and malformed files are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from careroster.layouts import (
    DIAGNOSES_LAYOUT,
    EXCLUSIONS_LAYOUT,
    WALK_IN_MRN,
    table_column,
)
from careroster.profiles import PROFILES, Profile
from tests.support import to_csv_text, make_export_row

MISSING = [None, "", " "]
MRNS = [
    *MISSING,
    "\t",
    "0",
    " 001",
    "1",
    "a07",
    "A07",
    "0A07",
    *(f"{n:03d}" for n in range(1, 50)),
]
CODES = [
    "I10",
    "E11.9",
    "E11.8",
    "E78.5",
    "N18.3",
    "J44.9",
    "E66.9",
    "Z00",
    "Z0",
    "K21.9",
    "M54.5",
]
DIAGNOSIS_CELLS = [
    *MISSING,
    *CODES,
    *CODES,
    ",",
    "i10",
    "E119",
    " I 10",
    "I10\t",
    "N18.3;",
    ";",
    "I10,,E11.9,I10",
    ",J44.9, Z00,",
]
DAYS = [
    datetime(2023, 1, 1) + timedelta(days=n)
    for n in (0, 7, 8, 30, 60, 61, 179, 180, 181, 300, 364)
]
PHONES = [
    *MISSING,
    "000-000-0000",
    "1111111111",
    "+1 111 111 1111",
    "555-0100",
    "n/a",
    "(555) 010-0001 x2",
]
PHONES += [
    fmt.format(n)
    for n in range(10, 40)
    for fmt in ("(555) 010-00{}", "+1 555.010.00{}")
]
NAMES = [
    *MISSING,
    "ann",
    "ANN ",
    "Anne",
    "MARY ANN",
    "o'NEIL",
    "ÉLODIE",
    "élodie",
    "łukasz",
    '"Bo", Jr',
    "😀x",
]

VALUES_BY_COLUMN = {
    "first_name": NAMES,
    "last_name": NAMES,
    "patient_name": [
        *MISSING,
        "Lee, Ann",
        "Lee",
        ",",
        "Lee, Jr., Bo ",
        ", Ann",
        "Lee,",
        "a\nb,c\n",
    ],
    "birth_date": [
        *MISSING,
        "1900-01-01",
        "UNKNOWN",
        "unknown",
        *["1950-01-01", "1951-02-02"] * 4,
    ],
    "secondary_insurance": [
        *MISSING,
        *["MEDIGAP"] * 14,
        *[
            "TRICARE EAST",
            "Tricare East",
            "ChampVA",
            "VA ChampVA",
            "GA MEDICAID",
            "Medicaid GA",
        ],
        *[
            "MEDICAID",
            "BLUE CROSS BLUE SHIELD SC",
            "Blue Cross Blue Shield SC",
            "x\nTRICARE",
        ],
    ],
    "home_phone": PHONES,
    "cell_phone": PHONES,
    "email": [
        *MISSING * 9,
        "None@Example.com",
        "@",
        "a@b@c",
        "a b@c",
        "declined",
        " A@x.example",
        "a@x.example",
    ],
    "address_line1": [*MISSING, "1 Elm St", 'Gate "B"\r\nring twice\\', " 2 Oak Rd "],
    "state": [*MISSING, "GA", " ga", "SC", "all"],
    "full_address": [
        *MISSING,
        *[
            "1 Elm St, Apt 2, Alto, GA 01234",
            "1 Elm\nAlto, GA 01234-5678",
            "Alto, GA 01234",
        ],
        *[
            "1 Elm, Alto, ga 01234",
            "1 Elm, Alto, GA 01234\n",
            " ,  , GA 01234",
            "1 Elm,Alto, GA 01234",
        ],
    ],
    "provider_name": [*MISSING, "Roe, Kim", "ROE, KIM", "Poe, Al"],
    "provider_first_name": [
        *MISSING,
        "Kim",
        "Kim",
        "KIM",
        "Al",
        "Kym",
        "Élo",
        "n" * 260,
    ],
    "provider_last_name": [*MISSING, "Roe", "Roe", "Poe", "Rowes", "Doe "],
    "appointment_date": [
        *MISSING,
        "2023-02-30",
        "2023-1-8",
        "0000-01-01",
        "2023-01-08\n",
        *(str(day.date()) for day in DAYS),
    ],
    "appointment_facility_pos": [*MISSING, "22", *["11"] * 12],
    "appointment_facility_name": [*MISSING, "MAIN CLINIC", *["Main Clinic"] * 12],
    "financial_class": [*MISSING, "medicare", "medicare", "advantage"],
}
PRIMARY_PAYERS = [
    *MISSING,
    "medicare",
    "Medicare Advantage",
    "MEDICARE ADV",
    "Medicare Railroad",
    "Self",
]
ACCEPTED_PRIMARY = {
    "payer_only": "MEDICARE A AND B",
    "office_visit": "Medicare Part B",
    "single_provider": "MCR MEDICARE B",
    "named_site": "MEDICARE",
    "wide_codes": "MEDICARE B",
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables from small value pools to force duplicates and key collisions."""
    rng = random.Random(seed)
    facilities = [*(profile.name for profile in PROFILES), "closed_clinic"]
    edge_case_codes = [*MISSING, " I10", "i10", "I10, E11.9", ";", "Z0", "X99"]
    devices = [
        None,
        "Blood Pressure Monitor",
        "Glucose Meter",
        "Pulse Oximeter",
        "Weight Scale",
    ]
    measures = [
        None,
        "Blood Pressure",
        "Blood Glucose",
        "Oxygen Saturation",
        "Oxygen Satuation",
        "Weight",
    ]
    provider_names = [
        *MISSING,
        "Kim Roe",
        "Kim Roe",
        " Al Poe",
        "KIM POE",
        "Al Roe, MD",
        "Élo Roe",
    ]

    tables = {
        profile.roster_table: [
            make_export_row(
                profile,
                row_id,
                rng.choice(DAYS),
                **{c: _random_value(rng, profile, c) for c in profile.columns},
            )
            for row_id in rng.sample(range(-50, 10**4), 150)
        ]
        for profile in PROFILES
    }
    tables["patient_diagnoses"] = [
        {
            "mrn": _random_mrn(rng),
            "facility": rng.choice(facilities),
            "code": rng.choice(DIAGNOSIS_CELLS),
            "noted_at": rng.choice([None, *DAYS, DAYS[3] + timedelta(microseconds=1)]),
            "loaded_at": rng.choice(DAYS),
        }
        for _ in range(2400)
    ]
    tables["exclusions"] = [
        {
            "mrn": rng.choice(MRNS[:20]),
            "facility": rng.choice(facilities),
            "loaded_at": rng.choice(DAYS),
        }
        for _ in range(50)
    ]
    tables["ccm_codes"] = [
        {"diagnoses": code}
        for code in [*edge_case_codes, "I10", "I10", "E11.9", "E78.5", "N18.3"]
    ]
    tables["rpm_codes"] = [
        {"diagnoses": code, "facility": facility}
        for facility in facilities[1:]
        for code in [
            "J44.9",
            *rng.choices(edge_case_codes, k=4),
            *rng.choices(CODES[:7], k=3),
        ]
    ]
    tables["device_rules"] = [
        {
            "row_id": row_id,
            "facility": rng.choice(facilities),
            "diagnoses": rng.choice([*MISSING, *CODES[:8]]),
            "devices": rng.choice(devices),
            "data_point": rng.choice(measures),
        }
        for row_id in rng.sample(range(500), 90)
    ]
    tables["providers"] = [
        {
            "row_id": row_id,
            "facility": rng.choice(["payer_only", "wide_codes"]),
            "provider_name": rng.choice(provider_names),
            "email": rng.choice([None, "", f"dr{row_id}@x.example", "é" * 256]),
            "signature": rng.choice([None, f"Signed {row_id}", "😀" * 255, "s" * 256]),
        }
        for row_id in rng.sample(range(500), 30)
    ]
    files = [_random_delivery(rng) for _ in range(120)]
    tables["csv_files"] = [
        file | {"file_id": file_id, "received_at": rng.choice(DAYS[:3])}
        for file, file_id in zip(
            [*files, *rng.choices(files, k=20)], rng.sample(range(10**4), 140)
        )
    ]
    return tables


def _random_mrn(rng: random.Random) -> str | None:
    return WALK_IN_MRN if rng.random() < 1 / 3 else rng.choice(MRNS)


def _random_value(rng: random.Random, profile: Profile, column: str) -> str | None:
    if column == "mrn":
        return _random_mrn(rng)
    if column == "primary_insurance":
        return rng.choice([*PRIMARY_PAYERS, *[ACCEPTED_PRIMARY[profile.name]] * 16])
    if column == "code" or column in profile.code_columns:
        return rng.choice(
            [*DIAGNOSIS_CELLS, *MISSING * 4, ",".join(f"R{n}" for n in range(500))]
        )
    return rng.choice(VALUES_BY_COLUMN.get(column, [*MISSING, "00123"]))


def _random_delivery(rng: random.Random) -> dict:
    profile = rng.choice([*PROFILES, PROFILES[1]])
    layouts = {
        "roster": profile.layout,
        "diagnoses": DIAGNOSES_LAYOUT,
        "exclusions": EXCLUSIONS_LAYOUT,
    }
    kind = rng.choice(
        ["roster", "roster", "roster", "diagnoses", "diagnoses", "exclusions"]
    )
    layout = layouts[kind]

    expected_header = list(layout)
    drifted_headers = [
        [name.lower() for name in expected_header],
        expected_header[::-1],
        expected_header[1:] or ["Notes"],
        [*expected_header, "mrn"],
        [*expected_header, expected_header[0], None, ""],
    ]
    header = rng.choice([*[expected_header] * 10, *drifted_headers])
    columns = [layout.get(name) or table_column(name or "") for name in header]
    records = [
        [_random_value(rng, profile, column) for column in columns]
        for _ in range(rng.randrange(9))
    ]
    records = [
        rng.choice([*[record] * 9, record[:-1], [*record, None], []])
        for record in records
    ]

    text = to_csv_text([header, *records], rng.choice(["\n", "\r\n"]))
    corrupt = [
        None,
        "",
        "\ufeff\r\n\n",
        text[: len(text) * 2 // 3],
        text + 'a"b\n',
        text + '"a"b',
    ]
    content = rng.choice(
        [*[text] * 14, f"\ufeff{text}", f"\n{text}\n", text.rstrip("\r\n"), *corrupt]
    )
    facility = rng.choice([*[profile.name] * 20, "closed_clinic"])
    return {
        "facility": facility,
        "kind": kind,
        "file_name": "export.csv",
        "content": content,
    }
