"""Small landed feeds built by the tests, in the landed-table layout."""

from __future__ import annotations

import datetime as dt

from salesmart.schemas import POS_FEED

T0 = dt.datetime(2024, 2, 1, 9, 0, 0)


def feed(spark, lines: list[tuple], batch_id: int = 1, start_line: int = 1, loaded_at=T0):
    """``lines`` are the ten text fields of a till export; lineage is added in order."""
    rows = []
    for i, line in enumerate(lines):
        rows.append((*line, batch_id, start_line + i, loaded_at + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, POS_FEED)


# A made-up dirty till export: mixed case, padding, a bad date, repeated transaction
# ids, a broken first copy, a missing total, an unknown region and an out-of-band age.
DIRTY = [
    (1, "2023-01-01", " c1 ", "female", "24", " beauty ", "2", "50", "100", "Northvale"),
    (1, "2023-01-02", "C9", "Male", "30", "Clothing", "1", "30", "30", "Northvale"),
    (2, "not-a-date", "C2", "Male", "25", "Clothing", "1", "30", "30", "Highmoor"),
    (2, "2023-01-31", "C2", "MALE", "25", "Clothing", "3", "30", "1", "Highmoor"),
    (3, "2023-02-01", "C3", "Male", "40", "Electronics", "0", "500", "500", "Northvale"),
    (3, "2023-02-02", "C3", "Male", "40", "Electronics", "1", "500", "500", "Northvale"),
    (4, "2023-02-03", "C4", "Female", "54", "Beauty", "1", "25", "", "Northvale"),
    (5, "2023-03-04", "C1", "Female", "25", "men's footwear", "1", "300", "300", "amber plains"),
    (6, "2023-03-06", "C5", "Other", "17", "Beauty", "4", "50", "200", "Old Harbour"),
    (7, "2024-01-01", "C6", "Male", "55", "Electronics", "1", "500", "500", "Highmoor"),
]
