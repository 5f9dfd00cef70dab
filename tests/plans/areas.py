"""A small area hierarchy for hand-written test cases. All names are made up for the tests."""

from tests.support import records

AREAS = records(
    "geoitem area_name area_level parent_geoitem sort_no area_km2 housing_stock",
    ("nl00", "Nederland", "nl", None, None, 4000.0, None),
    ("pv1", "Heuvelland", "pv", "nl00", None, 900.0, None),
    ("cr1", "Noord-Heuvelland", "cr", "pv1", 1, 500.0, 2000),
    ("cr2", "Midden-Heuvelland", "cr", "pv1", 2, None, 0),
    ("cr3", "Zuid-Heuvelland", "cr", "pv1", 3, 100.0, None),
    ("gm1", "Heuvelland", "gm", "cr1", None, 50.0, None),
    ("gm2", "'s-Beekdaël (O.)", "gm", "cr1", None, 20.0, None),
)

NORTH, MIDDLE, SOUTH = (
    area["area_name"] for area in AREAS if area["area_level"] == "cr"
)
