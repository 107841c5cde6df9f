"""Shared settings for the predefined queries."""

from datetime import date

from deedflow.operators.cleaning import DateRules
from deedflow.operators.search import Search

RUN_DATE = date(2024, 3, 4)
DATE_RULES = DateRules(RUN_DATE)

# Search for a home in eight neighbouring localities, excluding business and industrial properties.
BUYER_SEARCH = Search(
    localities=(
        "Quillmere",
        "Brannowick",
        "Tarnleigh Heights",
        "Velmoor",
        "Ashkettle",
        "Merrowgate",
        "Dunmarrow",
        "Pellowfield",
    ),
    exclude_zonings=("IN1", "IN2", "I", "B", "B1", "B2", "B7"),
    exclude_purposes=(
        "Service stations",
        "Service stati",
        "Service statio",
        "Shop",
        "Hall",
        "Commercial",
    ),
    post_code_min=2750,
    post_code_max=2800,
    price_max=5_000_000,
    area_min=100,
    start_date=date(1990, 1, 1),
    end_date=date(2100, 1, 1),
)
