"""Default parameters of the early-warning jobs.

Every job takes these as keyword arguments, so a caller can override any of
them; the values here are the ones the daily and weekly reports use.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Box:
    """Latitude-longitude box; edges are inclusive.

    When ``swlng > nelng`` the box crosses the antimeridian and wraps.
    """

    swlat: float
    swlng: float
    nelat: float
    nelng: float


# Area boxes of the two report legs (south-west and north-east corners).
CA_BOX = Box(swlat=41.2833333, swlng=-140.8833333, nelat=83.1, nelng=-50.75)
US_BOX = Box(swlat=25.489156, swlng=-128.826023, nelat=49.386847, nelng=-50.954936)

# Project whose first result holds the Canadian watch-list rules.
CA_WATCHLIST_PROJECT = 71863

# Names of the lists in the species_roles table.
LIST_TARGETS = "invasive"
LIST_LOOKALIKES = "non_invasive"
LIST_US_WATCHLIST = "us_watchlist"

# Alert terms of the comment report, in priority order: at one start position
# the earlier term wins.
ALERT_TERMS = (
    "new specie",
    "first record",
    "first detection",
    "first canadian",
    "first north american",
    "new",
    "brand new",
    "unknown",
    "cfia",
    "canadian food inspection agency",
)

# Comment report: look-back in days and the taxon group it covers.
COMMENT_DAYS = 7
COMMENT_GROUP = "insecta"

# Report sections, in order; every other group (null included) is "Others".
SECTION_GROUPS = ("Insecta", "Plantae", "Mollusca", "Fungi", "Chromista")
OTHERS_LABEL = "Others"

# Photo verdict labels.
INVASIVE = "invasive"
NON_INVASIVE = "non_invasive"
COPYRIGHT_BLOCKED = "REMOVED-COPYRIGHT"

# Model input: shorter side resized to 255, centre crop 224, ImageNet statistics.
IMAGE_RESIZE = 255
IMAGE_CROP = 224
IMAGE_MEAN = (0.485, 0.456, 0.406)
IMAGE_STD = (0.229, 0.224, 0.225)

# Mail texts.
SENDER = "Early Warning <early-warning@example.org>"
OBSERVATIONS_EMPTY_MESSAGE = "No observations found"
COMMENTS_EMPTY_MESSAGE = "No flagged comments found"
COMMENTS_SECTION_TITLE = "Flagged Comments"

# Default dates of the reports (a report runs "as of" a day and covers the days before).
DEFAULT_AS_OF = "2024-04-16"
DEFAULT_DAY = "2024-04-15"
SEASON_START = "2024-03-01"
SEASON_END = "2024-05-31"

# Dimension tables are broadcast only below this many rows.
BROADCAST_MAX_ROWS = 2_000_000
