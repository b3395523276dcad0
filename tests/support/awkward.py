"""Small source tables covering the edge cases the schemas allow. All values are synthetic, many deliberately invalid.

Nearly every column has nulls, and there are duplicate and orphaned keys. The reviews are skewed: one business,
one author and one duplicated row each account for a large share.
"""

import functools
import random
from datetime import datetime, timedelta

from starkiln.sources.schemas import ATTRIBUTES, WEEKDAYS
from tests.support.tables import (
    make_elite_years,
    make_feed_line,
    make_listing,
    make_review,
    make_reviewer,
)

FLAGS = [
    "True",
    "True",
    "False",
    "False",
    "None",
    None,
    "1",
    "0",
    "2",
    " 3 ",
    " YES\t",
    "n",
    "on",
    "",
]
WIFI = ["u'free'", "'no'", "paid", "u'paid'", "None", "u'a'b'", "Free", "", "'", None]
HOURS = [
    "9:0-17:30",
    "18:0-2:0",
    "0:0-0:0",
    "07:05-7:5",
    "24:0-1:0",
    "9:60-10:0",
    "closed",
    " 9:0-10:0",
    "",
    None,
]
NAMES = [
    "Quorvel's Kitchen",
    "Quorvel's Kitchen",
    "QUORVEL'S  KITCHEN ",
    'Café "Olé"',
    "",
    None,
]
STATES = ["VQ", "VQ", "VQ", "KZ", "KZ", "vq", "VQ ", "Total", "", None]
CATEGORIES = [
    "Restaurants",
    " Restaurants",
    "Bars",
    " Bars",
    "bars",
    " Food",
    "Tea ",
    "All Categories",
    "É",
    "",
    " ",
]
STARS = [1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0, None]
TEXTS = [
    *(
        "Great tea, GREAT cake!",
        "awful\nand cold",
        "Don't go: très cher",
        "warm 😀 friendly",
        "42",
        "",
        None,
    ),
    *("é" * 3999, "😀" * 3999, "a" * 4000),
]
INVALID_TIMESTAMPS = [
    "2021-02-30 10:00:00",
    "2021-03-01 24:00:00",
    "2021-3-1 10:00:00",
    "2021-03-01",
    "soon",
    "",
]
BAD_LINES = [
    *(
        None,
        "",
        " \t",
        '{"business_id": "b1", "name": "cut o',
        "[]",
        '"b1"',
        '{"business_id": "b1"} {}',
    ),
    *("{}", '{"business_id": ""}', '{"Business_Id": "b1"}'),
    *(
        '{"business_id": "b1", "stars": "4"}',
        '{"business_id": "b1", "review_count": 1.5}',
    ),
]

BUSINESS_IDS = [f"b{number}" for number in range(60)]
USER_IDS = [f"u{number}" for number in range(30)]


@functools.cache
def awkward_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    businesses = [_generate_listing(rng, business_id) for business_id in BUSINESS_IDS]
    businesses[1]["address"] = "x" * 4001
    businesses[2]["latitude"] = 1e15
    businesses[3]["categories"] = "Bars," + "y" * 4001
    businesses[4]["attributes"] = dict.fromkeys(ATTRIBUTES, "0")
    businesses[5] |= {"latitude": 0.0, "longitude": 179.995}
    businesses[6] |= {"latitude": -0.005, "longitude": -179.995}
    years = [2019, 2020, 2021, 2022, 2023, None]
    elite_years_per_user = [
        make_elite_years(user_id, *rng.choices(years, k=rng.randint(1, 4)))
        for user_id in [*USER_IDS[:22], None]
    ]
    return {
        "businesses": businesses,
        "business_feed": _generate_feed(rng),
        "checkins": _generate_checkins(rng),
        "reviewers": [
            make_reviewer(user_id, rng.choice([1.01, 3.33, 4.75, None]))
            for user_id in ["u0", *USER_IDS[4:]]
        ],
        "elite_years": [row for rows in elite_years_per_user for row in rows],
        "reviews": _generate_reviews(rng),
    }


def _sample_skewed_id(rng: random.Random, ids: list[str]) -> str | None:
    """Return the first ID a third of the time; otherwise any ID except the last five, an unknown ID or null."""
    return (
        ids[0]
        if rng.random() < 1 / 3
        else rng.choice([*ids[:-5], "stranger", ids[1].upper(), None])
    )


def _generate_listing(rng: random.Random, business_id: str) -> dict:
    attributes = {
        name: rng.choice(WIFI if name == "WiFi" else FLAGS) for name in ATTRIBUTES
    }
    hours = {day: rng.choice([*HOURS, None, None]) for day in WEEKDAYS}
    categories = ",".join(rng.choices(CATEGORIES, k=rng.randint(1, 4)))
    return make_listing(
        business_id,
        name=rng.choice([*NAMES, business_id]),
        city=rng.choice(["Oakton", "oakton", "Elm", None]),
        state=rng.choice(STATES),
        latitude=rng.choice([28.00005, 28.014, 28.0299999, -0.00005, None]),
        longitude=rng.choice([-120.00005, -120.012, 7.0, None]),
        stars=rng.choice(STARS),
        review_count=rng.choice([0, 1, 2, 7, 300, None]),
        is_open=rng.choice([1, 1, 1, 0, None]),
        attributes=rng.choice([attributes] * 9 + [None]),
        categories=rng.choice([categories] * 9 + [None]),
        hours=rng.choice([hours] * 9 + [None]),
    )


def _generate_feed(rng: random.Random) -> list[dict]:
    payloads = list(BAD_LINES)
    for _ in range(90):
        business_id = _sample_skewed_id(rng, BUSINESS_IDS) or f"new{rng.randrange(5)}"
        fields = _generate_listing(rng, business_id) | {
            "unknown": {"nested": [1, True]}
        }
        partial_record = {
            name: value
            for name, value in fields.items()
            if name == "business_id" or rng.random() < 0.9
        }
        payloads.append(rng.choice([partial_record, make_listing(business_id)]))
    rng.shuffle(payloads)
    return [
        make_feed_line(n, payload, f"2024-01-{rng.randint(1, 20):02}")
        for n, payload in enumerate(payloads)
    ]


def _generate_checkins(rng: random.Random) -> list[dict]:
    timestamps = [
        str(datetime(2022, 12, 1) + timedelta(minutes=30 * rng.randrange(4000)))
        for _ in range(150)
    ]
    records = [
        {
            "business_id": _sample_skewed_id(rng, BUSINESS_IDS),
            "date": rng.choice([", ", ","]).join(
                rng.choices(timestamps + INVALID_TIMESTAMPS, k=rng.randrange(25))
            ),
        }
        for _ in range(50)
    ]
    return [*records, *[records[0]] * 20, {"business_id": "b0", "date": None}, {}, {}]


def _generate_reviews(rng: random.Random) -> list[dict]:
    dates = [
        "2019-06-15",
        "2021-12-31 23:59:59",
        "2022-01-01",
        "2022-12-20",
        "2023-01-01",
        "2023-02-10",
        None,
    ]
    load_times = [
        "2022-06-01",
        "2022-12-31 23:59:59.999999",
        "2023-01-01",
        "2023-10-01",
        "2024-01-01",
        "2024-02-02",
    ]
    rows = [
        make_review(
            f"r{number}",
            rng.choice(dates),
            loaded_at,
            user_id=_sample_skewed_id(rng, USER_IDS),
            business_id=_sample_skewed_id(rng, BUSINESS_IDS),
            stars=rng.choice(STARS),
            useful=rng.choice([0, 0, 1, 1, 2, -1, None]),
            text=rng.choice(TEXTS),
        )
        for number in range(300)
        for loaded_at in rng.sample(load_times, rng.choice([1, 1, 2, 4]))
    ]
    rows += [*rows[::9], *[make_review("copied", user_id="u5", business_id="b7")] * 200]
    rng.shuffle(rows)
    return rows
