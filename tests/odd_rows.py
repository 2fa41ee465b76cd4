"""Edge-case rows for a small raw zone. All data, including the malformed values, is synthetic.

Values are drawn from small pools to produce duplicate keys, ties and exact boundary values.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.rows import (
    ad,
    make_landing_file,
    make_log_row,
    log_line,
    make_passenger,
    make_post,
    make_sale,
)

CAR_MAKES = ["Zorbo"] * 6 + [
    "Évra",
    "Évra",
    " zorbo ",
    "ZORBO\t",
    "Unknown",
    "",
    "  ",
    None,
]
EDGE_CASE_TEXTS = [
    'say "hi", ok',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "a\r\nb",
    "#1",
    "￮",
    "😀",
]
COUNTRIES = ["Farland"] * 5 + ["Île, la", " Farland", "", None]
EDGE_CASE_NUMBERS = [
    *(
        "N/A",
        "",
        " ",
        "$1.2",
        "1,2",
        "1f",
        "2d",
        "0x1p3",
        "\t3",
        "4\n",
        "1e",
        "٣",
        "--1",
        None,
    ),
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        "-2",
        "-0",
        "+7",
        ".5",
        "5.",
        " 1.1 ",
        "2.5e-2",
        "1E2",
    ),
]
EDGE_CASE_AD_TIMESTAMPS = [
    *(
        "soon",
        "",
        None,
        "13/01/2024 10:00",
        "01/02/2024 10:00:59",
        "1/2/2024 10:00",
        "2024-01-01",
    ),
    *(
        "2024-02-30 10:00:00",
        "2024-03-07T09:05:00",
        " 2024-03-07 09:05:00",
        "2024-03-07 9:05:00",
    ),
    *("2024-03-07 09:05:00\n", "2024-03-07T09:05:00+02:00", "2024-03-07 09:05:00Z"),
]
USER_AGENTS = [
    "Mozilla/5.0 (X11; Linux) AppleWebKit/537.36 Chrome/90.0 Safari/537.36 Edge/18.1",
    "Mozilla/5.0 (Phone (5G); fr) Gecko Firefox/130.0.",
    *(
        "curl/8.0",
        "",
        " leading",
        'App/1 (; "beta")',
        "() (écran)",
        "a b\x85 (c\rd)",
        "edge/1",
    ),
]
PAGES = [
    *(
        "/",
        "/listing/1",
        "/listing/2?ref=ad",
        "/cart",
        "/checkout",
        "/checkout/confirm",
    ),
    *("/Cart", "/cart/", "/cart?x=1?y", "?q", "/listing", "/é"),
]
WORDS = [
    *(
        "great",
        "GREAT",
        "awful",
        "bad",
        "génial",
        "Отлично",
        "not",
        "it's",
        "a_b",
        "42",
        "٣",
        "½",
    ),
    *(
        "zorbo",
        "mini",
        "#Tag",
        "#tag",
        "##x",
        "#é_1",
        "a#b",
        "#",
        "🚗",
        "新车",
        "é",
        "\n",
        "\t",
    ),
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    weights = {
        "great": 2,
        "awful": -3,
        "bad": -2,
        "génial": 3,
        "отлично": 1,
        "it's": -1,
        "42": 0,
    }
    return {
        "ad_events": _make_ad_rows(rng),
        "car_transactions": _make_sale_rows(rng),
        "web_logs": _make_log_rows(rng),
        "social_posts": _make_post_rows(rng),
        "landing_files": _files(rng),
        "passengers": _make_passenger_rows(rng),
        "rated_posts": _make_rating_rows(rng),
        "sentiment_lexicon": [
            {"word": word, "weight": n} for word, n in weights.items()
        ],
    }


def _random_landing_date(rng: Random) -> date:
    return date(2024, 6, 30) + timedelta(
        rng.choice([-150, -1, 0, 1, 60, 153, 154, 190])
    )


def _make_ad_rows(rng: Random) -> list[dict]:
    choice = rng.choice
    # The start time falls in the hour skipped by DST in the test session's time zone.
    start = datetime(2024, 3, 10, 2, 30)
    formats = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ", "%m/%d/%Y %H:%M"]

    def random_timestamp() -> str | None:
        offset = timedelta(
            days=choice([0, 1, 6, 7, 8, 14, 40]), seconds=choice([0, 0, 1, 60, 3600])
        )
        return (
            choice(EDGE_CASE_AD_TIMESTAMPS)
            if rng.random() < 0.2
            else (start + offset).strftime(choice(formats))
        )

    rows = [
        ad(
            ad_id=choice(
                ["AD-1"] * 6 + ["AD-2", "AD-2", "AD-3", "ad-1", " AD-1", "", None]
            ),
            campaignid=choice(["CMP-1"] * 6 + ["CMP-2", "CMP-2", "", None]),
            event_type=choice(
                ["impression", "Click", "CONVERSION"] * 4 + [" click", "a,b", "", None]
            ),
            timestamp=random_timestamp(),
            cost=choice(["0.25"] * 10 + EDGE_CASE_NUMBERS),
            device_type=choice(["mobile"] * 4 + ["Mobile", "télé", "", None]),
            car_name=choice(CAR_MAKES + EDGE_CASE_TEXTS),
            country=choice(COUNTRIES),
            landed_on=_random_landing_date(rng),
        )
        for _ in range(600)
    ]
    isolated_key = {"ad_id": "AD-9", "campaignid": "CMP-9", "device_type": None}
    seven_day_boundary_rows = [
        ad(**isolated_key, event_type="impression", timestamp="2024-03-01 00:00:00"),
        ad(**isolated_key, event_type="click", timestamp="2024-03-05 12:00:00"),
        ad(**isolated_key, event_type="conversion", timestamp="2024-03-12 12:00:00"),
        ad(**isolated_key, event_type="conversion", timestamp="2024-03-12 12:00:01"),
    ]
    return rows + seven_day_boundary_rows + [ad(cost="NaN")] * 300


def _make_sale_rows(rng: Random) -> list[dict]:
    choice = rng.choice
    edge_case_dates = [
        "2/30/2024",
        "3/7/24",
        "2024-03-07",
        "3/7/2024 ",
        "003/7/2024",
        "",
        None,
    ]
    boundary_amounts = ["0", "100000000", "100000003", "100000005"]

    def random_date() -> str | None:
        year = choice([2023, 2024, 2024])
        month = choice(["1", "02", "3", "4", "5", "10", "12"])
        return (
            choice(edge_case_dates)
            if rng.random() < 0.15
            else f"{month}/{choice([1, 4, 28])}/{year}"
        )

    rows = [
        make_sale(
            transaction_id=choice([rng.randrange(150)] * 12 + [None, -5, 2**63 - 1]),
            first_name=choice(
                [
                    "Ada",
                    "ada ",
                    "Adá",
                    "Ad",
                    "Aa",
                    "Aad",
                    "Ida",
                    "Ada\t",
                    "A😀a",
                    "",
                    None,
                ]
            ),
            last_name=choice(
                [
                    "Example",
                    "Exampel",
                    "Exampl",
                    "Xample",
                    "x" * 90,
                    " ",
                    *EDGE_CASE_TEXTS[:4],
                ]
            ),
            country=choice(COUNTRIES),
            zip_code=choice(["01234"] * 5 + ["1234", "01234 ", "00000", "", None]),
            car_name=choice(CAR_MAKES),
            car_model=choice(["Mini", "Mini", "Maxi", " Maxi", "Midi", "", None]),
            car_model_year=choice(
                ["2024", "2023", "2024.9", "2025", "1885.9", "1886", "2e3", "x", None]
            ),
            amount=choice(
                ["1000", "1000", "2500.5", "19999.99", "300"] * 8
                + boundary_amounts
                + EDGE_CASE_NUMBERS
            ),
            payment_method=choice(["cash", "CASH", "leasing", " cash", "", None]),
            transaction_status=choice(
                ["completed", "Completed", "failed", "refunded", "odd", None]
            ),
            transaction_date=random_date(),
            landed_on=_random_landing_date(rng),
        )
        for _ in range(450)
    ]
    reverted_updates = [
        make_sale(transaction_id=500, amount=amount, landed_on=date(2024, month, 1))
        for month, amount in enumerate(
            ["1", "1", "2", "x", "x", "1", "1", "1"], start=1
        )
    ]
    flat_series = [
        make_sale(
            transaction_id=600,
            country="Quiet",
            amount=None,
            transaction_date="1/1/2024",
        ),
        make_sale(transaction_id=601, country="Quiet", transaction_date="2/15/2024"),
    ]
    return rows + reverted_updates + flat_series + [make_sale(transaction_id=7)] * 200


def _make_log_rows(rng: Random) -> list[dict]:
    choice = rng.choice
    lines = []
    # The second start time falls in the hour repeated by DST in the test session's time zone.
    for start in (
        datetime(2024, 3, 10, 1, 30),
        datetime(2024, 11, 3, 1),
        datetime(2024, 12, 1, 23),
    ):
        for ip in ("192.0.2.1", "192.0.2.2", "2001:db8::1"):
            timestamp = start
            for _ in range(70):
                timestamp += timedelta(
                    seconds=choice([0, 0, 0, 1, 5, 59, 60, 600, 1799, 1800, 1801])
                )
                status = choice(
                    [200] * 8 + [101, 301, 399, 400, 404, 499, 500, 599, 600, "007"]
                )
                lines.append(
                    log_line(
                        timestamp,
                        ip,
                        choice(PAGES[:6] * 3 + PAGES),
                        status,
                        choice(USER_AGENTS),
                    )
                )
    for ip, interval in (
        ("198.51.100.1", 3),
        ("198.51.100.2", 59 / 19),
        ("198.51.100.3", 60 / 19),
    ):
        for step in range(20):
            timestamp = datetime(2024, 11, 10, 23, 59, 30) + timedelta(
                seconds=round(step * interval)
            )
            lines.append(
                log_line(timestamp, ip, f"/listing/{step}", choice([200, 200, 503]))
            )
    lines += [
        log_line(ip="198.51.100.9"),
        *(
            "",
            "garbage",
            log_line()[:60],
            log_line(status=2000),
            log_line(endpoint="/a b"),
        ),
        *(
            log_line("2024-13-45 00:00:00"),
            log_line("0000-00-00 00:00:00", endpoint="/undated"),
        ),
        *(
            f"12{log_line()}",
            f'{log_line()} - Referer: "-" tail',
            f"{log_line()} {log_line()}",
        ),
        *(log_line("1969-12-31 23:59:59"), log_line("1970-01-01 00:29:59")),
        log_line(agent="x" * 9000),
    ]
    return [
        make_log_row(line, _random_landing_date(rng))
        for line in lines + [log_line(endpoint="/cart")] * 350
    ]


def _text(rng: Random) -> str | None:
    prose = " ".join(rng.choices(WORDS, k=rng.randrange(9)))
    return rng.choice(
        [prose] * 6 + ["Awful, awful! #spam", "  bad ", "", None, *EDGE_CASE_TEXTS[:2]]
    )


def _make_post_rows(rng: Random) -> list[dict]:
    choice = rng.choice

    def random_timestamp() -> str | None:
        day = choice(
            [
                "01-01",
                "01-07",
                "01-08",
                "01-22",
                "02-29",
                "03-10",
                "04-01",
                "12-30",
                "02-30",
            ]
        )
        fraction = choice([".123"] * 8 + [".1", ".12", "", ".", ".123456", ".123Z"])
        return choice([f"2024-{day}T02:30:00{fraction}"] * 12 + ["just now", "", None])

    def random_metrics() -> dict | None:
        limits = {"likes": 1000, "comments": 500, "shares": 200}
        counters = {
            name: choice([1, 1, -5, limit, limit + 1, None])
            for name, limit in limits.items()
        }
        return choice([counters] * 5 + [None])

    rows = [
        make_post(
            timestamp=random_timestamp(),
            action=choice(
                ["viewed_post", " Liked_Post ", "shared_post\t", "reposted", "", None]
            ),
            age_group=choice(["25-34", " 25-34", "  ", None]),
            gender=choice(["female", "MALE", None]),
            location=choice(["Farville", None, *EDGE_CASE_TEXTS]),
            car_make=choice(CAR_MAKES),
            car_model=choice(["Mini", "Great 42", "", None]),
            post_content=_text(rng),
            engagement_metrics=random_metrics(),
            landed_on=_random_landing_date(rng),
        )
        for _ in range(400)
    ]
    return rows + [make_post(post_content="bad bad #copy")] * 200


def _files(rng: Random) -> list[dict]:
    post = json.dumps(
        {"action": 'é\n"x"', "Channel": "no", "engagement_metrics": {"likes": -1}}
    )
    other_post = json.dumps(
        {"channel": "app", "extra": [{"action": 1}], "engagement_metrics": None}
    )
    contents = {
        "ad_events.csv": [
            *(
                "",
                "\n\r\n",
                "ad_id,cost",
                "AD_ID,Cost\r\n1,2\r\n",
                "cost,ad_id\n\n 3 ,4,5\n6\n,\n",
            ),
            'ad_id,"car_name",ad_id,Placement\n"1,2","say \\"hi\\", ok",3,""\n',
            "\nad_id,file_id,a.b `c`,country\n7,8,9,back\\\\slash\n",
            f'ad_id,car_name\n1,"{"long, " * 5000}"',
        ],
        "stock.v2.csv": [
            "a,b,c,d,e,f,g\n2147483647,2147483648,9223372036854775808,1.5,NaN,,1\n",
            "a,b,c,d,e,f,g\n-2147483648, +1 ,1,1e3,1,, \n",
            "g,f,h\n1,,2024-01-01\n",
        ],
        "web_logs.txt": [
            *(
                "",
                "\n",
                "\r\n\r\n",
                "junk",
                f"{log_line()}\r\n\njunk\r",
                f"a\rb\n{log_line()}",
            ),
            f"{log_line('2024-13-45 00:00:00')}\n{log_line()[:50]}\n",
        ],
        "social_posts.json": [
            *(
                post,
                f" \n{other_post}\n",
                f"[{post},\r\n{other_post},{post},{{}}]",
                "[]",
                "",
                "null",
                '"text"',
            ),
            *(
                f"[{post},{post[:20]}",
                f"[{post}",
                f"[{post}] x",
                f"[{post}]]",
                f"{post},{post}",
                "[null]",
            ),
            *(
                f"{post}\n{post}",
                f"[{post}],[{post}]",
                f"[{post},3]",
                f"[[{post}]]",
                "[{'action': 'x'}]",
            ),
        ],
        **{
            name: ["", "é"]
            for name in ("csv", ".db", "a.CSV", "a.csv.tmp", "notes.xml", "a.", "")
        },
    }
    files = [
        (name, content) for name, texts in contents.items() for content in texts
    ] * 3
    rng.shuffle(files)
    return [
        make_landing_file(
            file_id=file_id,
            sender=rng.choice(["big", "big", "small"]),
            file_name=name,
            content=content,
            landed_on=_random_landing_date(rng),
        )
        for file_id, (name, content) in enumerate(files)
    ]


def _make_passenger_rows(rng: Random) -> list[dict]:
    choice = rng.choice
    return [
        make_passenger(
            passengerid=passenger_id,
            survived=choice([0, 1, None]),
            name=choice([" padded ", "", None, *EDGE_CASE_TEXTS]),
            age=choice([1.0, 2.0, 3.5, 1e-7, float("nan"), None]),
            sibsp=choice([2**60 + 1, 2**60 + 1, 2**60 + 2, None]),
            parch=None,
            ticket=choice(["007", "T 1", None]),
            fare=choice([rng.random(), rng.random(), float("inf"), None]),
        )
        for passenger_id in range(60)
    ]


def _make_rating_rows(rng: Random) -> list[dict]:
    labels = ["negative", "neutral", "positive", "positive", "Positive", "unsure", None]
    return [
        {
            "rating_id": rating_id,
            "post_content": _text(rng),
            "sentiment": rng.choice(labels),
        }
        for rating_id in range(-20, 100)
    ]
