"""A small dataset of edge-case rows. All data, including the malformed lines, is synthetic."""

import random

GUEST_USER_ID = 77
NEW_YEAR_2010 = 1_262_304_000
MAX_EPOCH_S = 9_999_999_999
N_FACTORS = 4

EDGE_CASE_MOVIES = [
    (1, "Paper Moonrise (1995)", "Comedy|Drama"),
    (2, "Paper Moonrise (1995)", "Drama|Comedy|Drama"),
    (3, '"Quoted" Tale, The (1984) (2003)', "comedy|| Drama"),
    (4, "2150 Nights (1901)", None),
    (5, None, "Drama"),
    (6, "Serial (2007-2010)", ""),
    (7, "  Padded \\ Path (2031) ", "Sci-Fi|Sci Fi"),
    (8, "Wide Digits (２０１６)", "Épopée|a.b`c"),
    (9, "", "|"),
    (10, "\U0001f3ac Reel (2009)", "Drama"),
    (11, "～ Tilde (2009)", "Drama"),
    (12, "Never Rated (1999)", "Unseen"),
    (13, "Long " + 'a,"' * 3000 + " (1988)", "Drama"),
]

DAT_FILES = [
    (
        1,
        "movies.dat",
        [
            "1::Paper Moonrise (1996)::Comedy",
            "4::2150 Nights (1968)::",
            "2::::Drama",
            "::No Id::Drama",
        ],
    ),
    (
        1,
        "ratings.dat",
        [
            "1::1::4::1262304000",
            "1::1::4.0::1262304000",
            "2::1::::5",
            "3::900::0.5::9999999999",
            "",
        ],
    ),
    (
        1,
        "tags.dat",
        [
            '1::1::"NA"::5',
            "1::1::::5",
            "1::1::a::b::5",
            "1::1:::lead::5",
            "1::1::trail:::5",
        ],
    ),
    (
        2,
        "movies.dat",
        [
            "1::Paper Moonrise (1995)::Comedy|Drama",
            "900::Late (1950)::Drama",
            "6::Serial (2007-2010)::",
        ],
    ),
    (
        2,
        "ratings.dat",
        [
            "1::1::2::1262304000",
            " 1::1::2::5",
            "1::1::4.::5",
            "1::1::10::5",
            "1::1::4::12623040000",
        ],
    ),
    (2, "tags.dat", ["-1::1::signed::5"]),
    (
        3,
        "ratings.dat",
        [
            "userID::movieID::rating::timestamp",
            "１::1::4::5",
            "1::1::4",
            "1234567890123456789::1::4::5",
        ],
    ),
    (4, "Movies.dat", ["1::Wrong File (2000)::Drama", ""]),
]

CSV_LINES = [
    ",movieID,title,genres,userID,rating,timestamp",
    '0,3,"""Quoted"" Tale, The (1984) (2003)",comedy|| Drama,1,4.5,1262304000',
    '"x,1","1","Paper Moonrise (1995)","Comedy|Drama","2","4","0"',
    '2,1,paper moonrise (1995),"",,,""',
    "3,,NA, ,2,0.5,9999999999",
    "3,,NA, ,2,0.5,9999999999",
    "4,7,Back\\,Sci-Fi|Sci Fi,2,3,5",
    '5,1,"Unclosed (1995),Drama,2,3,5',
    '6,1,Inner "quote" (1995),Drama,2,3,5',
    "7,1,Bare, Comma (1995),Drama,2,3,5",
    "8,1,Bad Number (1995),Drama,2,3e0,5",
    ",,,,,,",
    "",
    '9,13,"Long ' + 'a,""' * 3000 + ' (1988)",Drama,2,3,5',
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all ten tables. The guest user has about a third of the ratings, including one repeated 40 times."""
    rng = random.Random(7)
    regular_movies = [
        (m, f"Film {m} ({1960 + m})", rng.choice(["Drama", "Comedy|Sci-Fi"]))
        for m in range(20, 50)
    ]
    movies = EDGE_CASE_MOVIES + regular_movies
    rated_movie_ids = [movie for movie, _, _ in movies if movie != 12] + [900, 901]

    def maybe_null(value):
        return None if rng.random() < 0.03 else value

    def make_event() -> tuple:
        user = (
            GUEST_USER_ID
            if rng.random() < 0.3
            else rng.choice([*range(1, 25), 10**17, rng.randrange(100, 10_000)])
        )
        epoch_s = rng.choice(
            [
                NEW_YEAR_2010 - 1,
                NEW_YEAR_2010,
                *(rng.randrange(10**9, 17 * 10**8) for _ in range(6)),
            ]
        )
        return (
            maybe_null(user),
            maybe_null(rng.choice(rated_movie_ids)),
            maybe_null(epoch_s),
        )

    def make_rating(user: int | None, movie: int | None) -> float | None:
        half_stars = (
            6 + (user or 0) % 5 - 2 + (movie or 0) % 5 - 2 + rng.choice([-1, 0, 0, 1])
        )
        return maybe_null(3.3 if rng.random() < 0.02 else min(half_stars, 10) / 2)

    ratings = [
        (user, movie, make_rating(user, movie), epoch_s)
        for user, movie, epoch_s in (make_event() for _ in range(500))
    ]
    ratings += [(GUEST_USER_ID, 1, 4.0, NEW_YEAR_2010)] * 40
    ratings += [(1, 1, 5.0, NEW_YEAR_2010), (1, 4, 0.5, 0), (2, 4, 1.0, MAX_EPOCH_S)]
    ratings += [(3, movie, 2.0, NEW_YEAR_2010) for movie in rated_movie_ids]
    requests = [(request_id, *make_event()) for request_id in range(40)]
    requests += [
        (40, GUEST_USER_ID, 1, NEW_YEAR_2010),
        (41, 1, 4, MAX_EPOCH_S),
        (42, 3, 1, 0),
        (43, 4, 1, NEW_YEAR_2010),
    ]

    def make_vector(low: float = -0.3, high: float = 0.6) -> list[float]:
        return [rng.uniform(low, high) for _ in range(N_FACTORS)]

    # Users 4 and 5 have out-of-range scores for every movie, and movies 20 to 22 have identical factors and biases.
    user_factors = [
        (4, make_vector(), 3.0),
        (5, make_vector(), -3.0),
        (6, make_vector(-1, 0), 0.0),
    ]
    user_factors += [
        (user, make_vector(), rng.gauss(0, 0.1))
        for user in [1, 2, 3, *range(7, 22), GUEST_USER_ID, 99, 10**17]
    ]
    movie_factors = [(movie, [0.1, 0.2, 0.3, 0.4], 0.05) for movie in (20, 21, 22)]
    movie_factors += [
        (movie, make_vector(), rng.gauss(0, 0.1))
        for movie in [*range(1, 13), *range(23, 47), 901]
    ]
    dat_lines = [
        (delivery, file_name, line)
        for delivery, file_name, lines in DAT_FILES
        for line in lines
    ]
    regular_lines = [
        f"{n},{20 + n % 7},Film ({1980 + n % 7}),Drama,{n % 5},{1 + n % 5},{10**9 + n}"
        for n in range(60)
    ]
    csv_lines = CSV_LINES + regular_lines
    tags = [
        "NA",
        "null",
        " ",
        "",
        None,
        ' "a", b\\ ',
        "#x",
        "\\",
        '"',
        "é",
        "é",
        "x::y",
        "twice",
        "twice",
        "z" * 5000,
    ]
    return {
        "movies": movies,
        "ratings": [
            (3 * index - 9, *row)
            for index, row in enumerate(rng.sample(ratings, len(ratings)))
        ],
        "movie_tags": [(1, 1, tag, 5) for tag in tags]
        + [(None, 1, "a", 5), (1, None, "a", 5), (1, 1, "a", None)],
        "rating_requests": requests + requests[::7],
        "dat_lines": [(index, *line) for index, line in enumerate(dat_lines)],
        "csv_lines": [
            (index, "export.csv", line) for index, line in enumerate(csv_lines)
        ],
        "user_factors": user_factors,
        "movie_factors": movie_factors,
        "age_factors": [(bucket, make_vector()) for bucket in range(5)],
        "model_meta": [
            (
                "test",
                0.6,
                *(
                    part
                    for _ in range(3)
                    for part in (make_vector(0.3, 0.7), make_vector(-0.1, 0.3))
                ),
            )
        ],
    }
