"""A small dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the malformed lines and corrupt archives.
"""

import random
import zipfile
from pathlib import Path

from halfstar.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER
from tests import support

HOT_USER, HOT_MOVIE = 2**40, 7
START_TS = 1_700_000_000
SECONDS_PER_DAY = 86_400
RECEIVED_TS = START_TS + 380 * SECONDS_PER_DAY

EDGE_CASE_MOVIES = [
    (101, None, None),
    (102, "", ""),
    (103, "　Padded  (1999)\xa0", "Farce|Farce|"),
    (104, "Series (2005-2008)", " Farce|farce"),
    (105, "Open Series (2007-)", "|"),
    (106, "Empty Brackets ()", "(none given)"),
    (107, "Glued(1999)", "Quest"),
    (108, "Two Years (1999 2000)", "Quest|Chase"),
    (109, "Twin (2001)", "Chase|Quest"),
    (110, "Twin (2001)", None),
    (111, "Wide Digits (１９８９)", "Féerie"),
    (112, "Two\nLines (1980) ", "Féerie"),
    (113, "Far Future (99999999999)", "Dread"),
    (114, '"Quoted, Film: A (a.k.a. B) ( 1975 )', "Dread"),
    (-(2**62), "Negative Id (1950)", "Siege"),
]
UNKNOWN_MOVIE_IDS = [900, 901]

EDGE_CASE_RATING_LINES = [
    "",
    " \t ",
    "user::movie::rating::time",
    "1::2",
    "::::::",
    " 007 ::\t+2::4.00:: -5 ",
    "1::2::.5::3::extra::more",
    "1::2::3e0::3",
    "1::2::3.::3",
    "1:::2::3::4",
    '"1::2::3::4',
    "1,2,3,4",
    "3.7::2::3::4",
    "9223372036854775807::-9223372036854775808::5::0",
    "9223372036854775808::2::3::4",
    "1::2::NaN::4",
    "1::2::Infinity::4",
    "1::2::1e999::4",
    "1::2::3d::4",
    "1::2::0x1p1::4",
    "1::2::3,5::4",
    "1::2::４::4",
    "1::2::3::2020-01-01",
    "1::2::3::4 ",
    "1\x0b::2::3::4",
    "1::2::5.5::4",
    "1::2::-1::4",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "movie::title::genres",
    " 3 ::Padded Id (1990)::Farce",
    "4",
    "5::",
    "5::::",
    "6::Zeta::Quest",
    "6::Éta::Chase",
    "7::Split::Title (1999)::Farce",
    '8::"Unbalanced (1990)::Chase',
    "50::Ａ wide letter::A",
    "50::\U0001f39e film frames::B",
]


def make_tables(seed: int = 11) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    genres = ["Farce", "Quest", "Chase", "Dread", "Siege"]
    movies = [
        (
            i,
            f"Film {i} ({1960 + 3 * (i % 17)})",
            "|".join(rng.sample(genres, 1 + i % 3)),
        )
        for i in range(1, 81)
    ] + EDGE_CASE_MOVIES
    rated_ids = [
        movie_id for movie_id, _, _ in movies[:-20] + EDGE_CASE_MOVIES
    ] + UNKNOWN_MOVIE_IDS

    def make_rating(user_id: int, movie_id: int, first_day: int = 0) -> tuple:
        stars = (
            3.2 + 0.5 * (movie_id % 3 - 1) + 0.4 * (user_id % 3 - 1) + rng.gauss(0, 0.8)
        )
        ts = START_TS + rng.randrange(
            first_day * SECONDS_PER_DAY, (first_day + 200) * SECONDS_PER_DAY
        )
        return user_id, movie_id, min(5.0, max(0.5, round(2 * stars) / 2)), ts

    def make_edge_case_ratings() -> list[tuple]:
        return [
            (None, None, None, None),
            (None, 1, 3.0, START_TS),
            (1, None, 3.0, START_TS),
            (1, 1, None, START_TS),
            (1, 1, 3.0, None),
            *(
                (2, 2, stars, START_TS)
                for stars in (-1.0, 0.0, 0.7, 3.25, 4.0, 5.5, 45.0)
            ),
            *(
                (3, 3, 2.0, ts)
                for ts in (-43_201, -43_200, 0, 2**31, 1_711_540_799, 1_711_540_800)
            ),
        ]

    ratings = [
        make_rating(rng.randrange(1, 120), rng.choice(rated_ids)) for _ in range(900)
    ]
    ratings += [make_rating(HOT_USER, rng.choice(rated_ids)) for _ in range(500)]
    ratings += [make_rating(user_id, HOT_MOVIE) for user_id in range(1, 500)]
    ratings += (
        [(5, 9, 4.0, START_TS)] * 900
        + make_edge_case_ratings() * 2
        + [make_rating(4, 77)]
    )
    rng.shuffle(ratings)

    new_ratings = [
        make_rating(rng.randrange(80, 600), rng.choice([*rated_ids, 78, 902]), 190)
        for _ in range(300)
    ]
    events = (
        new_ratings
        + new_ratings[:5]
        + ratings[:40]
        + make_edge_case_ratings()
        + [(5, 9, 4.5, START_TS)]
    )
    feed = [
        (i, *row, RECEIVED_TS + rng.randrange(15 * SECONDS_PER_DAY))
        for i, row in enumerate(events)
    ]
    feed += feed[:20] + [feed[25]] * 150
    rng.shuffle(feed)

    requests = [
        (user_id, movie_id, ts) for user_id, movie_id, _, ts in events + events[:3]
    ]
    rating_lines = [_format_line(row) for row in ratings] + EDGE_CASE_RATING_LINES
    movie_lines = [
        _format_line(row) for row in movies if "\n" not in str(row[1])
    ] + EDGE_CASE_MOVIE_LINES
    return {
        "ratings": ratings,
        "movies": movies,
        "rating_feed": feed,
        "score_requests": [(i, *row) for i, row in enumerate(requests)],
        "rating_lines": _assign_lines_to_files(rating_lines),
        "movie_lines": _assign_lines_to_files(movie_lines),
        "rating_archives": _make_archives(rating_lines, movie_lines),
    }


def write_tables(output_dir: Path) -> str:
    return support.write_tables(output_dir, **make_tables())


def _format_line(row: tuple) -> str:
    return "::".join("" if field is None else str(field) for field in row)


def _assign_lines_to_files(lines: list[str]) -> list[tuple]:
    file_names = ["a.dat", "A.dat", "", "_hidden", "../up/é *?.dat.gz"]
    return [(i, file_names[i % len(file_names)], line) for i, line in enumerate(lines)]


def _make_archives(rating_lines: list[str], movie_lines: list[str]) -> list[tuple]:
    small_zip = support.make_zip_bytes(
        {RATINGS_MEMBER: "1::2::3::4\n\n", MOVIES_MEMBER: ""}
    )
    uncompressed_zip = support.make_zip_bytes(
        {RATINGS_MEMBER: "1::2::3::4\n", MOVIES_MEMBER: "2::Sound (1990)::Farce\n"},
        zipfile.ZIP_STORED,
    )
    contents = [
        support.make_zip_bytes(
            {RATINGS_MEMBER: "\n".join(rating_lines[::2]), "notes.txt": "none"}
        ),
        support.make_zip_bytes(
            {
                RATINGS_MEMBER: "\r\n".join(rating_lines[1::2]) + "\r\n",
                MOVIES_MEMBER: "\n".join(movie_lines).encode()
                + b"\n60::Bad \xff byte\r",
            }
        ),
        small_zip,
        small_zip,
        uncompressed_zip,
        uncompressed_zip.replace(b"Sound", b"Wrong"),
        small_zip[:-10],
        b"",
        b"<html>not found</html>",
        support.make_zip_bytes(
            {"export/Ratings.DAT": "1::2::3::4", f"old/{MOVIES_MEMBER}": "1::A::B"}
        ),
    ]
    return [(i - 2, "export.zip", content) for i, content in enumerate(contents)]
