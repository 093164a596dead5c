"""Generate a small movie site dataset covering the edge cases that the input formats allow.

All data, including the malformed lines and log records, is synthetic.
"""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import TABLE_SCHEMAS, make_movie_row, write_tables

# The first user and the first movie are hot keys, each accounting for about a third of all activity.
UIDS = [7, 0, -3, 2**63 - 1, -(2**63), 6_000_000_001, *range(10, 50)]
MIDS = [2**40 + 1, 0, -5, 2**63 - 1, -(2**63), *range(100, 190)]

EDGE_CASE_SCORES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -1.0,
    0.0,
    -0.0,
    10.0,
    3.0000000001,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    1735689599,
    1735689600,
    253402300799,
    253402300800,
    1735689600000,
    -(2**63),
]
EDGE_CASE_INTEGERS = [
    "",
    " 7",
    "7 ",
    "+7",
    "007",
    "-0",
    "7.0",
    "1e2",
    "\u0667",
    "\ufeff7",
    '"7"',
    "+",
    "9223372036854775808",
]
EDGE_CASE_DECIMALS = [
    "",
    ".",
    "4.",
    ".5",
    "45e-1",
    "+1E+1",
    " 3.5\t",
    "\x013",
    "\xa03",
    "NaN",
    "Infinity",
    "1e999",
    "1e-999",
    "4d",
    "4f",
    "0x1p2",
    "1_0",
    "3 5",
    "-1.0",
]
GENRE_NAMES = [
    "Action",
    "Drama",
    "Comedy",
    "Musical",
    "Postwar",
    "Science Fiction",
    "TV Movie",
    "Family",
    "Comédie",
]
EDGE_CASE_GENRES = [
    None,
    "",
    "|",
    " ",
    "|Drama",
    "Drama|",
    "DRAMA",
    "Drama||Drama",
    "Action\tWar",
    "a\xa0b",
    "武侠",
    "COMÉDIE",
]
TAGS = [
    "dark",
    "Dark",
    " dark\t",
    "funny",
    "slow",
    "a|b",
    "a",
    "b",
    "",
    " ",
    "\xe9",
    "e\u0301",
    "\U0001f3ac",
    "\uff5e",
]
EDGE_CASE_SIMILARITIES = [
    None,
    math.nan,
    math.inf,
    0.7,
    0.7000000001,
    0.6,
    0.9,
    0.9,
    -0.2,
    1.0,
]
MARKER = b"MOVIE_RATING_PREFIX:"
LOG_TEMPLATES = [
    b"INFO %(marker)s%(message)s",
    b"%(marker)s \t%(message)s\r\n",
    b"\xfe\xe2\x82 %(marker)s%(message)s",
    b"\xe2%(marker)s%(message)s",
    b"%(marker)s%(message)s\xff\xed\xa0\x80\xf0\x9f",
    b"%(marker)s%(message)s\n\tat web.Handler",
    b"%(marker)s%(message)s %(marker)s1|2|3|4",
    b"%(marker)s%(marker)s%(message)s",
    b"%(message)s %(marker)s ",
    b"movie_rating_prefix:%(message)s",
    b"MOVIE_RATING_PREFIX %(message)s",
    b"",
]


def write_empty_site(folder: Path) -> str:
    return write_tables(folder, **dict.fromkeys(TABLE_SCHEMAS, ()))


def write_edge_case_site(folder: Path, seed: int = 1) -> str:
    generator = _SiteDataGenerator(seed)
    return write_tables(
        folder,
        **{
            name: generator.shuffled(getattr(generator, name)())
            for name in TABLE_SCHEMAS
        },
    )


class _SiteDataGenerator(Random):
    """Seeded test data generator. Each table has a method of the same name that returns its rows."""

    def shuffled(self, rows: list) -> list:
        return self.sample(rows, len(rows))

    def mostly(self, default, alternatives: list, probability: float = 0.1):
        return self.choice(alternatives) if self.random() < probability else default

    def uid(self) -> int:
        return self.mostly(self.choice(UIDS), UIDS[:1], 1 / 3)

    def mid(self) -> int:
        return self.mostly(self.choice(MIDS), MIDS[:1], 1 / 3)

    def score(self) -> float:
        return self.randint(1, 10) / 2

    def ts(self) -> int:
        return 1735689600 + self.randint(-12, 4) * 7 * 86400

    def genres(self) -> str | None:
        typical_genres = self.mostly(
            "|".join(self.sample(GENRE_NAMES, self.randint(1, 3))),
            ["Drama|Comedy"],
            0.45,
        )
        return self.mostly(typical_genres, EDGE_CASE_GENRES, 0.25)

    def record(self, separator: str, score_or_tag: str) -> str:
        ts = self.mostly(self.ts(), EDGE_CASE_TIMESTAMPS)
        uid, mid, ts = (
            self.mostly(str(value), EDGE_CASE_INTEGERS, 0.05)
            for value in (self.uid(), self.mid(), ts)
        )
        return separator.join(
            [uid, mid, score_or_tag, ts, "extra", ""][: self.mostly(4, [0, 2, 3, 5, 6])]
        )

    def rating_text(self, separator: str) -> str:
        return self.record(
            separator, self.mostly(str(self.score()), EDGE_CASE_DECIMALS)
        )

    def numbered(self, lines: list[str]) -> list[tuple]:
        return [(3 * index + 1, line) for index, line in enumerate(lines + lines[:10])]

    def arrivals(self, count: int) -> list[tuple]:
        start = datetime(2024, 12, 30, 22, tzinfo=UTC)
        return [
            (n**4 - 5, start + timedelta(minutes=5 * n, microseconds=-(n % 2)))
            for n in range(count)
        ]

    def vectors(self, ids: list[int]) -> list[tuple]:
        centroids = [
            [Random(f"{cluster} {i}").gauss() for i in range(50)]
            for cluster in range(4)
        ]
        base = centroids[0]
        edge_cases = [
            [0.0] * 50,
            [],
            base[:49],
            [*base, 1.0],
            [-x for x in base],
            [2 * x for x in base],
        ]
        edge_cases += [
            [*base[:49], invalid_value] for invalid_value in (None, math.nan, math.inf)
        ]
        noisy_vectors = [
            [x + self.gauss(sigma=0.7) for x in self.choice(centroids)]
            for _ in ids[len(edge_cases) :]
        ]
        return list(
            zip(
                ids,
                [self.mostly(vector, [base], 1 / 3) for vector in noisy_vectors]
                + edge_cases,
            )
        )

    def movie_lines(self) -> list[tuple]:
        def make_line(mid: int) -> str:
            original_fields = make_movie_row(1, mid, self.genres())[2:]
            fields = [
                self.mostly(field or "", ["", " x\t", "\xa0x", "a^b"], 0.05)
                for field in original_fields
            ]
            return "^".join(
                [self.mostly(str(mid), EDGE_CASE_INTEGERS), *fields][
                    : self.mostly(10, [0, 1, 9])
                ]
            )

        unchanged_lines = ["^".join(map(str, make_movie_row(500, 500, "Drama")[1:]))]
        return self.numbered(
            [make_line(mid) for mid in self.choices([*MIDS, *range(190, 230)], k=90)]
            + unchanged_lines
        )

    def rating_lines(self) -> list[tuple]:
        return self.numbered(
            ["uid,mid,score,ts", *(self.rating_text(",") for _ in range(700))]
        )

    def tag_lines(self) -> list[tuple]:
        edge_case_tags = ["x,y", "x,5", '"q"']
        return self.numbered(
            [
                self.record(",", self.mostly(self.choice(TAGS), edge_case_tags))
                for _ in range(150)
            ]
        )

    def movies(self) -> list[tuple]:
        mids = MIDS[:-15] + self.choices(MIDS[:20], k=12)
        return [
            make_movie_row(row_id, mid, self.genres())
            for row_id, mid in enumerate(mids)
        ] + [make_movie_row(500, 500, "Drama")]

    def ratings(self) -> list[tuple]:
        rows = [
            (
                self.uid(),
                self.mid(),
                self.mostly(self.score(), EDGE_CASE_SCORES),
                self.mostly(self.ts(), EDGE_CASE_TIMESTAMPS),
            )
            for _ in range(650)
        ]
        return rows + rows[:40] + [(1, 1, None, None), (2, MIDS[1], math.nan, 5)] * 2

    def user_tags(self) -> list[tuple]:
        def make_tag() -> str | None:
            return self.mostly(
                self.choice([*TAGS, None]), ["dark", f"rare {self.randrange(40)}"], 0.5
            )

        rows = [
            (
                self.uid(),
                self.mid(),
                make_tag(),
                self.mostly(self.ts(), EDGE_CASE_TIMESTAMPS),
            )
            for _ in range(450)
        ]
        return rows + rows[:20] + [(1, mid, "dark", 0) for mid in range(200, 230)]

    def app_log(self) -> list[tuple]:
        def make_payload() -> bytes | None:
            template_args = {
                b"marker": MARKER,
                b"message": self.rating_text("|").encode(),
            }
            return self.mostly(self.choice(LOG_TEMPLATES) % template_args, [None], 0.03)

        return [
            (*arrival, self.choice(["web-1", "web-2", "", None]), make_payload())
            for arrival in self.arrivals(500)
        ]

    def rating_messages(self) -> list[tuple]:
        return [
            (*arrival, self.mostly(self.rating_text("|"), [None], 0.02))
            for arrival in self.arrivals(600)
        ]

    def recent_lists(self) -> list[tuple]:
        def make_entry() -> str | None:
            entry = f"{self.mostly(self.mid(), EDGE_CASE_INTEGERS)}:{self.mostly(self.score(), EDGE_CASE_DECIMALS)}"
            return self.mostly(entry, [None, "", "100", " 101\t: 4.0 ", "102:2.0:app"])

        keys = [f"uid:{uid}" for uid in UIDS[:-5]] + [
            "UID:45",
            "uid:046",
            "uid:+47",
            "uid:48 ",
            "abc:49",
            "uid:-0",
            "",
        ]
        return [
            (key, [make_entry() for _ in range(self.randint(0, 30))]) for key in keys
        ]

    def stored_neighbors(self) -> list[tuple]:
        def make_neighbor() -> tuple | None:
            similarity = self.mostly(
                round(self.uniform(0.55, 0.85), 2), EDGE_CASE_SIMILARITIES, 0.2
            )
            return self.mostly(
                (self.mostly(self.choice(MIDS), [None], 0.03), similarity), [None], 0.03
            )

        neighbor_lists = [
            (mid, [make_neighbor() for _ in range(self.choice([0, 3, 30, 60]))])
            for mid in MIDS[1:-5]
        ]
        chain = [
            (mid, [(mid + 1, 0.7 if mid == 1040 else 0.8)]) for mid in range(1000, 1070)
        ]
        return [
            (MIDS[0], [make_neighbor() for _ in range(300)]),
            *neighbor_lists,
            *chain,
            (2000, []),
            (2001, [(2002, None)]),
        ]

    def movie_factors(self) -> list[tuple]:
        return self.vectors(MIDS[:-3])

    def user_factors(self) -> list[tuple]:
        return self.vectors([*UIDS[:4], 99, *UIDS[15:]])

    def neighbor_publications(self) -> list[tuple]:
        start_offsets = [n**4 - 5 for n in (540, 540, 580)]
        published_rows = [
            (offset, *row)
            for offset in start_offsets
            for row in self.sample(self.stored_neighbors(), 120)
        ]
        return [(row_id, *row) for row_id, row in enumerate(published_rows)]
