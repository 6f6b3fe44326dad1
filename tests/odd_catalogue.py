"""A small movie catalogue of edge-case rows. All data, including the malformed JSON, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta

HUB, HUGE_CAST = 7, 3
PERSONS = [-4, *range(60), 2**31, 2**40]
MOVIES = [-9, *range(40), 2**33]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "B",
    'say "hi", ok',
    "two\nlines\r\n",
    "back\\slash\\",
    "é",
    "😀",
    "～",
]
NAMES = [
    None,
    "",
    "Ann",
    "Ann",
    "Ann",
    "ann",
    " Ann",
    "Zoë",
    *(f"Actor {n}" for n in range(40)),
]
DATES = [
    *(None, "", "2025", "2025-11-31", "04/07/2025", "2025-07-01 10:00", "2025-07-01\n"),
    *(
        "1900-01-01",
        "2012-02-29",
        "2017-03-03",
        "2025-06-04",
        "2025-06-05",
        "2025-08-30",
    ),
    *("2025-09-15", "2031-01-01"),
]
JOBS = [
    None,
    "Director",
    "director",
    "Screenplay",
    "Writer",
    "Writer ",
    "Original Music Composer",
]
INVALID_RECORDS = [None, 5, "text", '{"id": 1}', [{"id": 2}]]
MALFORMED_BODIES = [
    "",
    "null",
    "12",
    "<html>",
    '{"id": 1, "results": [{"id": 1}',
    "{} {}",
    "[] ]",
]


class _Generator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def moment(self):
        offset = timedelta(microseconds=self.random.randrange(70 * 86400 * 10**6))
        return datetime(2025, 7, 1) + offset

    def export_time(self):
        return datetime(2025, self.pick([7, 8]), self.pick([1, 31]), self.pick([0, 23]))

    def person(self):
        return HUB if self.random.random() < 0.3 else self.pick([None, *PERSONS])

    def movie(self):
        return HUGE_CAST if self.random.random() < 0.3 else self.pick([None, *MOVIES])

    def some(self, factory, max_count):
        return [factory() for _ in range(self.random.randrange(max_count + 1))]

    def with_repeats(self, rows):
        return rows + self.random.sample(rows, len(rows) // 10)

    def json_object(self, fields):
        if self.random.random() < 0.08:
            return self.pick(INVALID_RECORDS)
        return {
            name: value for name, value in fields.items() if self.random.random() < 0.95
        }

    def record(self):
        return self.json_object(
            {
                "id": self.pick([self.movie()] * 8 + ["5", 6.0, True]),
                "title": self.pick([*TEXTS, 1917]),
                "release_date": self.pick(DATES),
                "popularity": self.pick([None, 3, 0.1, 1e-30, "high"]),
                "vote_average": 7.5,
                "vote_count": self.pick([0, 2**35, 1.5]),
                "collection": {"id": 99, "parts": [None]},
            }
        )

    def body(self, value):
        if self.random.random() < 0.15:
            return self.pick(MALFORMED_BODIES)
        return json.dumps(
            value, indent=self.pick([None, 2]), ensure_ascii=self.pick([True, False])
        )

    def credits_body(self, movie_id):
        def make_entry(field, values):
            return self.json_object({"id": self.person(), field: self.pick(values)})

        cast = self.pick(
            [self.some(lambda: make_entry("character", TEXTS), 6)] * 6 + [None, "none"]
        )
        crew = self.some(lambda: make_entry("job", JOBS), 3)
        payload_id = self.pick([movie_id] * 5 + [1])
        return self.body(
            self.json_object({"id": payload_id, "cast": cast, "crew": crew})
        )

    def listing_response(self, response_id):
        results = self.pick([self.some(self.record, 8)] * 8 + [None, {"id": 1}])
        page = self.json_object(
            {"results": results, "total_pages": self.pick([0, 6, 9, "9"])}
        )
        body = self.pick([self.body(page)] * 9 + [None])
        crawl_id = self.pick([1, 1, 1, 2, response_id])
        page_number = self.random.randrange(-1, 12)
        return (
            response_id,
            crawl_id,
            page_number,
            self.moment(),
            self.pick([200] * 6 + [429]),
            body,
        )

    def credit_response(self):
        movie_id = self.movie() or 0
        body = self.pick([self.credits_body(movie_id)] * 9 + [None])
        return movie_id, self.moment(), self.pick([200, 200, 200, 404]), body

    def bronze_files(self):
        for month in ("2025-04", "2025-05", "2025-06"):
            page_files = [f"movies_page_{n}.json" for n in (1, 2, 10)]
            for name in (
                *page_files,
                "movies_page_1.json.bak",
                "old_movies_page_1.json",
            ):
                yield name, month, self.moment(), self.body(self.some(self.record, 14))
            yield "movies_page_3.json", month, self.moment(), '{"id": 4}'
            for movie_id in self.random.sample(MOVIES, 14):
                yield f"credits_{movie_id}.json", month, self.moment(), self.credits_body(
                    movie_id
                )
            for name in (
                "credits_003.json",
                "credits_3.json\n",
                f"credits_{'9' * 19}.json",
            ):
                yield name, month, self.moment(), self.credits_body(3)
        yield "notes.txt", "archive", self.moment(), "no JSON"

    def movie_document(self):
        def make_entries(field, values, max_count):
            def make_entry():
                return self.pick(
                    [{"id": self.person(), field: self.pick(values)}] * 15 + [None]
                )

            return self.pick([self.some(make_entry, max_count)] * 9 + [None])

        credits = {
            "cast": make_entries("character", TEXTS, 5),
            "crew": make_entries("job", JOBS, 4),
        }
        return (
            *(
                self.movie(),
                self.pick(TEXTS),
                self.pick([None, 0.1, 2.5]),
                self.pick(DATES),
            ),
            *(self.pick([None, 6.3]), self.pick([None, 4, 2**31])),
            *(self.pick([credits] * 9 + [None]), self.moment()),
        )

    def person_document(self):
        department = self.pick([None, "", "Acting", "Directing", "Sound"])
        return (
            self.person(),
            self.pick(NAMES),
            department,
            self.pick([None, 1.1]),
            self.moment(),
        )

    def embedding(self):
        vector = [self.random.gauss(0, 1) for _ in range(32)]
        invalid_vectors = [None, [], vector[:5], [0.0] * 32]
        invalid_vectors += [
            [invalid_value, *vector[1:]]
            for invalid_value in (None, math.nan, -math.inf)
        ]
        return self.pick([vector, vector, [1.0, -2.0] * 16, self.pick(invalid_vectors)])

    def stored_edges(self):
        pairs = {(self.pick(PERSONS[:50]), self.pick(MOVIES[:34])) for _ in range(80)}
        pairs |= {(HUB, movie_id) for movie_id in MOVIES[6:24]}
        pairs |= {(person_id, HUGE_CAST) for person_id in PERSONS[12:32]}
        pairs |= {(55, 36), (56, 36), (57, 37), (2**40, 2**33), (1, 2**33)}
        pairs |= {(person_id, 10) for person_id in (1, 2, 3, 40)}
        pairs |= {(900, 1), (900, 36), (1, 900), (2, 900)}
        return [(*pair, self.pick([*TEXTS, "Unnamed"])) for pair in sorted(pairs)]

    def movie_values(self):
        return self.pick(TEXTS), self.pick(DATES), self.pick([None, 0.1, 2.5])

    def batch_edge(self):
        movie_id = self.pick([self.movie()] * 8 + [70, 71, 900])
        return (
            self.person(),
            self.pick(NAMES),
            movie_id,
            self.pick(TEXTS),
            self.export_time(),
        )

    def request(self, request_id):
        endpoint = self.pick(
            ["ego-graph", "alternatives", "vector-ai"] * 4 + ["profile"]
        )
        return (
            request_id,
            self.moment(),
            endpoint,
            self.pick([*NAMES, "Nobody"] + ["Hub"] * 20),
        )


def generate_tables(seed=1):
    """Return the rows of every input table as tuples in schema column order."""
    gen = _Generator(seed)
    batch_movies = [
        (gen.movie(), *gen.movie_values(), gen.export_time()) for _ in range(50)
    ]
    batch_movies.append((70, "Exported late", None, None, datetime(2025, 8, 31)))
    return {
        "hwm_state": [
            (None,),
            ("2025-06-05",),
            ("2025-01-05",),
            ("2026-02-30",),
            ("soon",),
        ],
        "listing_responses": [gen.listing_response(n) for n in range(50)],
        "credit_responses": gen.with_repeats(
            [gen.credit_response() for _ in range(110)]
        ),
        "bronze_files": list(gen.bronze_files()),
        "movie_docs": gen.with_repeats([gen.movie_document() for _ in range(90)]),
        "person_docs": gen.with_repeats([gen.person_document() for _ in range(110)]),
        "movies_flattened": gen.with_repeats(batch_movies),
        "acted_in_edges": gen.with_repeats([gen.batch_edge() for _ in range(160)]),
        "graph_movies": [(movie_id, *gen.movie_values()) for movie_id in MOVIES],
        "graph_persons": [
            (person_id, "Hub" if person_id == HUB else gen.pick(NAMES), gen.embedding())
            for person_id in PERSONS
        ],
        "graph_acted_in": gen.stored_edges(),
        "actor_requests": gen.with_repeats([gen.request(n) for n in range(130)]),
    }


def generate_skewed_casts(seed):
    """Return names by person and casts by movie, with three large overlapping casts and three hubs."""
    rng = random.Random(seed)
    casts = {
        movie: set(rng.sample(range(90), rng.randint(1, 3))) for movie in range(60)
    }
    for movie in range(3):
        casts[movie] |= set(rng.sample(range(90), 14))
    for hub in rng.sample(range(90), 3):
        for movie in rng.sample(range(60), 14):
            casts[movie].add(hub)
    name_pool = [None, "Common", "Common", "Common", *map(str, range(50))]
    return {person: rng.choice(name_pool) for person in range(90)}, casts
