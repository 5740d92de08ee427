"""Generate a small synthetic test corpus with deliberate data quality issues.

Nearly any value may be null, strings may be blank, padded or too long, and links may be orphaned.
Keys are skewed: one author, paper, DOI, journal and topic each cover about a third of their rows.
"""

import json
import random

TITLES = (
    "Neural networks for Zadi's vision",
    "A NEURAL network, mapped",
    "Learned models: 100% of a_b\\c",
    "Parsing HTML\nwith graphs",
    "Optimization of Furir's studies (extended)",
    "Soil chemistry",
    "Soil   chemistry!",
    "Вибраж и \U0001d400\U0001d401 dópók",
    "",
    " ",
    "\t",
)
NAMES = (
    "Rolix Pukas",
    "PUKAS, Rolix",
    "Rolik Pukas",
    "Ана Зову",
    "Unknown Author",
    "",
    "Ybe Nol",
)
LABELS = (
    "AI",
    "Explainable AI",
    "Artificial Intelligence",
    "Deep learning",
    "Computer vision",
    "",
)
FIELDS = (
    "Computer Science",
    "Artificial Intelligence",
    "Pain Care",
    "Geology",
    "Botany",
    "Law",
)
COUNTRY_CODES = ("XA", "XB", "XC", "xc", "XD", "")
INSTITUTION_IDS = ("I70000000001", "I2", "I3", "I4", "")
BAD_DATES = (
    "",
    "2025-06",
    "2025-02-30",
    "2025-06-19T24:00:00",
    "2025-06-19Z",
    "1850-03-09",
)
DOIS = (
    "10.0000/pending",
    "https://doi.example/10.1/A",
    " DOI:10.1/a ",
    "https://doi.example/https://doi.example/10.1/a",
    "https://doi.example/",
    "",
    " ",
)
INVALID_FILE_CONTENTS = (
    "",
    "<html>busy</html>",
    '[{"id": "W1"}, {"id"',
    '{"results": []}',
    "[] []",
    "null",
)
WORD_SEARCHES = (
    "neural network",
    "networks NEURAL",
    "the of",
    "optimize",
    "ВИБРАЖ",
    "ura",
    "ura",
)
PATTERN_SEARCHES = (
    "",
    "%",
    "s_il",
    "html%graphs",
    "_b\\c",
    "(extended)",
    ".*",
    "и __ d",
)
SEARCHES = {
    "title": (*WORD_SEARCHES, *PATTERN_SEARCHES, None),
    "author": ("Rolix Pukas", "pukas rolix", "R. Pukas", "ана зова", "--", "", None),
}


def generate_edge_case_tables(seed, size=120):
    """Return generated rows for every input table, keyed by table name."""
    return _RowGenerator(random.Random(seed), size).tables()


class _RowGenerator:
    def __init__(self, rng, size):
        self.chance, self.size = rng, size
        self.paper_ids = [f"W{n}" for n in range(size)]
        self.author_ids = ["A90000000001", *(f"A{n}" for n in range(size))]

    def tables(self):
        pairs = {(self.paper_id(), self.author_id()) for _ in range(4 * self.size)}
        requests = [(kind, text) for kind, texts in SEARCHES.items() for text in texts]
        return {
            "raw_works": [
                {
                    "ord": n * 37 % 1009,
                    "fetched_at": self.run(),
                    **self.work(float("nan")),
                }
                for n in range(2 * self.size)
            ],
            "work_files": self.files(),
            "concepts": [
                {"id": "c/C0", "display_name": "ARTIFICIAL INTELLIGENCE audits"},
                {
                    "id": "c/C1",
                    "display_name": "Artificial intelligence",
                    "cited_by_count": 9,
                },
                {
                    "id": "c/C2",
                    "display_name": "artificial intelligence",
                    "cited_by_count": 9,
                },
                {"id": "c/C3", "cited_by_count": 99},
            ],
            "papers": [self.paper(paper_id) for paper_id in self.paper_ids[:-15]],
            "authors": [self.author(author_id) for author_id in self.author_ids[:-15]],
            "paper_authors": [self.link(*pair) for pair in sorted(pairs)],
            "citation_updates": self.with_copies(
                [self.update(n) for n in range(2 * self.size)]
            ),
            "removals": self.with_copies([self.removal(n) for n in range(20)]),
            "search_requests": [
                {"search_id": n, "kind": kind, "search_text": text}
                for n, (kind, text) in enumerate(requests)
            ],
        }

    def maybe(self, value):
        return None if self.chance.random() < 0.08 else value

    def rarely(self, edge_cases, default):
        return (
            self.chance.choice(edge_cases) if self.chance.random() < 0.02 else default
        )

    def pick(self, *values):
        return self.maybe(self.chance.choice(values))

    def hot(self, values):
        return values[0] if self.chance.random() < 1 / 3 else self.chance.choice(values)

    def several(self, factory, most=3):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.chance.randint(0, most))]
        )

    def some_of(self, values):
        return self.several(lambda: self.chance.choice(values))

    def with_copies(self, rows):
        return rows + self.chance.sample(rows, len(rows) // 5)

    def flag(self):
        return self.pick(True, False)

    def count(self):
        return self.rarely((-3, 100_001, 2**31 - 1), self.maybe(self.hot(range(12))))

    def run(self):
        return f"2025-06-{self.chance.randint(19, 21)}T06:00:00"

    def day(self):
        year = self.chance.choice((2015, 2023, 2024, 2025))
        month = self.hot(range(1, 13))
        return f"{year}-{month:02d}-{self.hot(range(1, 29)):02d}"

    def moment(self):
        return self.maybe(f"{self.day()}T00:00:{self.hot(('00', '00.000001', '59.5'))}")

    def paper_id(self):
        return self.hot(self.paper_ids)

    def author_id(self):
        return self.hot(self.author_ids)

    def url(self, entity_id):
        return self.rarely(
            ("", "x/"), self.pick(entity_id, f"https://works.example/{entity_id}")
        )

    def doi(self):
        return self.pick(self.hot(DOIS), f"10.2/{self.chance.randrange(3 * self.size)}")

    def name(self):
        return self.rarely(("n" * 256, "n" * 501), self.pick(*NAMES))

    def date_text(self):
        day = f"2025-06-{self.chance.randint(16, 21)}"
        valid_date = self.pick(day, f"{day}T23:59:59.25Z", f"{day} 01:02:03-05:00")
        return self.rarely(BAD_DATES, valid_date)

    def work(self, invalid_score=None):
        def make_scored_label(**fields):
            score = self.rarely(
                (invalid_score, -1.0), self.pick(0.0, 0.35, 0.5, 0.5, 0.9)
            )
            return {"display_name": self.pick(*LABELS), "score": score} | fields

        def make_topic():
            levels = ("field", "subfield")
            return {
                level: self.maybe({"display_name": self.pick(*FIELDS)})
                for level in levels
            }

        source = {"display_name": self.pick("J1", "J2", ""), "is_core": self.flag()}
        return {
            "id": self.url(self.paper_id()),
            "doi": self.doi(),
            "title": self.pick(*TITLES),
            "display_name": self.pick("Second copy", "", None),
            "publication_year": self.pick(2025, 2025, 2024, 0),
            "publication_date": self.date_text(),
            "created_date": self.date_text(),
            "updated_date": self.date_text(),
            "type": self.pick("article", "review"),
            "language": self.rarely(("undetermined",), self.pick("en", "")),
            "cited_by_count": self.count(),
            "referenced_works_count": self.count(),
            "is_retracted": self.flag(),
            "is_paratext": self.flag(),
            "abstract_inverted_index": self.pick({}, {"word": [0]}, {"word": None}),
            "open_access": self.maybe(
                {"is_oa": self.flag(), "oa_url": self.pick("u", "")}
            ),
            "primary_location": self.maybe(
                {"pdf_url": self.pick("p", ""), "source": self.maybe(source)}
            ),
            "keywords": self.several(make_scored_label),
            "concepts": self.several(
                lambda: make_scored_label(id=self.pick("c/C1", "c/C2")), most=5
            ),
            "primary_topic": self.maybe(make_topic()),
            "topics": self.several(lambda: make_scored_label(**make_topic()), most=2),
            "authorships": self.several(self.authorship, most=6),
        }

    def authorship(self):
        def make_institution():
            inst_id = self.chance.choice(INSTITUTION_IDS)
            return {
                "id": self.url(inst_id),
                "display_name": self.maybe(inst_id and f"School {inst_id}"),
            }

        orcid = self.pick(
            "https://orcid.example/1-2", "3-4", "https://orcid.example/", ""
        )
        author = {
            "id": self.url(self.author_id()),
            "display_name": self.name(),
            "orcid": orcid,
        }
        return {
            "author_position": self.pick("first", "middle", "middle", "last", "First"),
            "is_corresponding": self.flag(),
            "author": self.maybe(author),
            "institutions": self.several(make_institution),
            "countries": self.rarely((["TOO LONG"],), self.some_of(COUNTRY_CODES)),
            "raw_affiliation_strings": self.some_of(("Dept. 1", "")),
        }

    def files(self):
        def make_record():
            schema_drift = {
                "keywords": ["bare ML", {"display_name": "AI"}, None],
                "unknown": [{}],
            }
            return self.maybe(self.work() | self.chance.choice(({}, schema_drift)))

        batches = (
            [make_record() for _ in range(self.hot(range(25, -1, -1)))]
            for _ in range(10)
        )
        texts = [
            *(json.dumps(b, indent=self.pick(1, None)) for b in batches),
            " [ ]\n",
            *INVALID_FILE_CONTENTS,
        ]
        return [
            {
                "file_name": f"works_{n * 7 % 23}.json",
                "landed_at": self.run(),
                "content": text,
            }
            for n, text in enumerate(texts)
        ]

    def paper(self, paper_id):
        day = self.day()
        return {
            "paper_id": paper_id,
            "doi": self.doi(),
            "title": self.pick(*TITLES),
            "publication_year": self.pick(*[int(day[:4])] * 6, -(2**31), 2205),
            "publication_date": self.maybe(day),
            "paper_type": self.pick("article", "review"),
            "language": self.rarely(("undetermined",), "en"),
            "journal_name": self.maybe(self.hot(("J1", "j1", " J1", "J2", "J3", ""))),
            "publisher": self.pick("P1", "P2", ""),
            "is_open_access": self.flag(),
            "oa_status": self.pick("gold", "closed", "null", "diamond", "Gold"),
            "author_count": self.count(),
            "first_author_name": self.name(),
            "first_country": self.pick(*COUNTRY_CODES),
            "cited_by_count": self.count(),
            "referenced_works_count": self.count(),
            "fwci": self.pick(1.4999, 1.5, 7.25),
            "citation_percentile": self.pick(-0.01, 0, 50, 100, 100.01),
            "primary_topic": self.maybe(self.hot(("T1", "t1", "T2", "T3", "T4", ""))),
            **{f"top_concept_{n}": self.pick(*LABELS) for n in (1, 2, 3)},
            "keywords": self.some_of((*LABELS, " ai ", " ")),
            "is_retracted": self.flag(),
            "has_ai_field": self.flag(),
            "created_date": self.moment(),
            "updated_date": self.moment(),
            "ingested_at": self.moment(),
        }

    def author(self, author_id):
        return {
            "author_id": author_id,
            "display_name": self.name() or "",
            "orcid": self.maybe(self.hot(("5-6x", " 5-6X", "", *map(str, range(60))))),
            "primary_institution": self.pick("School 1", "School 2", "Unknown", ""),
            "primary_country": self.pick(*COUNTRY_CODES),
            "created_at": self.moment(),
            "updated_at": self.moment(),
        }

    def link(self, paper_id, author_id):
        return {
            "paper_id": paper_id,
            "author_id": author_id,
            "author_position": self.pick("first", "middle", "last", "First"),
            "author_sequence": self.rarely((0, -1), self.pick(1, 2, 3)),
            "is_corresponding": self.flag(),
            "institution_names": self.some_of(("School 1", "school 1", "School 2", "")),
            "institution_ids": self.some_of(INSTITUTION_IDS),
            "countries": self.some_of(COUNTRY_CODES),
            "created_at": self.moment(),
        }

    def update(self, update_id):
        return {
            "update_id": update_id,
            "received_at": self.run(),
            "paper_id": self.maybe(self.paper_id()),
            "title": self.pick(None, None, "Sent title", "Other title"),
            "cited_by_count": self.count(),
            "updated_date": self.maybe(self.run()),
        }

    def removal(self, request_id):
        return {
            "request_id": request_id,
            "requested_at": self.run(),
            "entity": self.pick("paper", "paper", "author", "author", "Paper"),
            "entity_id": self.url(self.chance.choice(self.paper_ids + self.author_ids)),
        }
