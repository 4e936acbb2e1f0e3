"""Synthetic test tables with fictitious names, deliberately malformed lines and hot keys.

Line ids are independent of delivery dates, so lines arrive out of order.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from linemill.sources.tables import SCHEMAS
from tests.support import make_visit_line

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "date": pa.date32()}
_MALFORMED_LINES = [
    None,
    "",
    " ",
    ":",
    ",,,",
    "\t",
    "#",
    "1,2",
    "x: 1",
    "9" * 20,
    "1\t2: 3",
    "7: ٣",
    "+-1",
]
_WORDS = [
    *["Hot"] * 9,
    *'war WAR Peace the The of zen Él él 🌲 � 007 a\'b "q" \\E'.split(" "),
    *["tab\tinside", "\t", "\tpadded\x01", "no break", "é", "line end"],
]


def write_data_folder(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``folder`` as Parquet. Tables missing from ``tables`` are empty."""
    for name, ddl in SCHEMAS.items():
        fields = map(str.split, ddl.split(", "))
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate test rows, keyed by table name."""
    rng = Random(seed)
    pages = [None, "", "x", " 3", "007", "+7", "-1", *["7"] * 15, *map(str, range(70))]
    links = _generate_link_lines(rng)
    named_links = [line and line.replace("1", "é").replace("2", "É") for line in links]
    return {
        "title_lines": [
            (rng.choice(pages), _random_date(rng), _random_text(rng, 7))
            for _ in range(400)
        ],
        "documents": [
            (n, _random_text(rng, 60, "\r\n"), rng.choice(["en", "", None]))
            for n in range(40)
        ],
        "stop_words": [("the",), ("of",), ("of",), ("Peace",), ("zen ",), (None,)],
        "delimiter_lines": [(" _",), (None,), ("",), ("]^-\\&&·🍂",)],
        "league_lines": [
            (line,)
            for line in [*_MALFORMED_LINES, "7", "007", "0", "-1", "3", "41", "999"]
        ],
        "link_lines": _add_delivery_metadata(rng, links),
        "named_link_lines": _add_delivery_metadata(rng, named_links),
        "post_lines": _add_delivery_metadata(rng, _generate_post_lines(rng)),
        "visit_lines": _generate_visit_rows(rng),
    }


def _random_date(rng: Random) -> date:
    return date(2023, 5, 1) + timedelta(rng.randrange(200))


def _random_text(
    rng: Random, word_limit: int, extra_delimiters: str = ""
) -> str | None:
    words = rng.choices(_WORDS, k=rng.randrange(word_limit))
    text = "".join(word + rng.choice(" __]^-&·🍂" + extra_delimiters) for word in words)
    return None if rng.random() < 0.05 else text[: rng.choice([-1, None])]


def _add_delivery_metadata(rng: Random, lines: list[str | None]) -> list[tuple]:
    ids = rng.sample(range(2**33, 2**33 + 10 * len(lines)), len(lines))
    return [(line_id, _random_date(rng), line) for line_id, line in zip(ids, lines)]


def _generate_link_lines(rng: Random) -> list[str | None]:
    def random_page(id_limit: int) -> str:
        is_hub = rng.random() < 1 / 3
        return (
            rng.choice(["7", "007", "+7"])
            if is_hub
            else str(rng.randrange(-1, id_limit))
        )

    random_links = [
        f"{random_page(50)}{rng.choice([':', ' : ', '::'])}{'  '.join(random_page(35) for _ in range(size))}"
        for size in rng.choices(range(6), k=110)
    ]
    chain = [f"{n}: {n + 1}" for n in range(100, 109)]
    cycle = [f"{200 + n}: {200 + (n + 1) % 7}" for n in range(7)]
    motifs = [
        "3: 100 200 300",
        "300: 300",
        "301: 301 302",
        "310: 311",
        "311: 310 200",
        "320:",
    ]
    boundary_cases = [f"{2**63 - 1}: {-(2**63)}", f"5: {2**63}"]
    return [
        *random_links,
        *chain,
        *cycle,
        *motifs,
        *boundary_cases,
        *["7: 1 2"] * 20,
        *_MALFORMED_LINES,
        *_MALFORMED_LINES,
    ]


def _generate_post_lines(rng: Random) -> list[str | None]:
    def random_question_id() -> int:
        return 1 if rng.random() < 1 / 3 else rng.randrange(60)

    def random_score() -> str:
        return rng.choice(["", "x", " 1", *map(str, range(-3, 9))])

    parents = {answer: random_question_id() for answer in range(55, 250)}
    tags = ["Java", "Java", "Java", "java", "Go ", "", "C\t#", "🌲", "�", '"a']
    lines = [
        f"2,{answer},,{parent},{random_score()}" for answer, parent in parents.items()
    ]
    for question_id in (random_question_id() for _ in range(160)):
        answer_ids = [
            str(answer) for answer, parent in parents.items() if parent == question_id
        ]
        accepted_id = rng.choice(
            ["", "", " ", "junk", "60", "60", "999", *answer_ids[:6]]
        )
        lines.append(
            f"01,{question_id},{accepted_id},,{random_score()},{rng.choice(tags)},more"
        )
    edge_cases = [
        "2,,,1,5,",
        "2,70,,3,1,",
        "2,71,,x,1,",
        "3,12,,,,",
        "3",
        "1,,,,,Go",
        "type,id",
    ]
    return [*lines, *edge_cases, *["1,2,,,0,Go"] * 30, *_MALFORMED_LINES]


def _generate_visit_rows(rng: Random) -> list[tuple]:
    def format_time(time: datetime, offset_minutes: int = 0) -> str:
        t = time + timedelta(minutes=offset_minutes)
        return f"{t.month}/{t.day}/{t.year} {t.hour}:{t.minute:02d}" + rng.choice(
            ["", ":00 PM"]
        )

    edge_times = [
        "3/12/2023 2:30",
        "2/30/2023 24:00",
        "1/2/22 12:05",
        "0/0/1 0:0",
        "3/2/2023",
        " ",
    ]
    surnames = [
        "DOE",
        "DOES",
        "DO",
        "ROE",
        "ROWE",
        " doe ",
        "POE",
        "🌲OE",
        "SMITH",
        "SMYHT",
        "",
    ]
    rows = []
    for line_id in rng.sample(range(10**4), 600):
        appt = datetime(2023, 6, 1, rng.choice([0, 9, 12, 23])) + timedelta(
            rng.randrange(15) ** 2
        )
        name = f"{rng.choice(surnames)},{rng.choice(['JO', 'jo', 'AL', ''])},{rng.choice(['A', ''])}"
        minutes_early = rng.choice([0, 5, -5, 30, -31, 1440, -1440, 1441, -1439])
        fields = {
            "booking": rng.choice(["B1", "B1", "B2", ""]),
            "appt_ts": (
                rng.choice(edge_times) if rng.random() < 0.08 else format_time(appt)
            ),
            "arrival_ts": rng.choice(
                [format_time(appt, -minutes_early)] * 20 + ["", "", *edge_times]
            ),
            "exit_ts": format_time(
                appt, rng.choice([-9, 0, 60, 600, 1440, 1441]) - minutes_early
            ),
            "appt_end_ts": format_time(appt, rng.choice([-5, 0, 60, 180, 540, 90_000])),
            "cancelled_ts": rng.choice(["", "", "", "no", format_time(appt, -99)]),
            "building": rng.choice(["EAST", "EAST", "WEST", ""]),
        }
        visitee = rng.choice(["KIM,LEE", "KIM,LEE", "RAY,PAT", "kim,LEE", ","])
        line = make_visit_line(
            "DOE,JO,A" if rng.random() < 1 / 3 else name, visitee, **fields
        )
        if rng.random() < 0.15:
            line = rng.choice(
                [*_MALFORMED_LINES, line[:60], *(row[3] for row in rows[:20])]
            )
        file_date = appt.date() + timedelta(rng.choice([-1, 0, 1, 2, 7, 8, 60]))
        rows.append((line_id, file_date, rng.choice(["north", "south"]), line))
    return rows
