"""A small edge-case dataset. All values, including the malformed text, are synthetic."""

import random
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelrank.sources.schemas import TABLES
from tests.helpers import ARROW_TYPES

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2023, 12, 30, 22)
N_FILMS = 90

WORDS = (
    "red fox dog Blue bird CAFÉ über 42 a_b night train x the and шляпа ソガ".split()
)
GENRE_LISTS = [
    "[{'id': 1, 'name': 'Crime'}]",
    "[{'id': 2, 'name': 'Drama'}, {'id': 1, 'name': 'Crime'}, {'id': 2, 'name': 'Drama'}]",
    " [{'id': None, 'name': \"Kid's / None: 50%\"},] ",
    "[{'id': 3, 'name': 'M\\xe9lo'}, {'id': 4}, {'name': 5}, {'name': 'Drama'}]",
    "[{'name': 'crime', 'adult': False}]",
    "[{'id': 2, 'name': 'Drama'}]",
    "{'id': 1, 'name': 'Crime'}",
    "[{'id': 1, 'na",
    "[1]",
    "[]",
    None,
]
INVALID_IDS = [None, "", "12.0", "1997-08-20", "9" * 22, "١٢"]
DATES = [
    "1999-12-31",
    " 2016 ",
    "2020-02",
    "2023-02-29",
    "0000",
    "1",
    None,
    "1984-05-05",
    "2015",
]
TITLES = [
    "The Veldwarden of É",
    "Alpha",
    "Alpha II",
    "AMÉLIE",
    "",
    " padded ",
    "a+b (c)",
    None,
]
PATTERNS = [
    *("alpha", "^alpha$", "amélie", "amelie", "", " ", "(", "*x", None, "no such film"),
    *(
        "film [1-3]$",
        "a\\+b",
        "red fox|veldwarden",
        "Alpah",
        "fim 7",
        "blue bird the dog",
        ".",
    ),
]


def build_tables() -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(5)
    edge_case_tmdb_ids = [None, NAN, INF, 1e30, 3.0]
    links = [
        {
            "movie_id": n,
            "tmdb_id": rng.choice(edge_case_tmdb_ids) if n % 9 == 8 else n + 0.7,
        }
        for n in range(N_FILMS - 10)
    ]
    return {
        "movies_metadata": rng.sample(
            [_random_catalog_row(rng, n) for n in range(N_FILMS)], N_FILMS
        ),
        "export_files": _build_export_files(),
        "metadata_updates": _add_duplicates(
            rng, [_random_update(rng, n) for n in range(60)]
        ),
        "links_full": links,
        "links_small": links[:60],
        "movie_credits": [_random_credits(rng) for _ in range(70)],
        "movie_keywords": [_random_keywords(rng) for _ in range(70)],
        "ratings": _add_duplicates(rng, [_random_vote(rng) for _ in range(900)]),
        "genre_requests": _random_requests(
            rng, "genre", ["Drama", "Crime", "crime", "Mélo", "", None, "x"]
        ),
        "title_requests": _random_requests(rng, "pattern", PATTERNS),
        "movie_synopses": [
            {"synopsis_id": n, "id": film["id"], "synopsis": film["overview"]}
            for n, film in enumerate(_random_film(rng, n % 50) for n in range(70))
        ],
        "stop_words": [{"word": "the"}, {"word": "and"}],
    }


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``folder`` as Parquet; those missing from ``tables`` are empty."""
    for table_name in TABLES:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert ``rows`` to Arrow using an input table's schema; missing values become null."""
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in TABLES[table_name].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def _random_film(rng: random.Random, index: int) -> dict:
    overview = " ".join(rng.choices(WORDS, k=rng.randrange(1, 7)))
    return {
        "id": (
            rng.choice(INVALID_IDS)
            if index % 13 == 12
            else rng.choice([f"{index}", f" +{index} ", f"{index}", "3"])
        ),
        "title": TITLES[index] if index < len(TITLES) else f"Film {index % 40}",
        "genres": rng.choice(GENRE_LISTS),
        "release_date": rng.choice(DATES),
        "overview": rng.choice(
            [overview] * 4
            + ["Same story."] * 3
            + [f"own{index} story", "the", "", None]
        ),
        "tagline": rng.choice([None, None, None, "bird", " fox"]),
        "popularity": rng.choice(
            ["1.5", " 2e-3 ", "1,5", "NaN", "1e999", ".5", "7d", None]
        ),
        "vote_average": rng.choice([0.0, 5.5, 7.9, 7.9, 8.2, 10.0, NAN, INF, None]),
        "vote_count": rng.choice([None, 0, 3, 40, 500, 500, 500]),
    }


def _random_catalog_row(rng: random.Random, index: int) -> dict:
    return _random_film(rng, index) | {
        "row_order": 3 * index - 10,
        "budget": rng.choice(["1000", "25000", "400", "0", "1,500", None]),
        "revenue": rng.choice([800.0, 90000.0, 3000.5, 0.0, NAN, None]),
        "runtime": rng.choice([90.0, -INF, None]),
        "production_companies": rng.choice(GENRE_LISTS),
        "belongs_to_collection": [None, "{'id': 1}", "{'id': 2, 'x': None}", "0.5"][
            index % 4
        ],
    }


def _random_update(rng: random.Random, update_id: int) -> dict:
    return _random_film(
        rng, rng.choice([1, 2, 5, 12, 20, 21, 70, 100, 101, 102, update_id])
    ) | {
        "update_id": update_id,
        "changed_at": START_TIME + timedelta(seconds=rng.randrange(6)),
        "removed": rng.choice([True, False, False, None]),
    }


def _random_credits(rng: random.Random) -> dict:
    def random_person() -> dict:
        return {
            "id": rng.choice([*range(8), None, "4"]),
            "name": rng.choice(["Ann", "Émil", None]),
        }

    cast = [
        random_person() | {"order": rng.choice([0, 1, 2, 3, None])}
        for _ in range(rng.randrange(4))
    ]
    crew = [
        random_person() | {"job": rng.choice(["Director", "director", "Actor", None])}
        for _ in range(2)
    ]
    return {
        "id": rng.choice([str(rng.randrange(70)), str(rng.randrange(70)), "3", "x"]),
        "cast_list": rng.choice([repr(cast), repr(cast), repr(cast)[:-3], None]),
        "crew_list": repr(crew),
    }


def _random_keywords(rng: random.Random) -> dict:
    keywords = [
        {"id": rng.choice([1, 1, 2, rng.randrange(99), None])}
        for _ in range(rng.randrange(3))
    ]
    return {"id": str(rng.randrange(70)), "keywords": repr(keywords)}


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp on or just after a half-hour boundary, to test exact gap thresholds."""
    return START_TIME + timedelta(
        minutes=30 * rng.randrange(120), microseconds=rng.choice([0, 0, 0, 1])
    )


def _random_vote(rng: random.Random) -> dict:
    return {
        "user_id": rng.choice([0, rng.randrange(6), rng.randrange(40)]),
        "movie_id": rng.choice(
            [1, rng.randrange(20), rng.randrange(N_FILMS), rng.randrange(N_FILMS)]
        ),
        "rating": rng.choice(
            [0.5, 2.0, 3.5, 4.0, 4.5, 5.0] * 3 + [None, NAN, 0.0, 7.0]
        ),
        "rated_at": _random_timestamp(rng),
    }


def _random_requests(rng: random.Random, column: str, values: list) -> list[dict]:
    requests = [
        {
            "request_id": n,
            "user_id": rng.choice([0, 0, 1, 2, 999, None]),
            "requested_at": _random_timestamp(rng),
            column: value,
        }
        for n, value in zip(range(120), cycle(values))
    ]
    return _add_duplicates(rng, requests)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.sample(rows, len(rows) // 6)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _build_export_files() -> list[dict]:
    metadata_csvs = [
        '\ufeffid,title,overview\r\n1,"A, ""B""","two\r\nlines"\r\n\r\n2,NA,"null"\r\n',
        '\nnote,vote_count,"id",Title\nx,3, 7 ,t,surplus\ny\n,,1997-08-20\n"",c:\\\n',
        'title,id\n5" disk,8\n#hash,9\n   \n""\nlone\rreturn,10',
        "id,title\n",
        "id,title\n11,wide record" + ",x" * 21_000 + "\n12,next",
        "x," * 21_000 + "id\n" + "y," * 21_000 + "13\nshort",
        "",
        None,
    ]
    link_csvs = [
        "movieId,imdbId,tmdbId\n1,007,12.0\n 2 ,x,-3.9\n3\n4,4,1e3,9\n5,5,NaN\n6.0,6,1e30\n",
        '\ufeff"tmdbId","movieId"\r\n"9007199254740993","1"\r\n',
        "movieId,imdbId,tmdbId\n7,8,9," + "1,2,3\r" * 11_000,
    ]
    files = [
        *(("metadata", text) for text in metadata_csvs),
        *(("links", text) for text in link_csvs),
    ]
    files.append(("other", "id\n1\n"))
    return [
        {
            "file_id": n,
            "kind": kind,
            "file_name": f"{kind}_{n % 4}.csv",
            "content": content,
        }
        for n, (kind, content) in enumerate(files)
    ]
