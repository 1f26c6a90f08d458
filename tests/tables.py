"""Small test tables. All rows are synthetic, and many are intentionally malformed."""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from larder.sources.tables import TABLE_SCHEMAS
from larder.workspace import create_local_df

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

HEADER = "Diet_type,Recipe_name,Cuisine_type,Protein(g),Carbs(g),Fat(g)"

DIRTY_CSV = """\
Diet_type,Recipe_name,Cuisine_type,Protein (g), CARBS(G),Fat(g)
Keto,Steak Bowl,American,90,10,100
 keto ,"Egg, ""Deviled\"\"",american,30,0,60
KETO,Mystery Stew,French,,20,80
vegan,Bean Bowl,Mexican,20,100,10
Vegan,100% Tofu,chinese,40,abc,0
vegan,,,30,140,20
paleo,Roast,british,N/A,60,50
,Orphan Soup,italian,12,30,30
"""

_DIETS = ["keto"] * 6 + [
    "Vegan",
    " vegan\t",
    "\xa0VEGAN",
    "dash",
    "all",
    "NAN",
    "nan",
    " N/A ",
    " ",
    "",
    None,
    "végétal",
    "low/no sugar",
    "007",
    "x" * 300,
    "\U0001f336",
    "～",
    "fasting",
]
_CUISINES = ["thai"] * 3 + [
    "Thai\n",
    "greek",
    "ÉTÉ",
    "\x1f",
    "null",
    None,
    "a=b",
    "nordic",
]
_NAMES = ["House Special"] * 5 + [
    "house special ",
    "Bean Bowl",
    "BOWL bowl Bowl",
    'Egg, "Deviled"',
    "100% Tofu",
    "a_b\\",
    "#1",
    "two\nlines",
    "cr\rlf\r\n",
    "Борщ 家常",
    "cafe\u0301 crème",
    " ",
    "NA",
    None,
    "stew " * 700,
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "NaN",
    "inf",
    "1e999",
    "14g",
    "1,250",
    "2d",
    "0x1p4",
    "2_000",
    "４２",
    ".",
    "7\u2028",
    "0",
    "-0",
    "-3",
    "36.",
    ".5",
    " 7.5\t",
    "007.50",
    "+1e2",
    "-1e-9",
    "9000",
]
_DAYS = [
    "03/01/2024",
    "2024-03-01",
    " 03/07/2024 ",
    "03/08/2024",
    "02/29/2024",
    "02/30/2024",
    "3/1/2024",
    "01/01/1899",
    "today",
    None,
]
_HEADERS = [
    f"{HEADER},Extraction_day,Extraction_time",
    '\ufeff"Diet_type", FAT ( G ),carbs_g,"Servings, about",Protein(g),',
    "Diet_type,Recipe name,Cuisine_type,Protein(g),Carbs(g),Fat(g)",
    f"{HEADER},protein_g,fat_g",
    f'{HEADER},"broken',
    HEADER.replace(",", ";"),
    " \t",
    "\ufeff",
    None,
]
_EDGE_CASE_LINES = [
    "",
    " \t",
    "\xa0",
    ",",
    '""',
    '"',
    '"a"b,1',
    'keto,"open,1',
    'a"b,c\\",d,1,2,3',
    "keto",
    '"keto","x, ""y""","N/A","1"," 2 ",""',
    "1,2,3,4,5,6,7,8,9",
    HEADER,
    "keto,a\nb,c,1,2,3",
    'keto,"' + 'long "" ' * 3000 + '",thai,1,2,3',
]
_TERMS = [
    None,
    None,
    "",
    " ",
    "bowl",
    " BOWL ",
    "b",
    "o",
    "l b",
    "%",
    "_",
    "\\",
    ".",
    "щ 家",
    "é",
    "stew stew",
    "house special",
    "bwl",
    "speciall",
    "zzzzzz",
    "stew " * 600,
    "nan",
]
_PAGES = [
    None,
    "1",
    "1",
    "2",
    "3",
    " +2 ",
    "0",
    "-3",
    "9" * 15,
    "9" * 16,
    "",
    "2.0",
    "２",
]
_PAGE_SIZES = [None, "15", "5", "2", "0", "1000", "all"]

# Falls in the DST gap (02:00 to 03:00) of the test session's time zone.
_START = datetime(2024, 3, 10, 2, 30, 12, 999_000)
_REFRESH_TIMESTAMPS = [
    "2024-01-15T21:04:55+00:00",
    "2024-02-19T06:30:12+00:00",
    "2031-01-01T00:00:00+00:00",
]


def write_tables(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write every table to `folder` as Parquet. Omitted tables are written with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        fields = dict(field.split() for field in schema.split(", "))
        rows = [dict(zip(fields, row, strict=True)) for row in tables.get(name, ())]
        arrow_schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in fields.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), folder / f"{name}.parquet"
        )
    return str(folder)


def recipe_rows(spark: SparkSession, *rows: Sequence) -> DataFrame:
    """Build raw recipes from (diet, name, cuisine, protein, carbs, fat), with zero-based IDs."""
    records = [
        (
            record_id,
            *(None if value is None else str(value) for value in row),
            None,
            None,
        )
        for record_id, row in enumerate(rows)
    ]
    return create_local_df(spark, records, TABLE_SCHEMAS["recipe_rows"])


def stored_recipes(spark: SparkSession, *rows: Sequence) -> DataFrame:
    """Build documents from (diet, name, cuisine, protein, carbs, fat), with zero-based positions."""
    documents = [_make_document(position, *row) for position, row in enumerate(rows)]
    return create_local_df(spark, documents, TABLE_SCHEMAS["stored_recipes"])


def _make_document(
    position, diet, name, cuisine, *macros, generated_at=_REFRESH_TIMESTAMPS[0]
) -> tuple:
    name_lower = name and name.lower()
    return (
        f"{diet}-{position}",
        diet,
        name,
        name_lower,
        cuisine,
        *macros,
        generated_at,
        "test",
        position,
    )


def _cells(rng: random.Random) -> list:
    diet = rng.choice(_DIETS)
    macros = [
        (
            rng.choice(_EDGE_CASE_NUMBERS)
            if rng.random() < 0.2
            else f"{rng.lognormvariate(3.5, 0.6):.2f}"
        )
        for _ in range(3)
    ]
    if diet == "fasting":
        macros[0] = "unknown"
    return [
        diet,
        rng.choice(_NAMES),
        rng.choice(_CUISINES),
        *macros,
        rng.choice(_DAYS),
        "17:20:09",
    ]


def _generate_ids(rng: random.Random, count: int) -> list[int]:
    """Return shuffled unique IDs with a mix of dense, sparse and negative values."""
    ids = [
        *range(count // 2),
        *rng.sample(range(-(2**61), 2**61, 10**9), count - count // 2),
    ]
    rng.shuffle(ids)
    return ids


def write_edge_case_tables(folder: Path) -> str:
    """Write tables with hot keys, nulls, duplicates, ties, unusual text and unordered IDs."""
    rng = random.Random(7)
    recipes = [_cells(rng) for _ in range(400)]
    recipes += [recipes[0]] * 60 + recipes[1:20]

    # Uploads 5 and 4 arrive within the same second, and 2 and 3 share a timestamp.
    # Upload 6 is empty, 7 targets a different file, and 8 has rows but no upload event.
    delay_seconds = {1: 0, 5: 3600.1, 4: 3600.2, 2: 9000, 3: 9000, 6: 5000}
    uploads = [
        (upload_id, "datasets", "recipes.csv", _START + timedelta(seconds=delay))
        for upload_id, delay in delay_seconds.items()
    ]
    uploads += [
        (7, "_in box", "../café [1]*.csv", _START),
        (9, "staging", "empty.csv", _START),
    ]
    null_fat_rows = [[*row[:5], None, *row[6:]] for row in recipes[:40]]
    snapshots = {1: recipes[:80], 5: recipes[:80], 4: recipes[3:90], 3: recipes[390:]}
    snapshots |= {7: recipes[:9], 2: null_fat_rows, 8: recipes[:5]}
    upload_rows = [
        (upload_id, *row) for upload_id, rows in snapshots.items() for row in rows
    ]

    def format_csv_line(values: list) -> str:
        return ",".join(
            '"' + (value or "").replace('"', '""') + '"' for value in values[:6]
        )

    lines = [
        (file_id, text) for file_id in (0, 1, 2, 3, 8, 99) for text in _EDGE_CASE_LINES
    ]
    lines += [(rng.choice([0, 0, 2]), format_csv_line(row)) for row in recipes[:150]]
    lines += [(1, f"{rng.choice(['keto', 'Dash'])},{n},{n % 7},2,") for n in range(20)]

    def generate_macro_value() -> float | None:
        return rng.choice(
            [None, 0.25, 0.35, -0.25, 0.0, *(rng.uniform(0, 99) for _ in range(6))]
        )

    documents = [
        _make_document(
            position,
            diet,
            rng.choice(_NAMES + ["Bean Bowl"] * 5),
            rng.choice(["thai", "thai", "greek", "", None]),
            *(generate_macro_value() for _ in range(3)),
            generated_at=(
                _REFRESH_TIMESTAMPS[0]
                if diet == "gone"
                else rng.choice(_REFRESH_TIMESTAMPS)
            ),
        )
        for position in range(120)
        for diet in [
            "vegan",
            *rng.sample(["keto", "", "nan", "all", "végétal", "gone"], 2),
        ]
    ]
    diets = [
        ("keto", 90.0, 0.0, None, 3, True, _REFRESH_TIMESTAMPS[1]),
        ("all", 90.0, -2.5, 5.0, 12, False, _REFRESH_TIMESTAMPS[0]),
        ("", 4.5, None, 100.0, 7, False, _REFRESH_TIMESTAMPS[2]),
        ("vegan", None, -2.5, 7.0, 120, False, _REFRESH_TIMESTAMPS[0]),
        ("lost", 1.0, 3.0, 1.0, 9, True, _REFRESH_TIMESTAMPS[0]),
    ]

    def generate_timestamp() -> datetime:
        return _START + timedelta(
            hours=rng.choice([-3, 0, 0, 1, 22]), seconds=rng.randrange(900)
        )

    diet_filters = [None, None, " ", "Vegan", "keto", "all", "VÉGÉTAL", "unknown"]
    searches = [
        (
            n,
            generate_timestamp(),
            *map(rng.choice, (_TERMS, diet_filters, _PAGES, _PAGE_SIZES)),
        )
        for n in range(300)
    ]
    lookup_ids = ["vegan-7"] * 60 + [
        None,
        "",
        "VEGAN-7",
        " vegan-7",
        "vegan-007",
        "vegan-%",
    ]
    lookup_ids += [document[0] for document in documents[:120]]
    lookups = [(n, generate_timestamp(), rng.choice(lookup_ids)) for n in range(400)]

    return write_tables(
        folder,
        recipe_rows=[
            (n, *row) for n, row in zip(_generate_ids(rng, len(recipes)), recipes)
        ],
        uploads=uploads + uploads[:3],
        upload_rows=[(n * 5000, *row) for n, row in enumerate(upload_rows)][::-1],
        csv_files=[
            (n, "inbox", f"café/{n}.csv", h) for n, h in enumerate([*_HEADERS, HEADER])
        ],
        csv_lines=[(n, *row) for n, row in zip(_generate_ids(rng, len(lines)), lines)],
        stored_recipes=documents,
        stored_diets=[(diet[0], *diet, "test") for diet in diets],
        search_requests=searches + searches[:40],
        lookup_requests=lookups + lookups[:40],
    )
