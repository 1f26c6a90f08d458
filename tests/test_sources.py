"""Tests for reading and writing files on disk. The malformed CSV data is synthetic."""

import csv
import gzip
import io
import random
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from larder.operators.parsing import HeaderError, parse
from larder.operators.summary import SMALL_BYTES_SETTING
from larder.plans import curation
from larder.sources import exports
from larder.sources.csv_archive import archive_from_landing, archive_from_paths
from larder.sources.csv_dataset import CsvDataset, MalformedRecordError
from larder.sources.landing import LandingZone, UploadEvent
from larder.sources.plain_files import copy_file
from tests.tables import DIRTY_CSV, HEADER, recipe_rows

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def names(df) -> list[str]:
    return [row.recipe_name for row in df.orderBy("row_position").collect()]


def test_blank_lines_are_skipped_and_short_records_padded(either_spark, tmp_path):
    text = f'\ufeff{HEADER},A.b`\r\n\r\n \t\r\nketo,"a ""b"", c\\"\r\n ,,,,,,NA\r\n'
    df = CsvDataset(either_spark, write(tmp_path / "a.csv", text)).scan()
    assert df.count() == 2
    assert parse(df).collect() == [
        ("keto", 'a "b", c\\', *[None] * 5),
        ("", *[None] * 6),
    ]
    assert df.columns[-1] == "A.b`"


def test_reads_gzip_file_with_duplicate_unknown_columns(spark, tmp_path):
    path = tmp_path / "a.csv.gz"
    path.write_bytes(
        gzip.compress(f"{HEADER},note,Note,\nketo,a,b,1,2,3,x,y,z\n".encode())
    )
    assert tuple(CsvDataset(spark, str(path)).scan().first())[-3:] == ("x", "y", "z")


def test_missing_or_invalid_datasets_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        CsvDataset(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(HeaderError, match="no header"):
        CsvDataset(spark, write(tmp_path / "empty.csv", ""))
    with pytest.raises(HeaderError, match=r"missing columns: \['fat_g'\]"):
        CsvDataset(spark, write(tmp_path / "lean.csv", HEADER.removesuffix(",Fat(g)")))
    with pytest.raises(MalformedRecordError, match="at most 6 cells"):
        CsvDataset(
            spark, write(tmp_path / "long.csv", f"{HEADER}\na,b,c,1,2,3,4\n")
        ).scan().count()


def test_part_files_with_mismatched_headers_raise(spark, tmp_path):
    write(tmp_path / "a.csv", DIRTY_CSV)
    write(
        tmp_path / "b.csv",
        "Fat(g),Recipe_name,Cuisine_type,Protein(g),Carbs(g),Diet_type\n",
    )
    with pytest.raises(HeaderError, match="another header"):
        CsvDataset(spark, str(tmp_path)).scan().collect()


@pytest.fixture
def splitting_spark(spark):
    """Return a session that reads even small test files as multiple input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def test_row_positions_follow_file_and_split_order(splitting_spark, tmp_path):
    ranges_by_part = {
        "00002": range(1500),
        "99999": range(1500, 1510),
        "100000": range(1510, 4000),
    }
    for part, numbers in ranges_by_part.items():
        lines = (f"keto,{number},thai,1,2,3" for number in numbers)
        write(tmp_path / f"part-{part}-x.csv", "\n".join([HEADER, *lines]))
    df = CsvDataset(splitting_spark, str(tmp_path)).load()
    assert sorted((r.row_position, int(r.recipe_name)) for r in df.collect()) == [
        (number, number) for number in range(4000)
    ]


@pytest.mark.parametrize(
    ("line_end", "small_bytes"), [("\n", "0"), ("\r\n", "1000000")]
)
def test_multiline_records_are_parsed_across_splits(
    splitting_spark, tmp_path, line_end, small_bytes
):
    splitting_spark.conf.set(SMALL_BYTES_SETTING, small_bytes)
    rng, expected = random.Random(11), []
    for name in ("a.csv", "b.csv"):
        buffer = io.StringIO()
        buffer.write(f"{chr(0xFEFF)}{HEADER}{line_end}")
        for number in range(1500):
            fields = [
                "".join(rng.choices('aaé ,"\n\n\r\\', k=rng.randrange(5)))
                for _ in range(5)
            ]
            csv.writer(buffer, lineterminator=line_end).writerow([number, *fields])
            expected.append((str(number), *(field or None for field in fields)))
            if number % 50 == 0:
                # A quote inside an unquoted field is a literal, which breaks naive quote counting.
                buffer.write(f'keto,9" pan{line_end}{line_end} {line_end}')
                expected.append(("keto", '9" pan', None, None, None, None))
        write(tmp_path / name, buffer.getvalue())
    rows = (
        CsvDataset(splitting_spark, str(tmp_path))
        .load()
        .orderBy("row_position")
        .collect()
    )
    assert rows == [(*fields, position) for position, fields in enumerate(expected)]


def test_malformed_split_files_raise(splitting_spark, tmp_path):
    def read_dataset(name: str, text: str):
        write(
            tmp_path / name / "a.csv",
            f'{HEADER}\nketo,"two\nlines",thai,1,2,3\n' + "x\n" * 99,
        )
        write(tmp_path / name / "b.csv", text)
        return CsvDataset(splitting_spark, str(tmp_path / name)).scan().collect()

    with pytest.raises(ValueError, match="still open"):
        read_dataset("open", f'{HEADER}\nketo,"never\nclosed')
    with pytest.raises(HeaderError, match="another header"):
        read_dataset("header", "Fat(g),Diet_type\n")
    with pytest.raises(MalformedRecordError, match="at most 6 cells"):
        read_dataset("long", f"{HEADER}\na,b,c,1,2,3,4\n")


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_scan_result_is_independent_of_splits_and_projection(
    request, tmp_path, session
):
    def scan_csv(name: str, record: str):
        text = f"{HEADER}\n{record}\r\n" + "vegan,Stew,thai,1,2,3\r\n" * 999
        return CsvDataset(
            request.getfixturevalue(session), write(tmp_path / name, text)
        ).scan()

    with pytest.raises(MalformedRecordError, match="Line 2 .* still open"):
        scan_csv("open.csv", 'keto,"Egg,thai,90,2,3')
    with pytest.raises(MalformedRecordError, match="Line 2 .* at most 6 cells"):
        scan_csv("long.csv", "keto,Egg, Deviled,thai,90,2,3").select("protein_g")
    df = scan_csv("r [1].csv", 'keto,"Egg\r\nPie",thai,90,2,3')
    expected = [("keto", "Egg\r\nPie", "thai", "90", "2", "3")]
    expected += [("vegan", "Stew", "thai", "1", "2", "3")] * 999
    assert sorted(df.collect()) == expected
    assert df.select("fat_g").collect() == [("3",)] * 1000


def test_export_writes_standard_csv_and_overwrites_previous_output(spark, tmp_path):
    texts = [
        "a\rb",
        "a\r\nb",
        "\n",
        " x\t",
        "#c",
        "a\x00b",
        '"',
        'a\\"b,',
        "家常",
        "x" * 30_000,
    ]
    recipes_df = recipe_rows(
        spark, *((text, text, None, 1, 2, 3) for text in texts)
    ).coalesce(1)
    for _ in range(2):
        exports.write_recipes_csv(recipes_df, str(tmp_path / "out"))
    (part_file,) = (tmp_path / "out").glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    assert ",".join(header) == f"{HEADER},Extraction_day,Extraction_time"
    assert [record[0] for record in records] == texts
    reloaded_df = (
        CsvDataset(spark, str(part_file))
        .load()
        .orderBy("row_position")
        .drop("row_position")
    )
    assert reloaded_df.collect() == recipes_df.drop("record_id").collect()


def snapshot(spark, *recipe_names):
    return recipe_rows(
        spark, *(("keto", name, "thai", 1, 2, 3) for name in recipe_names)
    )


def test_landing_zone_reads_latest_complete_snapshot(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="blob://datasets/recipes.csv"):
        zone.locate()
    latest_event = zone.publish(
        snapshot(spark, "c", "a", "b"), landed_at=datetime(2024, 6, 2)
    )
    zone.publish(snapshot(spark, "old"), landed_at=datetime(2024, 6, 1))
    failing_df = snapshot(spark, "x").withColumn(
        "fat_g", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        zone.publish(failing_df, landed_at=datetime(2024, 6, 3))
    assert zone.locate() == zone.path_of(latest_event)
    assert names(zone.read_current()) == ["c", "a", "b"]


def test_empty_upload_is_published_exactly_once(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "zone"))
    event = UploadEvent(datetime(2024, 6, 1), 1, "..", "../_a b/é.csv")
    unmatched_df = snapshot(spark, "unannounced").withColumn("upload_id", F.lit(2))
    (published_event,) = zone.publish_all([event, event], unmatched_df)
    assert zone.publish_all([event], unmatched_df) == []
    assert zone.read(published_event).count() == 0
    assert [path.name for path in tmp_path.iterdir()] == ["zone"]


def test_archive_loads_valid_records_and_quarantines_invalid_input(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    text = '\ufeffFat(g),diet_type,carbs_g,protein_g\n1,a,2,3\n\n"\n4,b'
    usable_path = write(input_dir / "café [1]+.csv", text)
    write(
        input_dir / "deep" / "semicolons.csv",
        f"{HEADER.replace(',', ';')}\na;b;c;1;2;3\n",
    )
    write(input_dir / "zero.csv", "")
    output_dir = tmp_path / "out"

    loaded_df = curation.load_archive(
        archive_from_paths(spark, [str(input_dir)]), str(output_dir)
    )
    records = loaded_df.select("row_position", "diet_type", "fat_g").collect()
    assert sorted(records) == [(0, "a", 1.0), (1, "b", 4.0)]
    assert loaded_df.first().source.endswith(usable_path)
    unusable_files = spark.read.parquet(str(output_dir / "unusable_files")).collect()
    assert sorted(Path(row.source).name for row in unusable_files) == [
        "semicolons.csv",
        "zero.csv",
    ]
    rejected_df = spark.read.parquet(str(output_dir / "set_aside_lines")).select(
        "outcome", "line_text"
    )
    assert sorted(rejected_df.collect()) == [
        ("malformed", '"'),
        ("unusable_file", "a;b;c;1;2;3"),
    ]

    zone = LandingZone(spark, str(tmp_path))
    landing_archive = archive_from_landing(zone, [("inbox", "café [1]+.csv")])
    assert landing_archive.files.first().source == "blob://inbox/café [1]+.csv"
    assert landing_archive.lines.count() == 4
    with pytest.raises(FileNotFoundError):
        archive_from_paths(spark, [usable_path, str(input_dir / "absent.csv")])
    with pytest.raises(FileNotFoundError):
        archive_from_landing(zone, [("inbox", "absent.csv")])


def test_copy_file_runs_as_spark_job_and_overwrites_target(spark, tmp_path):
    sc = spark.sparkContext
    target = tmp_path / "café 100%" / "recipes.csv"
    for file_id, text in enumerate(["a,b\n" * 100_000, "short\n"]):
        source = write(tmp_path / f"file_id={file_id}" / "part.txt", text)
        sc.setLocalProperty("spark.jobGroup.id", f"copy-{file_id}")
        try:
            copy_file(spark, source, str(target))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert target.read_text() == Path(source).read_text() == text
        assert sc.statusTracker().getJobIdsForGroup(f"copy-{file_id}")
