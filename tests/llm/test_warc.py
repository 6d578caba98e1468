"""Archives conform to the WARC format and round-trip pages losslessly."""

import struct
from datetime import UTC, datetime
from random import Random

import pytest
import zstandard

from logweir.llm import queries, statements, warc
from tests.builders import make_df
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def test_round_trip_handles_revisits_nulls_and_duplicate_ids(spark, folder):
    large_html = "é" * 50
    small_html = "x" * 99
    huge_html = "WARC/1.1\r\n\r\n" * 500_000
    pages = [
        (5, "https://a.example/", large_html),
        (2, "https://b.example/ü x\r\nWARC-Type: forged", large_html),
        (2, None, large_html),
        (None, "https://c.example/", large_html),
        *((page_id, "https://d.example/", small_html) for page_id in (6, 7)),
        (8, "", None),
        (9, "", ""),
        (10, "https://e.example/", huge_html),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, pages), "digest", "payload", "original"
    ).repartition(3)
    warc.write_archive(pages_df, f"{folder}/archive")
    records_df = warc.read_archive(spark, f"{folder}/archive").drop("payload_digest")
    escaped_url = "https://b.example/%C3%BC%20x%0D%0AWARC-Type:%20forged"
    assert collect_sorted_tuples(records_df) == [
        (None, "https://c.example/", "revisit", 2, 100, None),
        (2, "about:blank", "response", None, 100, large_html.encode()),
        (2, escaped_url, "response", None, 100, large_html.encode()),
        (5, "https://a.example/", "revisit", 2, 100, None),
        *(
            (page_id, "https://d.example/", "response", None, 99, small_html.encode())
            for page_id in (6, 7)
        ),
        *((page_id, "about:blank", "response", None, 0, b"") for page_id in (8, 9)),
        (
            10,
            "https://e.example/",
            "response",
            None,
            len(huge_html),
            huge_html.encode(),
        ),
    ]
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, f"{folder}/archive")


def test_dictionary_header_improves_compression_and_allows_random_access(
    spark, tmp_path
):
    rng, archive_dir = Random(1), tmp_path / "archive"
    boilerplate = generate_text(rng, 150)
    bodies = [
        f"<nav>{boilerplate}</nav><p>{generate_text(rng, 40)}</p>" for _ in range(300)
    ]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"https://example.org/{page_id}", body)
            for page_id, body in enumerate(bodies)
        ],
    )
    captured_at = datetime(2024, 1, 2, tzinfo=UTC)
    index_df = warc.write_archive(
        pages_df.coalesce(1), str(archive_dir), captured_at, file_bytes=130_000
    )
    index = collect_dicts(index_df)

    size_without_dictionary = 0
    for entry in index:
        record = warc.read_record(
            str(archive_dir), entry["file"], entry["offset"], entry["length"]
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-01-02T00:00:00Z" in record
        )
        assert record.endswith(f"\r\n\r\n{bodies[entry['page_id']]}\r\n\r\n".encode())
        size_without_dictionary += len(zstandard.compress(record))
    assert (
        len(index) == 300
        and sum(entry["length"] for entry in index) < size_without_dictionary / 2
    )

    first_file, *other_files = archive_dir.glob("*.warc.zst")
    data = first_file.read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", data)
    assert other_files and magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + dictionary_size])
    assert (
        zstandard.get_frame_parameters(data[8 + dictionary_size :]).dict_id
        == dictionary.dict_id()
        != 0
    )

    # Simulate a partially written file left by a lost executor.
    (archive_dir / "lost.warc.zst").write_bytes(data[:-9])
    assert warc.read_archive(spark, str(archive_dir)).count() == 300


def test_empty_input_writes_empty_archive(spark, folder):
    assert (
        warc.write_archive(
            make_df(spark, PAGES_SCHEMA, []), f"{folder}/archive"
        ).collect()
        == []
    )
    assert warc.read_archive(spark, f"{folder}/archive").collect() == []


def test_round_trip_query_matches_reference_sql(spark, sample):
    sample.connection.register(
        "pages", queries.read(spark, sample.folder, "pages").toArrow()
    )
    sample.assert_same(
        queries.warc_round_trip(spark, sample.folder), statements.ARCHIVED_RECORDS_SQL
    )
