"""Tests for reading and writing WARC archives. All pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib

import pytest

from aeromart.llm.warc import ArchiveLayout, read_archive, write_archive
from tests.llm.corpus import TextGenerator, make_df, sort_rows, collect_tuples

SCHEMA = "page_id long, url string, html string"
SMALL_FILES = ArchiveLayout(min_shards=4, file_bytes=12_000)


@pytest.fixture(scope="module")
def pages():
    text_gen = TextGenerator(0)
    bodies = [text_gen.text(text_gen.randint(1, 400)) for _ in range(120)] + [
        "<p>same</p>"
    ] * 60
    bodies += [
        None,
        "",
        "WARC/1.1\r\n\r\nHTTP/1.1 200 OK\r\n\r\n\x00",
        text_gen.text(200_000),
    ]
    text_gen.shuffle(bodies)
    return [
        (i, f"http://s{text_gen.randrange(3)}.example/{text_gen.randrange(50)}", html)
        for i, html in enumerate(bodies)
    ]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive") / "with space"
    manifest_df = write_archive(
        make_df(spark, SCHEMA, pages, clashing=True), str(folder), SMALL_FILES
    )
    return folder, sorted(manifest_df.collect())


def read_warc_files(folder) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.glob("*.warc.gz")}


def test_pages_round_trip_and_duplicates_become_revisits_of_min_id(
    spark, pages, archive
):
    expected, first_id_by_payload = [], {}
    for page_id, url, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        expected.append((page_id, url, len(payload), digest, *record_fields))
    records_df = read_archive(spark, str(archive[0]))
    columns = (
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    actual = collect_tuples(records_df, *columns, "record_id", "refers_to_record")
    assert [row[:-2] for row in actual] == expected
    assert all(row[-1] == actual[row[5]][-2] for row in actual if row[4] == "revisit")


def test_files_are_sorted_by_url_roll_over_at_size_limit_and_match_manifest(archive):
    (folder, manifest), urls = archive, []
    assert [row.file for row in manifest] == sorted(
        read_warc_files(folder)
    ) and not list(folder.glob(".*.open"))
    for row in manifest:
        content = (folder / row.file).read_bytes()
        assert (row.bytes, row.sha256) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        assert row.bytes <= SMALL_FILES.file_bytes or row.records == 1
        members = []
        while content:
            members.append((decompressor := zlib.decompressobj(31)).decompress(content))
            content = decompressor.unused_data
        assert len(members) == row.records + 1 and b"WARC-Type: warcinfo" in members[0]
        urls += [
            re.search(rb"WARC-Target-URI: (\S+)", record)[1].decode()
            for record in members[1:]
        ]
        assert (row.first_url, row.last_url) == (urls[-row.records], urls[-1])
    assert (
        urls == sorted(urls)
        and len({row.shard for row in manifest}) > 1
        and max(row.part for row in manifest) > 0
    )


def test_rerun_after_crash_is_byte_identical_regardless_of_partitioning(
    spark, pages, archive, tmp_path
):
    name, content = min(read_warc_files(archive[0]).items())
    (tmp_path / name).write_bytes(content)
    (tmp_path / ".pages-00000-00001-lost.open").write_bytes(content[:99])
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    shuffled_df = make_df(spark, SCHEMA, pages[::-1]).repartition(7)
    write_archive(shuffled_df, str(tmp_path), SMALL_FILES)
    assert read_warc_files(tmp_path) == read_warc_files(archive[0])
    with pytest.raises(FileExistsError):
        write_archive(shuffled_df, str(tmp_path))

    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"200 OK", b"201 OK"))
    )
    with pytest.raises(Exception, match="does not match its digest"):
        read_archive(spark, str(tmp_path)).count()


def test_handles_null_keys_duplicate_rows_and_small_payloads(spark, tmp_path):
    rows = [
        (1, "u", "large"),
        (1, "u", "large"),
        (None, None, "large"),
        (2, "a b\r\nX: é", "s"),
        (3, "", "s"),
    ]
    write_archive(make_df(spark, SCHEMA, rows), str(tmp_path), min_revisit_bytes=2)
    expected = [
        (1, "u", "response", None),
        (1, "u", "revisit", 1),
        (None, None, "revisit", 1),
    ]
    expected += [
        (2, "a%20b%0D%0AX:%20%C3%A9", "response", None),
        (3, None, "response", None),
    ]
    records_df = read_archive(spark, str(tmp_path))
    assert collect_tuples(
        records_df, "page_id", "url", "record_type", "refers_to"
    ) == sort_rows(expected)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archive(make_df(spark, SCHEMA, []), str(tmp_path)).count() == 0
    assert read_archive(spark, str(tmp_path)).count() == 0
