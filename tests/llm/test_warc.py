import gzip
import hashlib
import random

import pytest

from counterpart.llm.warc import read_warc, resolve_revisits, write_warc
from counterpart.runtime.workspace import create_small_df
from tests.llm.support import random_text, with_colliding_columns
from tests.support import assert_same_rows

SCHEMA = "page_id bigint, url string, html string"
SMALL_FILE_OPTIONS = {"max_file_bytes": 6_000, "shard_bytes": 30_000}


@pytest.fixture(scope="module")
def rows():
    # The URLs and pages are synthetic test data.
    rng = random.Random(4)
    shared_html = random_text(rng, 50)
    pages = [
        (i, f"https://host{rng.randint(0, 9)}.example/{i}", random_text(rng, 80))
        for i in range(80)
    ]
    pages += [(i, "https://hot.example/", shared_html) for i in range(140, 100, -1)]
    pages += [
        (200, None, None),
        (201, "", ""),
        (202, "https://a.example/é x\r\nWARC-Type: x", "WARC/1.1\r\n\r\n"),
    ]
    pages += [
        (210, "u", "é" * 49 + "x"),
        (211, "u", "é" * 49 + "x"),
        (212, "u", "é" * 50),
        (-213, None, "é" * 50),
    ]
    return [
        *pages,
        (None, "nameless", shared_html),
        pages[0],
        (220, "long", random_text(rng, 100_000)),
    ]


def read_archive_bytes(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, rows, tmp_path, any_size
):
    write_warc(
        create_small_df(spark, rows, SCHEMA),
        str(tmp_path / "a b"),
        **SMALL_FILE_OPTIONS,
    )
    records = resolve_revisits(read_warc(spark, str(tmp_path / "a b"))).collect()
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in rows
            if other_id is not None and (other_html or "") == (html or "")
        )
        refers_to = (
            canonical_id if canonical_id != page_id and len(payload) >= 100 else None
        )
        record_type = "response" if refers_to is None else "revisit"
        expected.append(
            (
                page_id,
                record_type,
                refers_to,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                payload,
            )
        )
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert_same_rows(
        [[record[column] for column in columns] for record in records], expected
    )
    assert len({record.record_id for record in records}) == len(rows)
    urls = {record.page_id: record.url for record in records}
    assert (urls[200], urls[202]) == (
        "about:blank",
        "https://a.example/%C3%A9%20x%0D%0AWARC-Type:%20x",
    )


def test_files_are_sorted_rolled_over_listed_in_manifest_and_deterministic(
    spark, rows, tmp_path
):
    manifest = (
        write_warc(
            create_small_df(spark, rows, SCHEMA),
            str(tmp_path / "one"),
            **SMALL_FILE_OPTIONS,
        )
        .sort("file")
        .collect()
    )
    reordered_df = with_colliding_columns(
        create_small_df(spark, rows[::-1], SCHEMA).repartition(5), ["payload", "shard"]
    )
    write_warc(reordered_df, str(tmp_path / "two"), **SMALL_FILE_OPTIONS)
    files = read_archive_bytes(tmp_path / "one")
    assert files == read_archive_bytes(tmp_path / "two")
    assert {path.name for path in (tmp_path / "one").iterdir()} == {*files, "manifest"}
    assert [(entry.file, entry.n_bytes, entry.sha256) for entry in manifest] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert 2 < len({name.split("-")[1] for name in files}) < len(files)
    assert all(
        entry.n_bytes <= SMALL_FILE_OPTIONS["max_file_bytes"] or entry.n_records == 1
        for entry in manifest
    )
    urls = [
        url for entry in manifest for url in (entry.first_url, entry.last_url) if url
    ]
    assert urls == sorted(urls)
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in files.values()
    )


def test_reader_ignores_files_not_in_manifest_and_detects_corruption(
    spark, rows, tmp_path
):
    archive_dir = tmp_path / "archive"
    write_warc(create_small_df(spark, rows[:3], SCHEMA), str(archive_dir))
    [(name, data)] = read_archive_bytes(archive_dir).items()
    (archive_dir / f"_{name}.abandoned.open").write_bytes(data[:100])
    (archive_dir / "pages-00009-00000.warc.gz").write_bytes(data)
    assert read_warc(spark, str(archive_dir)).count() == 3
    # Deliberately corrupt the file.
    (archive_dir / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"200 OK", b"201 OK"))
    )
    with pytest.raises(Exception, match="damaged"):
        read_warc(spark, str(archive_dir)).collect()


def test_write_rejects_existing_directory_and_read_requires_manifest(
    spark, rows, tmp_path
):
    with pytest.raises(FileExistsError):
        write_warc(create_small_df(spark, rows[:1], SCHEMA), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_warc(create_small_df(spark, [], SCHEMA), str(tmp_path / "none")).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "none")).collect() == []
