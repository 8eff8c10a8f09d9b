"""Test that the object store supports every valid key and never writes outside its root directory."""

import pytest

from millrace import object_store, plain_buckets
from tests.support.build import timestamp_at, table
from tests.support.compare import assert_rows_equal

KEYS = [
    "a",
    "a/",
    "a/b",
    "a//b",
    "a/./b",
    ".",
    "...",
    "_READY",
    ".keep",
    "a@data",
    "a@type",
    "a.gz",
]
KEYS += ["50% a+b [v2] 09:30", "%2F", "~=/", "データ/é", "\0\n\\", "é" * 512]
KEYS += [
    "x" * 200 + "/" + "y" * 200,
    "é" * 600,
    "k" * 5000,
    "k" * 4999 + "!",
    "deep/" * 1000 + "end",
]
BUCKETS = ("landing", "landing/a", ".", "b" * 2000, "b" * 2001)


def uploads(spark, rows):
    return table(spark, "object_uploads", rows)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("objects") / "a store")
    rows = [
        {"bucket_name": bucket, "object_name": key, "content": (bucket + key).encode()}
        for bucket in BUCKETS
        for key in KEYS
    ]
    for _ in range(2):
        assert object_store.write_objects(uploads(spark, rows), store_dir) == len(rows)
    return store_dir


@pytest.mark.parametrize(
    "prefix",
    [
        None,
        "a",
        "a/",
        "a//",
        "A",
        "デ",
        "50%",
        "../",
        "/",
        "x" * 200 + "/y",
        pytest.param("deep/" * 900, id="deep"),
    ],
)
def test_prefix_is_matched_literally(spark, store, prefix):
    expected = [
        (key, len(("landing" + key).encode()))
        for key in KEYS
        if key.startswith(prefix or "")
    ]
    assert_rows_equal(
        object_store.list_objects(spark, store, "landing", prefix), expected
    )


def test_long_bucket_names_do_not_collide(spark, store):
    assert_rows_equal(
        object_store.list_objects(spark, store, "b" * 2000, "k" * 5000),
        [("k" * 5000, 7000)],
    )


def test_empty_bucket_name_is_rejected(spark, store):
    with pytest.raises(ValueError, match="bucket name"):
        object_store.list_objects(spark, store, "")


def test_writes_latest_valid_upload_per_key(spark, tmp_path):
    rows = [
        {"object_name": "k", "content": b"tied", "uploaded_at": timestamp_at(hours=1)},
        {
            "object_name": "k",
            "content": b"",
            "uploaded_at": timestamp_at(hours=1),
            "content_type": "text/plain",
        },
        {"object_name": "k", "content": b"older"},
        {"object_name": "k", "uploaded_at": timestamp_at(hours=2)},
    ]
    object_store.write_objects(uploads(spark, rows), str(tmp_path))
    assert_rows_equal(
        object_store.read_objects(spark, str(tmp_path)),
        [("landing", "k", "text/plain", b"")],
    )


def test_stale_upload_does_not_overwrite_newer_object(spark, tmp_path):
    for upload_id, hours, expected_count in (
        (5, 1, 1),
        (9, 0, 0),
        (4, 1, 0),
        (6, 1, 1),
        (5, 1, 0),
    ):
        row = {
            "upload_id": upload_id,
            "object_name": "k",
            "content": bytes([upload_id]),
            "uploaded_at": timestamp_at(hours=hours),
        }
        assert (
            object_store.write_objects(uploads(spark, [row]), str(tmp_path))
            == expected_count
        )
    assert_rows_equal(
        object_store.read_objects(spark, str(tmp_path)).select("content"),
        [(bytes([6]),)],
    )


def test_plain_buckets_are_listed_and_downloaded(spark, tmp_path):
    def read_files(root):
        return {
            str(file.relative_to(root)): file.read_text()
            for file in root.rglob("*")
            if file.is_file()
        }

    store_dir = tmp_path / "store"
    target_dir = tmp_path / "target"
    matching_files = {
        "one/in/50%20 [a]+b:c.gz": "x",
        "one/in/_é/.keep": "",
        "one/inbox": "yz",
    }
    all_files = matching_files | {"one/In/a": "", "two/in/a": "", "stray": ""}
    for path, text in all_files.items():
        (store_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (store_dir / path).write_text(text)
    listing_df = plain_buckets.list_plain_objects(spark, str(store_dir)).drop("path")
    assert_rows_equal(
        listing_df,
        [
            (*path.split("/", 1), len(text))
            for path, text in all_files.items()
            if "/" in path
        ],
    )
    assert (
        plain_buckets.download_plain_objects(
            spark, str(store_dir), str(target_dir), "one", "in"
        ).count()
        == 3
    )
    assert (read_files(target_dir), read_files(store_dir)) == (
        matching_files,
        all_files,
    )
    with pytest.raises(ValueError, match="bucket name"):
        plain_buckets.list_plain_objects(spark, str(store_dir), "")
    with pytest.raises(ValueError, match="lie apart"):
        plain_buckets.download_plain_objects(
            spark, str(store_dir), str(store_dir / "copy")
        )


def test_unsafe_uploads_are_rejected_without_writing_files(spark, tmp_path):
    invalid_cases = {
        "no content": {"content": None},
        "empty bucket_name": {"bucket_name": None},
        "parent segment in bucket_name": {"bucket_name": ".."},
        "empty object_name": {"object_name": ""},
        "absolute object_name": {"object_name": str(tmp_path / "outside")},
        "parent segment in object_name": {"object_name": "a/../../../../outside"},
    }
    uploads_df = uploads(
        spark,
        [
            {"object_name": "k", "content": b"x", **row}
            for row in invalid_cases.values()
        ],
    )
    assert_rows_equal(
        object_store.refused_uploads(uploads_df).select("upload_id", "reason"),
        enumerate(invalid_cases, 1),
    )
    assert object_store.write_objects(uploads_df, str(tmp_path / "store")) == 0
    assert not list(tmp_path.iterdir())
