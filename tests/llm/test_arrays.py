import numpy as np
import pytest
from pyarrow import fs

from lotlake.llm import arrays
from lotlake.llm.hash_arrays import HashArray, assign_shards, write_shard
from lotlake.llm.hashing import mix, hash_words


def test_pack_unpack_round_trip():
    columns = [
        np.array([], np.int64),
        np.array([True, False]),
        mix(np.arange(70_000, dtype="u8")),
    ]
    assert all(map(np.array_equal, arrays.unpack(arrays.pack(columns)), columns))


def test_word_hashes_are_distinct_and_case_insensitive():
    words = [
        b"a",
        b"a\0",
        b"\0a",
        b"a" * 8,
        b"a" * 9,
        b"a" * 8 + b"b" * 8,
        b"b" * 8 + b"a" * 8,
    ]
    hashes, counts = hash_words(
        [b" ".join(words), b"", b"\t\x0b".join(words).upper() + b"\n"]
    )
    assert counts.tolist() == [7, 0, 7]
    assert len(set(hashes)) == 7 and hashes[:7].tolist() == hashes[7:].tolist()


@pytest.mark.parametrize("whole_hashes", [False, True])
def test_hash_array_lookup_matches_only_stored_keys(tmp_path, whole_hashes):
    stored_keys, missing_keys = np.sort(
        mix(np.arange(20_000, dtype="u8")).reshape(2, -1)
    )
    for shard in range(3):
        shard_keys = stored_keys[assign_shards(stored_keys, 3) == shard]
        write_shard(
            tmp_path.as_uri(),
            shard,
            3,
            shard_keys,
            [shard_keys % 7 + 1, shard_keys >> 20],
            whole_hashes,
        )
    hash_array = HashArray(tmp_path.as_uri(), 3)
    assert np.array_equal(
        hash_array.lookup(stored_keys[::-1], 2)[:, ::-1],
        [stored_keys % 7 + 1, stored_keys >> 20],
    )
    assert not hash_array.lookup(missing_keys, 1).any()


def test_remote_file_is_cached_and_memory_mapped(tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    cache_dir = tmp_path / "copies"
    cache_dir.mkdir()
    monkeypatch.setattr(
        arrays, "_resolve", lambda uri: (remote_fs, uri.removeprefix("store://"))
    )
    monkeypatch.setattr(arrays.SparkFiles, "getRootDirectory", lambda: str(cache_dir))
    arrays.write_arrays("store://model/0", {"values": np.arange(5)})
    for _ in range(2):
        assert arrays.mmap_arrays("store://model/0")["values"].tolist() == [
            0,
            1,
            2,
            3,
            4,
        ]
    assert len(list(cache_dir.iterdir())) == 1
