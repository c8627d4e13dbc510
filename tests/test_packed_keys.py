"""Test that packing halves the size of hash keys without altering or colliding with other strings."""

from __future__ import annotations

from hashlib import sha256

from tablegraph import GraphStore
from tablegraph.functions.keys import pack_keys, unpack_keys
from tablegraph.operators.endpoints import find_unknown_ids
from tablegraph.operators.skew import listed_bytes
from tests.comparison import assert_rows_equal
from tests.conftest import count_shuffled_bytes

DIGESTS = [sha256(str(n).encode()).hexdigest() for n in range(4_000)]


def test_packing_round_trips_without_collisions(table):
    digest = DIGESTS[0]
    near_misses = [
        digest.upper(),
        digest[:63],
        digest[:63] + "\n",
        digest + "\n",
        "é" * 32,
        "g" * 64,
    ]
    keys = [digest, *near_misses, "61" * 32, "a" * 32, "\0" + "a" * 32, "\1", "", None]
    df = table(list(enumerate(keys)), "n int, `a.key` string")
    packed_df = pack_keys(df, df.columns)
    assert packed_df.drop("n").distinct().count() == len(keys)
    assert_rows_equal(unpack_keys(packed_df, df.columns, df), list(enumerate(keys)))


def test_shuffled_hash_keys_are_smaller_than_hex_strings(spark, table):
    edges = table([(key,) for key in DIGESTS], "end string")
    ids = table([(key,) for key in DIGESTS[1:]], "id string")
    with count_shuffled_bytes(spark) as shuffle_sizes:
        assert_rows_equal(find_unknown_ids(edges, ["end"], ids), [(DIGESTS[0],)])
    assert 0 < sum(shuffle_sizes) < 2 * len(DIGESTS) * 56


def test_stored_hash_keys_are_smaller_than_hex_strings(spark, table, tmp_path):
    draft = GraphStore(spark, str(tmp_path)).edit()
    draft.put("keys", table([(key,) for key in DIGESTS], "id string"))
    assert listed_bytes(draft.commit().read("keys")) < len(DIGESTS) * 48
