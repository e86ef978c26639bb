"""Items that share keys, on made-up numbers."""

import numpy as np
import pyarrow as pa

from motionframe.llm import groups


def members(key, bodies, before=()):
    """Rows of one block, each item a group of its own."""
    nodes = [bytes([key]) + i.to_bytes(15, "big") for i in range(len(bodies))]
    rows = {
        "key": pa.array([key] * len(bodies), pa.int64()), "place": pa.array([0] * len(bodies), pa.int64()),
        "slot": pa.array([0] * len(bodies), pa.int32()), "node": pa.array(nodes), "root": pa.array(nodes),
        "size": pa.array(map(len, bodies), pa.int32()), "before": pa.array([list(before)] * len(bodies), pa.list_(pa.int64())),
        "body": pa.array([b.tobytes() for b in bodies]),
    }
    return pa.RecordBatch.from_pydict(rows)


def test_a_block_gives_no_more_links_than_it_has_items():
    luck, compared = np.random.default_rng(5), []
    alike = [np.append(np.arange(99), luck.integers(1000)).astype(np.uint64) for _ in range(300)]
    apart = [np.append(np.arange(70), luck.integers(1000, 9999, 30)).astype(np.uint64) for _ in range(40)]
    could = lambda a, b, more, less: np.maximum(more, less) <= np.maximum(a, b) // 5

    def near(x, y):
        compared.append(len(x))
        return np.array([(a == b).sum() >= 80 for a, b in zip(x, y, strict=True)])

    first, again = members(1, alike + apart), members(2, alike, before=[1])
    batches = [first.slice(0, 200), first.slice(200), again]
    found = pa.Table.from_batches(groups._links(could, near, np.uint64)(iter(batches)))
    assert len(found) == len(alike) - 1
    assert {n for c in ("a", "b") for n in found[c].to_pylist()} == set(first["node"].to_pylist()[: len(alike)])
    assert sum(compared) < 2000  # of 57,630 pairs, and none of them again under the second key
