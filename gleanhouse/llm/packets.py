"""Aggregate and join billions of short integer records by packing many into each Spark row.

One row per n-gram would make the shuffle many times larger than the corpus. Instead, each task
combines its block of records by key on the map side and sends each shard one compressed packet, so
a hot key costs one record per block. Keys and values are int64 arrays of shape (columns, records).

Block and shard counts both grow with the corpus, so a packet per pair would soon hold one record.
Large shard counts therefore use several shuffle hops, as in a tree aggregation: a packet is routed
to a range of shards, merged with packets from other blocks, and repartitioned. Results don't
depend on the number of hops.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import count, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanhouse.llm.frames import integer_divide
from gleanhouse.llm.words import mix64

# Maximum fan-out: the number of packets a block of records can be split into in one hop.
MAX_PACKETS = 512
# A packed table has one row per part and shard. Parts are logical tables that share a shuffle.
TABLE_SCHEMA = "part string, shard long, keys binary, values binary"
_MESSAGE_SCHEMA = "part string, shard long, block long, packet binary"
_SUMS_SCHEMA = f"{TABLE_SCHEMA}, block long"

Records = tuple[np.ndarray, np.ndarray]


class _ShuffleHop(NamedTuple):
    """One shuffle. A packet's ``shard`` is a range of ``span`` shards; ``block`` is its sender."""

    shards: int
    span: int

    def divide(self, keys: np.ndarray) -> dict[int, np.ndarray]:
        """Partition keys by destination and return each partition's indices in ascending order."""
        destination = assign_shards(keys, self.shards, self.span)
        order = np.argsort(destination, kind="stable")
        bounds = [
            *np.flatnonzero(np.diff(destination[order].astype(np.int64), prepend=-1)),
            len(order),
        ]
        return {
            int(destination[order[start]]): order[start:end]
            for start, end in pairwise(bounds)
        }

    def sums(self, part: str, sender: int, records: Records) -> Iterator[dict]:
        keys, sums = _reduce_by_key(*records)
        for shard, indices in self.divide(keys).items():
            payload = {"keys": pack(keys[:, indices]), "values": pack(sums[:, indices])}
            yield dict(part=part, shard=shard, block=sender, **payload)

    def questions(self, part: str, sender: int, keys: np.ndarray) -> Iterator[dict]:
        keys, _ = distinct(keys)
        for shard, indices in self.divide(keys).items():
            yield dict(
                part=part, shard=shard, block=sender, packet=pack(keys[:, indices])
            )

    def gather(
        self, keys: np.ndarray, responses: Iterable[dict], width: int
    ) -> np.ndarray:
        """Return each key's values from the responses to ``questions``, defaulting to zero."""
        keys, index = distinct(keys)
        shard_indices = self.divide(keys)
        values = np.zeros((width, keys.shape[1]), np.int64)
        for response in responses:
            values[:, shard_indices[response["shard"]]] = unpack(response["packet"])
        return values[:, index]


def pack(columns: np.ndarray) -> bytes:
    """Compress columns by byte plane, delta-encoding those in ascending order."""
    header, planes = [], []
    for column in np.asarray(columns, np.int64):
        ascending = bool((column[1:] >= column[:-1]).all())
        values = (
            np.diff(column, prepend=0) if ascending else np.ascontiguousarray(column)
        )
        width = (int(values.view(np.uint64).max(initial=1)).bit_length() + 7) // 8
        header += [ascending, width]
        planes.extend(values.view(np.uint8).reshape(-1, 8).T[:width])
    stream = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, planes)))
    chunks = [bytes([len(header), *header])]
    for plane in planes:
        chunks += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def unpack(packet: bytes) -> np.ndarray:
    header = packet[1 : packet[0] + 1]
    payload = np.frombuffer(zstandard.decompress(packet[len(header) + 1 :]), np.uint8)
    widths = list(header[1::2])
    length = len(payload) // sum(widths)
    planes = iter(payload.reshape(sum(widths), length))
    columns = np.zeros((len(widths), length), np.int64)
    for column, ascending, width in zip(columns, header[::2], widths):
        for position in range(width):
            column.view(np.uint8)[position::8] = next(planes)
        if ascending:
            np.cumsum(column, out=column)
    return columns


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the inverse index mapping each record to its key."""
    codes, index = np.unique(_encode_sort_keys(keys), return_inverse=True)
    unique_indices = np.empty(len(codes), np.int64)
    unique_indices[index] = np.arange(len(index))
    return keys[:, unique_indices], index


def sum_by_index(index: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum each value column, grouped by index."""
    sums = np.zeros((len(values), index.max(initial=-1) + 1), np.int64)
    for total, column in zip(sums, values):
        np.add.at(total, index, column)
    return sums


def sum_by_key(
    blocks: DataFrame,
    emit: Callable[[dict], Mapping[str, Records]],
    shards: int,
    finish: Callable[[str, int, np.ndarray, np.ndarray], Mapping],
    schema: str,
) -> DataFrame:
    """Sum the values that ``emit`` returns for each row of ``blocks``, grouped by part and key.

    ``finish(part, shard, keys, sums)`` converts a fully aggregated shard into columns matching
    ``schema``. Each block must have a unique integer ``block`` ID.
    """
    hops = _plan_hops(shards)
    arrow_schema = _arrow_schema(schema)

    def map_block(block: dict) -> Iterator[dict]:
        for part, records in emit(block).items():
            yield from hops[0].sums(part, block["block"], records)

    def reduce_shard(group_key: tuple, packets: pa.Table) -> pa.Table:
        part, shard = (value.as_py() for value in group_key)
        return pa.table(
            finish(part, shard, *_reduce_by_key(*_unpack_records(packets))),
            arrow_schema,
        )

    packets = _flat_map(blocks, map_block, _SUMS_SCHEMA)
    for hop, next_hop in pairwise(hops):
        packets = _relay_sums(_group_with_salt(packets, hop.span), next_hop)
    return (
        packets.drop("block")
        .groupBy("part", "shard")
        .applyInArrow(reduce_shard, schema)
    )


def pack_shard_row(part: str, shard: int, keys: np.ndarray, values: np.ndarray) -> dict:
    """Encode one shard as the columns of a packed table. Keys must be unique and ascending."""
    return {
        "part": [part],
        "shard": [shard],
        "keys": [pack(keys)],
        "values": [pack(values)],
    }


def look_up(
    blocks: DataFrame,
    get_keys: Callable[[dict], Mapping[str, np.ndarray]],
    table: DataFrame,
    shards: int,
    tasks_per_shard: float,
    finish: Callable[[dict, Callable[[str, int], np.ndarray]], Mapping],
    schema: str,
) -> DataFrame:
    """Look up each block's keys, as returned by ``get_keys``, in a packed table.

    ``finish(block, get_values)`` builds columns matching ``schema``; ``get_values(part, width)``
    returns the values in request order, with zero for missing keys. Each block must have a unique
    integer ``block`` ID. Requests to a shard are spread over ``tasks_per_shard`` tasks, so that a
    small table can serve a large corpus.
    """
    hops = _plan_hops(shards)
    arrow_schema = _arrow_schema(schema)

    def build_requests(block: dict) -> Iterator[dict]:
        for part, keys in get_keys(block).items():
            yield from hops[0].questions(part, block["block"], keys)

    def join_responses(block_table: pa.Table, response_table: pa.Table) -> pa.Table:
        (block,) = block_table.to_pylist()
        requested_keys = get_keys(block)
        responses = response_table.to_pylist()

        def get_values(part: str, width: int) -> np.ndarray:
            part_responses = (
                response for response in responses if response["part"] == part
            )
            return hops[0].gather(requested_keys[part], part_responses, width)

        return pa.table(finish(block, get_values), arrow_schema)

    responses_df = _resolve_requests(
        _flat_map(blocks, build_requests, _MESSAGE_SCHEMA), table, hops, tasks_per_shard
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(join_responses, schema)
    )


def assign_shards(keys: np.ndarray, shards: int, span: int = 1) -> np.ndarray:
    """Hash each key to a shard, or to a range of ``span`` shards.

    Only the last two key columns are hashed, so an n-gram is co-located with its suffixes.
    """
    hashes = np.zeros(keys.shape[1], np.uint64)
    for column in keys[-2:]:
        hashes = mix64(hashes + column.astype(np.uint64) + 1)
    return (hashes % shards // span).astype(np.min_scalar_type(shards // span))


def _plan_hops(shards: int) -> list[_ShuffleHop]:
    """Plan the fewest hops that reach every shard, using the same fan-out at each hop."""
    num_hops = next(n for n in count(1) if MAX_PACKETS**n >= shards)
    fan_out = min(ceil(shards ** (1 / num_hops)), MAX_PACKETS)
    return [
        _ShuffleHop(shards, fan_out**remaining)
        for remaining in reversed(range(num_hops))
    ]


def _group_with_salt(packets: DataFrame, num_salts: int) -> GroupedData:
    """Split each destination's packets into ``num_salts`` groups, salted by sender."""
    salt = F.pmod(F.xxhash64("block"), F.lit(num_salts)).cast("int")
    return packets.withColumn("lane", salt).groupBy("part", "shard", "lane")


def _relay_sums(groups: GroupedData, next_hop: _ShuffleHop) -> DataFrame:
    arrow_schema = _arrow_schema(_SUMS_SCHEMA)

    def forward_sums(group_key: tuple, packets: pa.Table) -> pa.Table:
        part, _, salt = (value.as_py() for value in group_key)
        return pa.Table.from_pylist(
            [*next_hop.sums(part, salt, _unpack_records(packets))], arrow_schema
        )

    return groups.applyInArrow(forward_sums, _SUMS_SCHEMA)


def _resolve_requests(
    requests_df: DataFrame,
    table: DataFrame,
    hops: Sequence[_ShuffleHop],
    tasks_per_shard: float,
) -> DataFrame:
    """Replace the keys in the first hop's requests with values. Empty shards send no response."""
    num_salts = max(1, round(hops[0].span * tasks_per_shard))
    groups = _group_with_salt(requests_df, num_salts)
    message_schema = _arrow_schema(_MESSAGE_SCHEMA)
    if len(hops) == 1:
        return _look_up_stored_values(groups, table, num_salts)
    hop, next_hop = hops[:2]

    def forward_requests(group_key: tuple, requests: pa.Table) -> pa.Table:
        part, _, salt = (value.as_py() for value in group_key)
        keys = np.hstack(_unpack_all(requests["packet"]))
        return pa.Table.from_pylist(
            [*next_hop.questions(part, salt, keys)], message_schema
        )

    def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        if not len(responses):
            return message_schema.empty_table()
        keys = _unpack_all(requests["packet"])
        width = len(unpack(responses["packet"][0].as_py()))
        values = next_hop.gather(np.hstack(keys), responses.to_pylist(), width)
        return _build_responses(requests, _split_like(keys, values))

    responses_df = _resolve_requests(
        groups.applyInArrow(forward_requests, _MESSAGE_SCHEMA),
        table,
        hops[1:],
        tasks_per_shard,
    )
    shard_range = integer_divide(F.col("shard"), hop.span // next_hop.span)
    salt = F.col("block").cast("int")
    response_groups = responses_df.withColumns(
        {"run": shard_range, "lane": salt}
    ).groupBy("part", "run", "lane")
    return groups.cogroup(response_groups).applyInArrow(
        route_responses, _MESSAGE_SCHEMA
    )


def _look_up_stored_values(
    groups: GroupedData, table: DataFrame, num_salts: int
) -> DataFrame:
    message_schema = _arrow_schema(_MESSAGE_SCHEMA)

    def probe_shard(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
        if not len(requests) or not len(shard_table):
            return message_schema.empty_table()
        keys, values = _unpack_records(shard_table)
        all_keys = [keys, *_unpack_all(requests["packet"])]
        stored_codes, *requested_codes = _split_like(
            all_keys, _encode_sort_keys(np.hstack(all_keys))
        )

        def get_values(codes: np.ndarray) -> np.ndarray:
            indices = np.searchsorted(stored_codes, codes).clip(
                max=len(stored_codes) - 1
            )
            return values[:, indices] * (stored_codes[indices] == codes)

        return _build_responses(requests, map(get_values, requested_codes))

    replicated = table.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    cogrouped = groups.cogroup(replicated.groupBy("part", "shard", "lane"))
    return cogrouped.applyInArrow(probe_shard, _MESSAGE_SCHEMA)


def _build_responses(requests: pa.Table, values: Iterable[np.ndarray]) -> pa.Table:
    packets = pa.array([pack(columns) for columns in values], pa.binary())
    return requests.select(["part", "shard", "block"]).append_column("packet", packets)


def _split_like(
    chunks: Sequence[np.ndarray], concatenated: np.ndarray
) -> list[np.ndarray]:
    """Split a concatenated array along its last axis to match each chunk's record count."""
    return np.split(
        concatenated, np.cumsum([chunk.shape[1] for chunk in chunks])[:-1], axis=-1
    )


def _unpack_all(packets: pa.ChunkedArray) -> list[np.ndarray]:
    return [unpack(packet.as_py()) for packet in packets]


def _unpack_records(packets: pa.Table) -> Records:
    return np.hstack(_unpack_all(packets["keys"])), np.hstack(
        _unpack_all(packets["values"])
    )


def _reduce_by_key(keys: np.ndarray, values: np.ndarray) -> Records:
    keys, index = distinct(keys)
    return keys, sum_by_index(index, values)


def _encode_sort_keys(keys: np.ndarray) -> np.ndarray:
    """Encode each key as one order-preserving integer. Composite keys must be non-negative."""
    codes = keys[0]
    for column in keys[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * radix >= 2**63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * radix + column
    return codes


def _flat_map(
    blocks: DataFrame, func: Callable[[dict], Iterable], schema: str
) -> DataFrame:
    arrow_schema = _arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                (block,) = batch.slice(row, 1).to_pylist()
                yield pa.RecordBatch.from_pylist(list(func(block)), arrow_schema)

    return blocks.mapInArrow(map_batches, schema)


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
