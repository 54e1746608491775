"""Run MapReduce with user-defined Python functions. Prefer built-in aggregates where possible."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.parallel import spread

KeyValuePair = tuple[Any, Any]
Mapper = Callable[[dict[str, Any]], Iterable[KeyValuePair]]
Reducer = Callable[[Any, Iterator[Any]], Any]

MAP_BYTES_PER_TASK = 256 << 10
PAIRS_PER_BATCH = 10_000
PAIRS_PER_COMBINE = 500_000


def map_reduce(
    df: DataFrame,
    mapper: Mapper,
    map_schema: str,
    reducer: Reducer,
    reduce_schema: str,
    combiner: Reducer | None = None,
) -> DataFrame:
    """Return one row with the key and its reduced value for each key that the mapper emits.

    ``mapper`` receives each row as a dict and yields any number of ``(key, value)`` pairs matching ``map_schema``.
    ``reducer`` is called once per key with an unordered iterator over its values, and returns a value matching
    ``reduce_schema``. Values are streamed from Spark's sorted shuffle, so a key's values need not fit in memory.

    Pass a ``combiner`` whenever values can be partially aggregated. It has the reducer's signature, returns a value
    matching ``map_schema`` and runs before the shuffle, so that a hot key does not send all its values to one task.
    """
    map_struct = StructType.fromDDL(map_schema)
    reduce_struct = StructType.fromDDL(reduce_schema)
    if len(map_struct) != 2 or len(reduce_struct) != 2:
        raise ValueError("both schemas must have exactly a key and a value")
    map_arrow_schema = to_arrow_schema(map_struct)
    reduce_arrow_schema = to_arrow_schema(reduce_struct)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for row in batch.to_pylist()
            for pair in mapper(row)
        )
        return _to_batches(
            _apply_combiner(pairs, combiner) if combiner else pairs, map_arrow_schema
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch[0].to_pylist(), batch[1].to_pylist())
        )
        results = (
            (key, reducer(key, map(itemgetter(1), group)))
            for key, group in groupby(pairs, itemgetter(0))
        )
        return _to_batches(results, reduce_arrow_schema)

    key_column = map_struct.names[0]
    mapped_df = spread(df, MAP_BYTES_PER_TASK).mapInArrow(map_partition, map_struct)
    return (
        mapped_df.repartition(key_column)
        .sortWithinPartitions(key_column)
        .mapInArrow(reduce_partition, reduce_struct)
    )


def _apply_combiner(
    pairs: Iterable[KeyValuePair], combiner: Reducer
) -> Iterator[KeyValuePair]:
    for chunk in batched(pairs, PAIRS_PER_COMBINE):
        values_by_key = defaultdict(list)
        for key, value in chunk:
            values_by_key[key].append(value)
        for key, values in values_by_key.items():
            yield key, combiner(key, iter(values))


def _to_batches(
    pairs: Iterable[KeyValuePair], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(pairs, PAIRS_PER_BATCH):
        yield pa.record_batch(
            [
                pa.array(column, field.type)
                for column, field in zip(zip(*chunk), schema)
            ],
            schema=schema,
        )
