"""Parallel traversal of a hierarchy whose shape is not known in advance.

Each task traverses its partition of the frontier until it exhausts its entry budget, then returns
the unexpanded entries. Spark redistributes those across the cluster for the next pass. A small tree
is therefore listed in one job, while a deep tree or a very large folder fans out across tasks.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, islice
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lakehaul.storage import materialize, observe

# Pending actions for an entry: list its children or look up its size.
ACTION_LIST = "list"
ACTION_LOOKUP = "look_up"

BUDGET_SETTING = "spark.lakehaul.crawlBudget"
DEFAULT_BUDGET = 50_000

_BATCH_ROWS = 10_000

Entry = TypeVar("Entry", bound=tuple)


def crawl(
    spark: SparkSession,
    seeds: Sequence[Entry],
    expand: Callable[[Entry], Iterable[Entry]],
    schema: pa.Schema,
) -> DataFrame:
    """Expand ``seeds`` until no entry has a pending ``todo`` action, and return the completed entries.

    Entries are named tuples that match ``schema``. Every pass is checkpointed, so the result is a
    stable snapshot across repeated actions and executor failures.
    """
    budget = int(spark.conf.get(BUDGET_SETTING, str(DEFAULT_BUDGET)))
    traverse_partition = partial(
        _traverse_batches, type(seeds[0]), expand, schema, budget
    )
    frontier = spark.createDataFrame(
        pa.Table.from_batches([_to_record_batch(seeds, schema)])
    )
    pass_results = []
    while True:
        entries, observation = observe(
            frontier.mapInArrow(traverse_partition, frontier.schema), open=count("todo")
        )
        pass_results.append(materialize(entries))
        if observation.get["open"] == 0:
            return (
                reduce(DataFrame.unionByName, pass_results)
                .filter("todo IS NULL")
                .drop("todo")
            )
        num_partitions = max(
            spark.sparkContext.defaultParallelism, observation.get["open"] // budget
        )
        pending = pass_results[-1].filter("todo IS NOT NULL")
        frontier = pending.repartition(
            min(num_partitions, observation.get["open"]), *schema.names
        )


def _traverse_batches(
    entry_type: type[Entry],
    expand: Callable[[Entry], Iterable[Entry]],
    schema: pa.Schema,
    budget: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    frontier = (entry_type(**row) for batch in batches for row in batch.to_pylist())
    entries = _traverse(frontier, expand, budget)
    while rows := list(islice(entries, _BATCH_ROWS)):
        yield _to_record_batch(rows, schema)


def _traverse(
    frontier: Iterator[Entry], expand: Callable[[Entry], Iterable[Entry]], budget: int
) -> Iterator[Entry]:
    """Expand every frontier entry, then their descendants breadth-first until the budget is exhausted."""
    queue: deque[Entry] = deque()

    def dequeue_within_budget() -> Iterator[Entry]:
        while queue and budget > 0:
            yield queue.popleft()

    for entry in chain(frontier, dequeue_within_budget()):
        for child in expand(entry):
            budget -= 1
            if child.todo and budget > 0:
                queue.append(child)
            else:
                yield child
    yield from queue


def _to_record_batch(entries: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(values) for values in zip(*entries)], schema=schema)
